"""Corpus operators against brute force, on small rows made up for the tests.

All texts, passages and credentials here are invented.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from touchline.llm import bpe, inner_products, mixing, quality, secrets, sharding, toxicity
from touchline.llm.byte_repeats import match_bytes, without_repeats
from touchline.llm.repeats import batch_starts
from touchline.llm.jaccard import link_groups, one_of_each_group
from touchline.llm.repeats import earlier_copies
from touchline.llm.word_repeats import factors, without_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component long, spans string, epoch string"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = prose(150), prose(40)
    texts = [None, "", " \n ", "one", "two words", "one", base, base, base.upper(), prose(4000)]
    texts += [f"{prose(60)}\n{passage} {prose(50)}" for _ in range(8)]
    for _ in range(40):  # near copies that link with some of their group only
        copy = base.split()
        for at in rng.sample(range(150), rng.randint(1, 9)):
            copy[at] = rng.choice(words)
        texts.append(" ".join(copy))
    return texts + ["é" * 70, "x" + "é" * 70, "a " * 60, prose(30)]


@pytest.fixture(scope="module")
def rows():
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", 0, i, "x", "y") for i, t in enumerate(_texts())]
    return rows + [rows[6], (None, rows[6][1], None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _kept(rows, length, split):
    """Per (id, text), units without those in a window that a smaller id holds."""
    first: dict = {}
    for i, text, *_ in rows:
        units = split((text or "").encode())
        for k in range(len(units) - length + 1) if i is not None else ():
            window = tuple(units[k:k + length])
            first[window] = min(first.get(window, i), i)
    out = {}
    for i, text, *_ in rows:
        units = split((text or "").encode())
        gone = {k + j for k in range(len(units) - length + 1) if i is not None and first[tuple(units[k:k + length])] < i for j in range(length)}
        out[i, text] = [u for k, u in enumerate(units) if k not in gone]
    return out


def test_byte_repeats_match_brute_force(docs, rows):
    got = without_repeats(docs).collect()
    want = _kept(rows, 50, list)
    assert sorted((r.doc_id is None, r.doc_id or 0, bytes(r.kept)) for r in got) == sorted((i is None, i or 0, bytes(want[i, t])) for i, t, *_ in rows)


def test_word_repeats_match_brute_force(docs, rows):
    got = without_passages(docs).collect()
    want = _kept(rows, 13, bytes.split)
    assert sorted((r.doc_id is None, r.doc_id or 0, bytes(r.kept)) for r in got) == sorted((i is None, i or 0, b" ".join(want[i, t])) for i, t, *_ in rows)


def test_whole_copies_are_found_by_comparison(spark):
    text = " ".join(f"word{k}" for k in range(200))
    docs = spark.createDataFrame([(1, text), (2, text), (3, "another text altogether")], "doc_id long, text string")
    nothing = lambda values, cuts, ids: (np.zeros(0, int),) * 3
    for length, gram, by_word, match in ((50, 20, False, match_bytes), (13, 5, True, lambda *a: factors(*a)[:3])):
        assert earlier_copies(docs, length, gram, by_word, nothing).isEmpty()
        assert [r.doc_id for r in earlier_copies(docs, length, gram, by_word, match).collect()] == [2]


def test_matched_bytes_equal_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(400):
        length, docs = int(rng.integers(1, 14)), rng.integers(0, 5, rng.integers(1, 7))
        cuts = np.append(0, np.cumsum(rng.integers(1, 30, len(docs))))
        values = rng.integers(97, 97 + rng.integers(1, 4), cuts[-1]).astype(np.uint8)
        windows = [(docs[r], i, values[i:i + length].tobytes()) for r in range(len(docs)) for i in range(cuts[r], cuts[r + 1] - length + 1)]
        first: dict = {}
        for doc, _, window in windows:
            first[window] = min(first.get(window, doc), doc)
        want = {i + k for doc, i, window in windows if first[window] < doc for k in range(length)}
        assert {k for _, start, end in zip(*match_bytes(values, cuts, docs, length)) for k in range(start, end)} == want


def test_repeated_strings_of_low_variety():
    text = np.frombuffer(b"ab" * 30 + b"b" * 55 + b"ab" * 28, np.uint8)
    run, start, end = match_bytes(text, np.array([0, 60, 115, 171]), np.array([4, 2, 1]))
    assert list(zip(run, start, end)) == [(0, 0, 60)]


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_similarity_groups_match_brute_force(docs, rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets.setdefault(i, frozenset(tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))) if w else frozenset())
    group = {i: i for i in sets if i is not None}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                x, y = sets[a], sets[b]
                if x and y and group[b] < group[a] and 100 * len(x & y) >= percent * len(x | y):
                    group[a], changed = group[b], True
    got = link_groups(docs, size, percent).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {i: (len(sets[i]), group[i]) for i in group}
    assert {r.component_id for r in got if r.doc_id is None} == {6}
    kept = one_of_each_group(docs, size, percent)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_secrets_and_ownership(spark):
    live, example = "q7Zt0pLm2Xw9Rb4Kd8Vs1NcY", "changeme1234"  # invented values
    rows = [(1, f"é password = '{live}' end", "en", "a"), (2, f"TOKEN:{example}", "en", "a"), (3, f"x token={example} token=short", "en", "b"),
            (4, None, "en", "a"), (5, "", None, None), (6, "AKIA" + "B2" * 8 + " " + "0f" * 20, "en", "c"), (6, f"see {live} here", "de", "a")]
    manuals = [(100 + i, f"Manual {i} of maker{i} says token={example} in chapter{i}", "en", f"m{i}") for i in range(secrets.MOST_OWNERS)]
    rows += manuals
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {(r.doc_id, r.n_live): r.spans for r in secrets.secret_report(secrets.secret_spans(docs), docs).where("doc_id < 100").collect()}
    assert got == {(1, 1): "assign:2:38", (2, 0): "assign:0:18", (3, 0): "assign:2:20", (4, 0): "", (5, 0): "",
                   (6, 2): "access:0:20,hex:21:61", (6, 1): "bare:4:28"}
    clean = {r.text for r in secrets.without_live_secrets(docs).collect()}
    assert "é [secret]' end" in clean and f"TOKEN:{example}" in clean and "see [secret] here" in clean and len(clean) == len(rows)


def _base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of each certain secret, by plain regular expressions."""
    patterns = [r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "()AKIA[A-Z0-9]+", "()[0-9a-f]+"]
    least = [lambda m: len(m[1]) >= 8, lambda m: len(m[0]) >= 16, lambda m: len(m[0]) >= 32]
    return sorted((m.start(), kind, m.end()) for kind, pattern in enumerate(patterns) for m in re.finditer(pattern, text) if least[kind](m))


def test_secret_report_matches_plain_patterns(spark, odd):
    texts = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    got = secrets.corpus_secrets(spark, odd).collect()
    want = []
    for r in texts:
        spans = _base_spans(r.text or "")
        written = ",".join(f"{secrets.KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        want.append((r.doc_id, *[sum(kind == k for _, kind, _ in spans) for k in range(3)], hashlib.sha256(written.encode()).hexdigest()))
    assert sum(r.n_hex for r in got) and sorted(tuple(r)[:5] for r in got) == sorted(want)


def test_copied_secrets_stay_live(spark):
    key, bare, shared = "AKIA" + "C3" * 8, "u8Jd2Kf9Qm4Zx7Lp1Vb6Tn3R", "h7Gk2mPq9w"  # invented values
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choices("aeinorst", k=6)) for _ in range(200))
    text = f"{prose()} {key} and {bare} {prose()}"
    # Copies and near copies, which differ at the start or the end, each with another owner.
    rows = [(i, text if i < 10 else f"{text} copy{i}" if i < 20 else f"copy{i} {text}", f"s{i}") for i in range(30)]
    rows += [(30 + i, f"{prose()} password={shared}", f"s{i}") for i in range(2)]  # two documents of two owners
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("lang", F.lit("en"))
    got = secrets.secret_report(secrets.secret_spans(docs), docs).collect()
    assert {r.doc_id: r.n_live for r in got} == {i: 2 if i < 30 else 1 for i in range(32)}
    assert not [r for r in secrets.without_live_secrets(docs).collect() if key in r.text or bare in r.text or shared in r.text]


def test_shards_are_balanced_and_gapless(docs, rows):
    got = sharding.assign_shards(docs, 7).collect()
    slots: dict = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(got) == len(rows) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(docs.limit(0), 7).count() == 0


def test_ring_overflow_goes_clockwise():
    assert sharding.fill([(10, 0), (20, 1), (30, 2)], {0: 5, 2: 1}, 3) == [(0, 0, 2, 0, 0), (2, 0, 1, 2, 0), (0, 2, 4, 1, 0), (0, 4, 5, 2, 1)]


def test_quality_votes(spark, docs, rows):
    got = quality.quality(docs)
    assert got.count() == len(rows)
    assert got.where("n_words = 0 and probability >= 0.5").isEmpty()
    assert got.where("n_words > 100 and probability < 0.5").isEmpty()
    assert quality.quality(docs.limit(0)).isEmpty()


def test_largest_products_match_brute_force(spark):
    rng = np.random.default_rng(3)
    matrix = rng.integers(-9, 9, (300, 6)) * rng.integers(1, 5, (300, 1))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(matrix)] + [(900, None), (901, [1.0, None]), (902, [float("nan")]), (None, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    queries = vectors.where("vec_id % 7 = 0")
    got = [tuple(r) for r in inner_products.largest_products(vectors, queries.union(queries.limit(3)), 5).collect()]
    scores = matrix @ matrix.T
    want = {(q, k + 1, i, int(scores[q, i])) for q in range(0, 300, 7) for k, i in enumerate(sorted((i for i in range(300) if i != q), key=lambda i: (-scores[q, i], i))[:5])}
    assert len(got) == len(want) and set(got) == want
    assert inner_products.largest_products(vectors.limit(0), queries, 5).isEmpty()


def test_token_ids_match_the_library(spark, docs):
    from tokenizers import Tokenizer
    path = bpe.default_vocabulary()
    library = Tokenizer.from_file(path)
    odd = ["İstanbul ΑΣ don't<|endoftext|>X", "a\x1cb 日本語 ²³ !!!", "é́ " * 3]
    texts = [*_texts(), *odd]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = bpe.with_token_ids(frame, path)
    for r in ids.withColumn("back", bpe.decode(F.col("token_ids"), path)).collect():
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == want
        assert r.back == library.decode(want, skip_special_tokens=False)


def test_tokens_come_with_their_decoded_text(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(bpe.default_vocabulary())
    decoded = lambda text: library.decode(library.encode(text, add_special_tokens=False).ids, skip_special_tokens=False)
    texts = ["Plain words, twice twice.", "é 日本語\n  x", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = corpus_pipeline.tokenize(spark, docs, "").collect()
    assert {r.doc_id: r.decoded_sha256 for r in got} == {i: hashlib.sha256(decoded(t).encode()).hexdigest() for i, t in enumerate(texts)}


def test_mixture_meets_targets(spark):
    rows = [(i, f"w{i} " * 10, "en", "big" if i < 900 else "small", i) for i in range(1000)] + [(None, None, None, None, None), (7, "", "en", "big", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, tokens long")
    got = mixing.mix_sources(docs, {"lang": F.col("lang"), "source": F.col("source")}, {"lang": F.lit(1.0), "source": F.lit(1.0)},
                             F.when(F.length("text") > 0, 10).otherwise(0), F.lit(5000), 3)
    count = {r["source"]: r["count"] for r in got.where("text <> ''").groupBy("source").count().collect()}
    assert count["small"] == 250 and count["big"] == 250
    assert mixing.mixed(docs.limit(0)).isEmpty()


def test_mixing_stage_keeps_an_epoch_column(spark, docs):
    got = corpus_pipeline.mix(spark, docs, "")
    assert got.columns == docs.columns and {r.epoch for r in got.collect()} <= {"y", None}
    assert [c for c in mixing.mixed(docs).columns if c == "epoch"] == ["epoch"]


def test_factors_go_on_as_long_as_words_are_alike():
    words = lambda *parts: np.array([w for p in parts for w in p], np.uint64)
    a, b, c = range(100, 130), range(200, 220), range(300, 500)
    # Document 3 is put together from 1 and 2, with words of its own between.
    values, cuts = words(a, c, b, a, b, [7], range(310, 490), range(50)), np.cumsum([0, 230, 20, 281])
    got = [tuple(map(int, f)) for f in zip(*factors(values, cuts, np.array([1, 2, 3])))]
    assert got == [(2, 250, 280, 0), (2, 280, 300, 230), (2, 301, 481, 40)]


def test_toxicity_learns_words_and_places(spark, sf001):
    docs, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    scored = toxicity.toxicity_scores(spark, sf001).join(labels, "doc_id").where("held_out").toPandas()
    assert ((scored.score >= 0.5) == (scored.toxic == 1)).mean() > 0.9
    kept = toxicity.without_toxic(spark, docs.union(docs.limit(1).withColumn("text", F.lit(None))), sf001)
    assert kept.columns == docs.columns and kept.where("text is null").count() == 1


def test_held_out_labels_have_no_say_in_toxicity(spark, sf001, scratch):
    docs, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    turned = F.when(toxicity.held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels.withColumn("toxic", turned).write.parquet(f"{scratch}/labels.parquet")
    one, other = (toxicity.trained_on(spark, folder, docs) for folder in (sf001, scratch))
    assert one.weights.any() and (one.weights == other.weights).all() and (one.base, one.passage) == (other.base, other.passage)


def test_toxic_passages_are_learned_anywhere_in_a_text(spark):
    # Invented texts: "vile" stands for offence, and lies behind the first 30,000 characters.
    rng = random.Random(9)
    plain = " ".join(" ".join(rng.choices("one two three four five six seven".split(), k=9)) + "." for _ in range(700))
    rows = [(i, plain + (" You vile lot." if i % 4 == 0 else " You dear lot."), int(i % 4 == 0), "x") for i in range(80)]
    docs = spark.createDataFrame([*rows, (None, plain, 1, None), (500, None, 1, None), rows[0]], "doc_id long, text string, toxic int, bins string")
    model = toxicity.train(docs, docs)
    asked = spark.createDataFrame([(0, "A vile one."), (1, plain), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in asked.select("doc_id", toxicity.toxicity(F.col("text"), model)["score"].alias("score")).collect()}
    assert got[0] >= 0.5 and got[1] < 0.1 and got[2] == 0
    assert not toxicity.train(docs.limit(0), docs).weights.any() and not toxicity.train(docs, docs.where("toxic = 1")).weights.any()


def test_long_clean_text_is_not_toxic(spark):
    # Invented texts: "vile" and "rotten" stand for offence, "sour" is a hint that clean texts hold now and then.
    rng = random.Random(8)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(5, 8))) for _ in range(2000)]
    plain = lambda n: " ".join(" ".join(rng.choices(words, k=8)) + "." for _ in range(n))
    texts = [plain(10) + (" You vile rotten lot." if i % 8 == 0 else " A sour, sour day." if i % 8 == 1 else " A sour day." if i % 40 == 2 else "") for i in range(1600)]
    labelled = spark.createDataFrame([(i, t, int(i % 8 < 2)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    model = toxicity.train(labelled, labelled)
    clean = " ".join(plain(300) + " A sour day." for _ in range(70))
    assert len(clean) > 1_000_000
    rows = [(0, clean), (1, f"{clean} You vile rotten lot. {plain(5)}"), (2, "")]
    got = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", toxicity.toxicity(F.col("text"), model).alias("found")).collect()
    assert {r.doc_id: r.found.score >= 0.5 for r in got} == {0: False, 1: True, 2: False}
    assert [[rows[r.doc_id][1][s.first_byte:][:8] for s in r.found.offending] for r in got if r.doc_id == 1] == [["You vile"]]


def test_runs_are_compared_in_small_batches():
    """However many runs a task gets, a batch holds few units besides those of its last anchor."""
    anchors = np.repeat(np.arange(5000), 4)
    cuts = np.arange(len(anchors) + 1) * 80
    starts = batch_starts(anchors, cuts, 10_000)
    assert starts[0] == 0 and (starts % 4 == 0).all()
    assert np.diff(cuts[np.append(starts, len(anchors))]).max() <= 10_000 + 4 * 80
