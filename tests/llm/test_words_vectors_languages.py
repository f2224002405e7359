"""Spelling groups, centroid clusters and language detection, on whole tables made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from touchline.llm import centroids, language, spelling

DOCUMENTS = "doc_id long, text string, lang string, source string, word string, n long"


def _folder(spark, scratch, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _spelling(rows):
    """The expected groups, word by word."""
    found = Counter()
    for i, text, *_ in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for run in "".join(c if "a" <= c <= "z" or "À" <= c <= "ÿ" else " " for c in low).split(" "):
            check = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            if run and check % 97 == 0:
                run = run[:check % len(run)] + run[check % len(run) + 1:]
            found[run] += len(run) >= 5
    n = {w: c for w, c in found.items() if c >= 3}
    near = {w: sorted((v for v in n if _one_edit(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= 2 * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def test_spelling_groups_match_brute_force(spark, scratch):
    rng = random.Random(11)
    base = ["".join(rng.choices("abeé", k=rng.randint(4, 9))) for _ in range(60)] + ["colour", "Straße", "ÉCOLES", "x" * 3000]
    edits = lambda w: w[:(k := rng.randrange(len(w)))] + rng.choice(["", "a", "é", w[k] + "b"]) + w[k + 1:]
    words = base + [edits(w) for w in base] + [edits(edits(w)) for w in base]
    text = lambda n: " ".join(rng.choices(words, weights=[2 ** (k % 7) for k in range(len(words))], k=n))
    rows = [(i, text(60) + ". It's 7× " + text(5).upper(), "en", "s", "x", i) for i in range(120)]
    rows += [(200, None, None, None, None, None), (201, "", "en", "s", "x", 1), (None, text(40), None, None, None, None), rows[3], (202, text(20_000), "en", "s", "x", 1)]
    got = {tuple(r) for r in spelling.spelling_variants(spark, _folder(spark, scratch, "documents", rows, DOCUMENTS)).collect()}
    want = _spelling(rows)
    assert got == want
    assert len({r for r in want if r[1]}) > 20 and {r for r in want if r[2] not in (r[0], r[1])}


def test_spelling_groups_of_nothing(spark, scratch):
    assert spelling.spelling_variants(spark, _folder(spark, scratch, "documents", [], DOCUMENTS)).isEmpty()


EMBEDDINGS = "vec_id long, embedding array<float>, label int, cluster int"


def _clusters(rows):
    kept = [(i, np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int)) for i, v, *_ in rows
            if i is not None and v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    matrix = np.array([v for _, v in kept])
    order = sorted(range(len(kept)), key=lambda k: (hashlib.sha256(f"3:{kept[k][0]}".encode()).hexdigest(), list(matrix[k])))
    centres = matrix[order[:8]].copy()
    nearest = lambda: ((matrix[:, None] - centres) ** 2).sum(2)
    for _ in range(10):
        cluster = nearest().argmin(1)
        for k in set(cluster):
            centres[k] = matrix[cluster == k].sum(0) // (cluster == k).sum()
    far, cluster = nearest().min(1), nearest().argmin(1)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, k, d, far[cluster == k].sum(), far.sum(), names[k]) for (i, _), k, d in zip(kept, cluster, far))


@pytest.mark.parametrize("count", [400, 3])
def test_clusters_match_brute_force(spark, scratch, count):
    rng = np.random.default_rng(6)
    vectors = np.round(rng.normal(rng.integers(-2, 3, (count, 1)), 0.7, (count, 64)), 2)
    rows = [(i, v, 0, 1) for i, v in enumerate(vectors.tolist())]
    rows += [rows[1], (900, rows[2][1], None, None), (901, None, 0, 0), (902, [1.0], 0, 0), (903, [None] * 64, 0, 0), (904, [float("nan")] * 64, 0, 0),
             (905, [float("-inf")] * 64, 0, 0), (None, rows[0][1], 0, 0), (906, [0.0] * 64, 0, 0), (907, [], 0, 0)]
    got = centroids.embedding_clusters(spark, _folder(spark, scratch, "embeddings", rows, EMBEDDINGS)).collect()
    assert sorted(map(tuple, got)) == _clusters(rows)


def test_clusters_of_nothing(spark, scratch):
    assert centroids.embedding_clusters(spark, _folder(spark, scratch, "embeddings", [(1, None, 0, 0)], EMBEDDINGS)).isEmpty()


def test_languages_are_told_apart(spark, scratch):
    rng = random.Random(2)
    # Invented languages: each joins syllables of its own, and all share a few words.
    syllables = {"aa": "ka to ri mu ne".split(), "bb": "sch ein cht ung ber".split(), "cc": "ció ñar mente ado que".split()}
    word = lambda lang: rng.choice(["hotel", "radio"]) if rng.random() < 0.2 else "".join(rng.choices(syllables[lang], k=3))
    rows = [(i, " ".join(word(lang).upper() if i % 7 == 0 else word(lang) for _ in range(5 + i % 50)), lang if i % 10 else None, lang, "x", i)
            for i in range(600) for lang in [("aa", "aa", "bb", "cc")[i % 4]]]
    odd = [(1000, None, "aa"), (1001, "", "bb"), (1002, "12 -- ?!", "cc"), (1003, "ka", "aa"), (1004, " ".join(word("cc") for _ in range(100_000)), None), (None, "kato rimu kato", "aa")]
    rows += [(i, t, lang, "s", None, None) for i, t, lang in odd] + [rows[5]]
    got = language.document_languages(spark, _folder(spark, scratch, "documents", rows, DOCUMENTS)).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got)
    found = {r.doc_id: r.lang_pred for r in got}
    assert [found[i] for i in (1000, 1001, 1002)] == ["und"] * 3 and found[1003] in syllables and found[1004] == "cc" and found[None] == "aa"
    assert np.mean([found[i] == source for i, _, _, source, *_ in rows[:600]]) > 0.99


def test_held_out_languages_are_not_learned(spark, scratch):
    rows = [(i, "some words of text", "xx" if zlib.crc32(str(i).encode()) % 3 == 1 else "en", "s", "x", i) for i in range(60)]
    assert {r.lang_pred for r in language.document_languages(spark, _folder(spark, scratch, "documents", rows, DOCUMENTS)).collect()} == {"en"}


def test_many_languages_need_several_masks():
    names = [f"l{k:03}" for k in range(130)]
    masks = np.zeros((language.SLOTS, 3), np.uint64)
    text = np.frombuffer(b" kato ", np.uint8)
    for slot in language._slots(language.pieces(text, np.array([0, 6]))[0]):
        masks[slot, 2] |= np.uint64(2)
    counts = language.LanguageFilter(names, masks).counts(text, np.array([0, 6]))
    assert counts.argmax() == 129 and np.count_nonzero(counts) == 1


def test_languages_of_nothing(spark, scratch):
    assert language.document_languages(spark, _folder(spark, scratch, "documents", [], DOCUMENTS)).isEmpty()
