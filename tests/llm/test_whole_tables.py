"""Complete jobs on a corpus with nulls, repeated rows and repeated ids, against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from touchline.llm import bpe, byte_repeats, inner_products, jaccard, mixing, quality, secrets, sharding, toxicity, word_repeats


@pytest.fixture(scope="module")
def texts(spark, odd):
    return [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]


def _sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _ordered(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: [(v is None, 0 if v is None else v) for v in r])


def _removed(texts, length, split):
    """Units of each text, and marks of those in a window that a smaller id holds."""
    units = [split((text or "").encode()) for _, text in texts]
    windows = [[hash(tuple(u[k:k + length])) if isinstance(u, list) else u[k:k + length] for k in range(len(u) - length + 1)] for u in units]
    first: dict = {}
    for (doc, _), found in zip(texts, windows):
        for w in found if doc is not None else ():
            first[w] = min(first.get(w, doc), doc)
    for (doc, _), u, found in zip(texts, units, windows):
        gone = np.zeros(len(u) + 1, int)
        for k, w in enumerate(found if doc is not None else ()):
            if first[w] < doc:
                gone[k:k + length] = 1
        yield doc, u, gone[:-1]


def test_repeated_bytes(spark, odd, texts):
    want = [(doc, len(u), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), _sha(np.frombuffer(u, np.uint8)[gone == 0].tobytes()))
            for doc, u, gone in _removed(texts, 50, bytes)]
    assert any(w[2] for w in want) and _ordered(byte_repeats.repeated_bytes(spark, odd).collect()) == _ordered(want)


def test_repeated_passages(spark, odd, texts):
    want = [(doc, len(u), int(gone.sum()), _sha(b" ".join(w for w, g in zip(u, gone) if not g)))
            for doc, u, gone in _removed(texts, 13, bytes.split)]
    assert any(w[2] for w in want) and _ordered(word_repeats.repeated_passages(spark, odd).collect()) == _ordered(want)


def test_token_digests(spark, odd, texts):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(bpe.default_vocabulary())
    want = []
    for doc, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((doc, len(ids), _sha(np.array(ids, "<u4").tobytes()), _sha(library.decode(ids, skip_special_tokens=False).encode())))
    got = bpe.token_digests(spark, odd).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()
    assert _ordered(got) == _ordered(want)


def test_quality_counts(spark, odd, texts):
    want = []
    for doc, text in texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        want.append((doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines),
                     len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words)))
    got = quality.quality_verdicts(spark, odd)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert _ordered(got.select(columns).collect()) == _ordered(want)
    assert got.where("base_failed and kept").isEmpty()


def test_document_shards(spark, odd, texts):
    got = sharding.document_shards(spark, odd).collect()
    want = [(doc, len((text or "").encode()) + 16, zlib.crc32((text or "").encode())) for doc, text in texts]
    assert _ordered((r.doc_id, r.size, r.text_crc32) for r in got) == _ordered(want)
    slots: dict = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) == set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r.law for r in got} == {"rows"} and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_linked_documents(spark, odd, texts):
    sets: dict = {}
    for doc, text in texts:
        w = (text or "").encode().lower().split()
        sets.setdefault(doc, set()).add(frozenset(tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))) if w else frozenset())
    got = jaccard.linked_documents(spark, odd).collect()
    assert len(got) == len(texts) and all(r.n_shingles in {len(s) for s in sets[r.doc_id]} for r in got)
    group = {doc: doc for doc in sets if doc is not None}
    def root(doc):
        while group[doc] != doc:
            doc = group[doc]
        return doc
    holders: dict = {}
    for doc in group:
        for s in sets[doc]:
            for shingle in s:
                holders.setdefault(shingle, []).append((doc, s))
    for held in holders.values():
        for a, x in held:
            for b, y in held:
                if a < b and root(a) != root(b) and 100 * len(x & y) >= 85 * len(x | y):
                    group[max(root(a), root(b))] = min(root(a), root(b))
    assert {(r.doc_id, r.component_id) for r in got if r.doc_id is not None} == {(doc, root(doc)) for doc in group}


def test_nearest_embeddings(spark, odd):
    rows = {(r.vec_id, tuple(r.embedding)) for r in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect()
            if r.vec_id is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)}
    ids = np.array([i for i, _ in rows])
    whole = np.floor(64 * np.array([v for _, v in rows])).astype(int)
    want = set()
    for q in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[q]
        best = sorted((k for k in range(len(ids)) if k != q), key=lambda k: (-scores[k], ids[k]))[:20]
        want |= {(int(ids[q]), rank + 1, int(ids[k]), int(scores[k])) for rank, k in enumerate(best)}
    assert {tuple(r)[:4] for r in inner_products.nearest_embeddings(spark, odd).collect()} == want


def test_empty_tables_give_empty_results(spark, odd, scratch):
    for table in ("documents", "labels", "embeddings"):
        spark.read.parquet(f"{odd}/{table}.parquet").limit(0).write.parquet(f"{scratch}/{table}.parquet")
    jobs = (secrets.corpus_secrets, jaccard.linked_documents, sharding.document_shards, quality.quality_verdicts, byte_repeats.repeated_bytes,
            inner_products.nearest_embeddings, word_repeats.repeated_passages, bpe.token_digests, toxicity.toxicity_scores, mixing.document_mixture)
    assert [job.__name__ for job in jobs if not job(spark, scratch).isEmpty()] == []
