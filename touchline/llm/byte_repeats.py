"""Substring deduplication with a Burrows-Wheeler transform.

Strings that may repeat are gathered in small groups, two copies of each at most.  In
each group, intervals of the sorted suffixes are extended backward through the
transform, all intervals of one length at a time, so common prefixes come out by
increasing length.  Intervals that one document holds alone are left.  At the least
length the extension stops, and each interval holds the places of one repeated string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.repeats import earlier_copies, with_spans
from touchline.llm.tables import documents, small_side

LEAST_BYTES = 50
GRAM_BYTES = 20
#: Bytes that one step of the extension puts in front.
STRIDE = 10
#: A byte that no UTF-8 text holds, to end each string.
_END = 255


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of the circular text in order of their first ``depth`` bytes or more.

    Up to two million bytes, each key carries its place, since sorting numbers is
    several times faster than sorting places by them.
    """
    n, size = len(text), 1
    bits = n.bit_length() if n <= 1 << 21 else 0
    place, ranks = np.arange(n, dtype=np.uint64), (np.cumsum(np.bincount(text, minlength=256) > 0) - 1)[text].astype(np.uint64)
    while True:
        width = max(1, int(ranks.max()).bit_length())
        parts = min((64 - bits) // width, -(-depth // size))  # as many ranks as one number holds
        keys = ranks
        for k in range(1, parts):
            keys = keys << np.uint64(width) | np.roll(ranks, -k * size % n)
        size *= parts
        if bits:
            keys = np.sort(keys << np.uint64(bits) | place)
            order, keys = (keys & np.uint64((1 << bits) - 1)).astype(np.int64), keys >> np.uint64(bits)
        else:
            order = np.argsort(keys)
            keys = keys[order]
        if size >= depth:
            return order
        ranks = np.empty(n, np.uint64)
        ranks[order] = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]]))


def shared_prefixes(text: np.ndarray, docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the suffixes whose first ``length`` bytes several documents hold, and the interval of each.

    ``docs`` holds the document of every byte.  Places come interval by interval.
    """
    order = suffix_order(text, length)
    transform, docs = text[order - 1], docs[order]
    back = np.argsort(transform, kind="stable").astype(np.int32)  # where each suffix was without its first byte
    letter = transform[back]
    differs = np.concatenate([[True], letter[1:] != letter[:-1]])
    changes = docs[1:] != docs[:-1]

    def extend(interval: np.ndarray, back: np.ndarray, differs: np.ndarray) -> np.ndarray:
        """Put the bytes that ``back`` takes away in front; what only one document holds becomes 0."""
        before = interval[back]
        opens = differs.copy()
        opens[1:] |= before[1:] != before[:-1]
        found = np.cumsum(opens, dtype=np.int32)
        several = np.zeros(found[-1] + 1, bool)
        several[found[1:][~opens[1:] & changes & (before[1:] > 0)]] = True
        return found * several[found]

    stride = min(STRIDE, length)

    def behind(far: np.ndarray, far_differs: np.ndarray, back: np.ndarray, differs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The two steps as one."""
        number, both = np.cumsum(far_differs, dtype=np.int32)[back], differs.copy()
        both[1:] |= number[1:] != number[:-1]
        return far[back], both

    far, far_differs = back, differs
    for bit in f"{stride:b}"[1:]:  # twice as many bytes each time, and one more where the bit is set
        far, far_differs = behind(far, far_differs, far, far_differs)
        if bit == "1":
            far, far_differs = behind(far, far_differs, back, differs)
    interval = np.ones(len(text), np.int32)
    for _ in range(length % stride):
        interval = extend(interval, back, differs)
    for _ in range(length // stride):
        interval = extend(interval, far, far_differs)
    rows = np.flatnonzero(interval)
    return order[rows], interval[rows]


def match_bytes(values: np.ndarray, cuts: np.ndarray, docs: np.ndarray, length: int = LEAST_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of each string whose every ``length`` bytes a smaller document holds too."""
    text = np.insert(values, cuts[1:], _END)
    owner = np.repeat(np.arange(len(docs)), np.diff(cuts) + 1)
    place, interval = shared_prefixes(text, docs[owner], length)
    fits = place + length <= cuts[1:][owner[place]] + owner[place]
    place, interval = place[fits], interval[fits]
    if not len(place):
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, int)
    doc = docs[owner[place]]
    first = np.flatnonzero(np.concatenate([[True], np.diff(interval) > 0]))
    earliest = np.repeat(np.minimum.reduceat(doc, first), np.diff(np.append(first, len(doc))))
    start = np.sort(place[doc > earliest])
    run = owner[start]
    new = np.concatenate([[True], (np.diff(start) > 1) | (np.diff(run) > 0)])[:len(start)]
    last = np.append(np.flatnonzero(new)[1:], len(start)) - 1 if len(start) else start
    return run[new], start[new] - run[new], start[last] + length - run[new]


def without_repeats(docs: DataFrame, length: int = LEAST_BYTES) -> DataFrame:
    """doc_id, ``kept`` bytes, n_bytes, n_removed and n_spans of every row.

    Every byte that lies in a string of ``length`` bytes held by a smaller id is
    removed.  Null and empty texts keep nothing and lose nothing; a row without an
    id loses nothing; equal rows are treated alike.
    """
    spans = earlier_copies(docs, length, GRAM_BYTES, False, match_bytes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, found in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
                text, found, at, parts = text or b"", found or [], 0, []
                for s in found:
                    parts.append(text[at:s["start"]])
                    at = s["end"]
                kept.append(b"".join([*parts, text[at:]]))
                counts.append((len(text), len(text) - len(kept[-1]), len(found)))
            columns = np.array(counts, np.int64).reshape(-1, 3).T
            yield pa.record_batch([batch.column(0), pa.array(kept, pa.binary()), *map(pa.array, columns)],
                                  ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return with_spans(docs, small_side(spans, 100)).mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that earlier ones hold.

    An empty table gives an empty result.
    """
    return without_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
