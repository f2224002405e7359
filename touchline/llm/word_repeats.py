"""Passage deduplication by relative Lempel-Ziv parsing.

The reference is every earlier document, indexed in blocks of strings that share
an anchor, two copies of each at most.  They are parsed greedily against their block: a
factor copies from one place of the reference as long as the words go on alike there.  At each factor's end the
next window is looked up anew, so passages put together from several references are
found whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.repeats import earlier_copies, with_spans
from touchline.llm.tables import documents, small_side
from touchline.llm.text_arrays import Spans

LEAST_WORDS = 13
GRAM_WORDS = 5


def common_words(one: np.ndarray, other: np.ndarray) -> int:
    """How many words two strings have in common from the start."""
    most, done, step = min(len(one), len(other)), 0, 64
    while done < most:
        same = one[done:done + step][:most - done] == other[done:done + step][:most - done]
        if not same.all():
            return done + int(same.argmin())
        done, step = done + len(same), 2 * step
    return most


def factors(values: np.ndarray, cuts: np.ndarray, docs: np.ndarray, length: int = LEAST_WORDS) -> tuple[np.ndarray, ...]:
    """String, start, end and reference place of each factor of at least ``length`` words."""
    windows = Spans(values).windows(length)
    owner = np.repeat(np.arange(len(docs)), np.diff(cuts))
    place = np.flatnonzero(owner[:len(windows)] == owner[length - 1:]) if len(windows) else np.zeros(0, int)
    hashes, doc = windows[place], docs[owner[place]]
    order = np.lexsort((place, doc, hashes))
    new = np.concatenate([[True], np.diff(hashes[order]) != 0])[:len(order)]
    source = np.empty(len(place), int)
    source[order] = place[order][new][np.cumsum(new) - 1]  # where the earliest document holds the window
    copied = docs[owner[source]] < doc
    place, source = place[copied], source[copied]
    found, at = [], 0
    while at < len(place):
        start, origin = place[at], source[at]
        size = common_words(values[start:cuts[owner[start] + 1]], values[origin:cuts[owner[origin] + 1]])
        found.append((owner[start], start, start + size, origin))
        at = int(np.searchsorted(place, start + size - length + 1))  # the first window that the factor doesn't hold
    return tuple(np.array(found, np.int64).reshape(-1, 4).T)


def match_words(values: np.ndarray, cuts: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return factors(values, cuts, docs)[:3]


def without_passages(docs: DataFrame) -> DataFrame:
    """doc_id, ``kept`` words joined by a space, n_words and n_removed of every row.

    Every word in a window of 13 words that a smaller id holds too is removed.
    Null, empty and short texts lose nothing; a row without an id loses nothing;
    equal rows are treated alike.
    """
    spans = earlier_copies(docs, LEAST_WORDS, GRAM_WORDS, True, match_words)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, found in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
                all_words = (text or b"").split()
                total = len(all_words)
                for s in reversed(found or []):
                    del all_words[s["start"]:s["end"]]
                kept.append(b" ".join(all_words))
                counts.append((total, total - len(all_words)))
            columns = np.array(counts, np.int64).reshape(-1, 2).T
            yield pa.record_batch([batch.column(0), pa.array(kept, pa.binary()), *map(pa.array, columns)],
                                  ["doc_id", "kept", "n_words", "n_removed"])

    return with_spans(docs, small_side(spans, 100)).mapInArrow(cut, "doc_id long, kept binary, n_words long, n_removed long")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words that earlier ones hold.

    An empty table gives an empty result.
    """
    return without_passages(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
