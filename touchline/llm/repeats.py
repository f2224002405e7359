"""Finding every string of a given length that an earlier document holds too.

Each window of ``length`` units (bytes or words) is led by an anchor: the short
gram with the smallest hash in it.  Equal windows have equal anchors, so grouping
by anchor brings all copies of a window together while only a few rows for each
hundred units travel.  Neighbouring windows with one anchor form a run.  Equal runs
are reduced to their first two documents, and the caller's ``match`` compares those
unit by unit with all other runs of their anchor.  Later copies of a run equal the
second, so they need no comparison of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.tables import input_partitions, stored
from touchline.llm.text_arrays import Spans, byte_spans, mix, slices, words

#: Groups that runs are dealt to, for each partition of the input.
GROUPS = 8
#: Parts of each group for the comparison, which takes texts and not only hashes.
PARTS = 6
#: Units that are compared at once: sorting them stays within a processor's cache.
COMPARED_UNITS = 1 << 17
#: Text that is dealt at once: more makes fewer and larger rows.
DEALT_BYTES = 1 << 20
_LOW = np.uint64(0xFFFFFFFF)

#: Takes the units of all compared runs (one after the other), the first unit of each, and their documents;
#: returns (run, start, end) of what an earlier document holds.
Match = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def units(data: np.ndarray, bounds: np.ndarray, by_word: bool) -> tuple[np.ndarray, Spans, np.ndarray]:
    """The units that runs are made of, their span hashes, and the first unit of each row."""
    if not by_word:
        return data, byte_spans(data), bounds
    starts, ends, first = words(data, bounds)
    values = byte_spans(data).hashes(starts, ends)
    return values, Spans(values), first


def runs(spans: Spans, first: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, anchor hash and whole hash of the runs of windows that share an anchor."""
    grams = spans.windows(gram)
    count, width = len(grams) + gram - length, length - gram + 1
    if count <= 0:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    least, step = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64), 1  # hash first, then place: the leftmost wins
    while step * 2 <= width:
        least, step = np.minimum(least[:-step], least[step:]), step * 2
    least = np.minimum(least[:count], least[width - step:width - step + count])
    inside = np.zeros(len(grams) + gram + 1, np.int8)
    full = np.diff(first) >= length
    inside[first[:-1][full]] += 1
    inside[first[1:][full] - length + 1] -= 1
    windows = np.flatnonzero(np.cumsum(inside, dtype=np.int8)[:count])
    anchor = (least[windows] & _LOW).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])[:len(anchor)])
    start, anchor = windows[new], anchor[new]
    end = windows[np.append(new[1:], len(windows)) - 1][:len(start)] + length
    return start, end, grams[anchor], mix(spans.hashes(start, end) + (anchor - start).astype(np.uint64))


def _binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One binary value for each stretch of the array between cuts."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _numbers(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _judge(table: pa.Table) -> pa.Table:
    """Runs of one group to compare unit by unit, and those that equal a compared one.

    Of equal runs, the first document's and the next one's are compared.  What holds
    for the second holds for all later copies.
    """
    anchor, whole, doc = (_numbers(table.column(c), k) for c, k in (("anchors", "u4"), ("wholes", "u8"), ("docs", "i8")))
    order = np.lexsort((doc, whole, anchor))
    anchor, whole, doc = anchor[order], whole[order], doc[order]
    new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    new_whole = new_anchor | np.concatenate([[True], whole[1:] != whole[:-1]])
    new_doc = new_whole | np.concatenate([[True], doc[1:] != doc[:-1]])
    opens = np.flatnonzero(new_anchor)
    several = (np.minimum.reduceat(doc, opens) < np.maximum.reduceat(doc, opens))[np.cumsum(new_anchor) - 1]
    holders = np.cumsum(new_doc)
    holder = holders - holders[new_whole][np.cumsum(new_whole) - 1]  # 0 for the first document of equal runs
    keep = new_doc & several
    return pa.table({"doc_id": doc[keep], "whole": whole[keep].view(np.int64), "copied": holder[keep] > 1})


def batch_starts(anchors: np.ndarray, cuts: np.ndarray, limit: int = COMPARED_UNITS) -> np.ndarray:
    """Where to cut runs in order of their anchors into batches of about ``limit`` units.

    Runs of one anchor stay together.  The work for a unit thus doesn't grow with the input.
    """
    opens = np.flatnonzero(np.diff(anchors, prepend=-1))
    return opens[np.flatnonzero(np.diff(cuts[opens] // limit, prepend=-1))]


def earlier_copies(docs: DataFrame, length: int, gram: int, by_word: bool, match: Match) -> DataFrame:
    """doc_id, text_hash and ``spans`` (start and end in units, merged) that smaller ids hold too.

    Only rows with such spans are returned.  Rows without an id take no part, and
    rows that share an id are no copies of each other.
    """
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    groups = GROUPS * max(2, input_partitions(docs))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in slices(batches, limit=DEALT_BYTES):
            _, spans, first = units(data, bounds, by_word)
            start, _, anchor, whole = runs(spans, first, length, gram)
            if not len(start):
                continue
            ids = rows.column(0).to_numpy()[np.searchsorted(first, start, "right") - 1]
            group = (anchor % np.uint64(groups)).astype(np.int32)
            order = np.argsort(group, kind="stable")
            cuts = np.flatnonzero(np.concatenate([[True], np.diff(group[order]) > 0, [True]]))
            yield pa.record_batch({
                "part": group[order][cuts[:-1]], "anchors": _binary((anchor[order] >> np.uint64(32)).astype(np.uint32), cuts),
                "wholes": _binary(whole[order], cuts), "docs": _binary(ids[order], cuts)})

    judged = (docs.mapInArrow(deal, "part int, anchors binary, wholes binary, docs binary")
              .groupBy("part").applyInArrow(_judge, "doc_id long, whole long, copied boolean"))
    marks = stored(judged.groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("copied"), F.col("whole"))).alias("copied"),
        F.collect_set(F.when(~F.col("copied"), F.col("whole"))).alias("compared")), "repeat-marks")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in slices(batches):
            values, spans, first = units(data, bounds, by_word)
            start, end, anchor, whole = runs(spans, first, length, gram)
            row = np.searchsorted(first, start, "right") - 1
            ids, text_hash = rows.column(0).to_numpy(), rows.column(2).to_numpy()
            for column, compared in ((3, False), (4, True)):
                lists = rows.column(column)
                marked = pc.list_flatten(lists).to_numpy().view(np.uint64)
                of = mix(np.repeat(np.arange(rows.num_rows), pc.list_value_length(lists).to_numpy()).astype(np.uint64))
                found = np.isin(whole + mix(row.astype(np.uint64)), marked + of)
                if not found.any():
                    continue
                a, b, r = start[found], end[found], row[found]
                if not compared:  # join what touches
                    new = np.concatenate([[True], (a[1:] > b[:-1]) | (r[1:] != r[:-1])])
                    a, b, r = a[new], b[np.append(np.flatnonzero(new)[1:], len(b)) - 1], r[new]
                content = [values[i:j].tobytes() if compared else None for i, j in zip(a, b)]
                led_by = anchor[found] if compared else np.zeros(len(a), np.uint64)
                part = (led_by % np.uint64(groups * PARTS)).astype(np.int32) if compared else np.full(len(a), -1, np.int32)
                yield pa.record_batch({
                    "part": part, "anchor": (led_by >> np.uint64(33)).astype(np.int32), "doc_id": ids[r], "text_hash": text_hash[r], "start": (a - first[r]).astype(np.int32),
                    "end": (b - first[r]).astype(np.int32), "content": pa.array(content, pa.binary())})

    placed = stored(docs.join(marks, "doc_id").select("doc_id", "text", F.xxhash64("text").alias("text_hash"), "copied", "compared")
                    .mapInArrow(place, "part int, anchor int, doc_id long, text_hash long, start int, end int, content binary"), "repeat-places")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("anchor")
        column = lambda name: table.column(name).to_numpy()
        parts = table.column("content").to_pylist()
        size = 8 if by_word else 1
        cuts = np.concatenate([[0], np.cumsum([len(p) // size for p in parts])])
        values, docs = np.frombuffer(b"".join(parts), "u8" if by_word else "u1"), column("doc_id")
        batches, found = batch_starts(column("anchor"), cuts), []
        for a, b in zip(batches, np.append(batches[1:], len(parts))):
            run, start, end = match(values[cuts[a]:cuts[b]], cuts[a:b + 1] - cuts[a], docs[a:b])
            found.append((run + a, start + cuts[a], end + cuts[a]))
        run, start, end = map(np.concatenate, zip(*found))
        shift = column("start")[run] - cuts[run]
        return pa.table({"doc_id": column("doc_id")[run], "text_hash": column("text_hash")[run],
                         "start": (start + shift).astype(np.int32), "end": (end + shift).astype(np.int32)})

    matched = placed.where("part >= 0").groupBy("part").applyInArrow(compare, "doc_id long, text_hash long, start int, end int")
    spans = placed.where("part < 0").select("doc_id", "text_hash", "start", "end").union(matched)
    joined = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))), F.array().cast("array<struct<start:int,end:int>>"),
        lambda done, s: F.when((F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]), F.concat(
            F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))
    return stored(spans.groupBy("doc_id", "text_hash").agg(joined.alias("spans")), "repeat-spans")


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """doc_id, text and its ``spans`` (null if none) of every row."""
    key = docs["doc_id"].eqNullSafe(spans["doc_id"]) & (F.xxhash64(docs["text"]) == spans["text_hash"])
    return docs.join(spans, key, "left").select(docs["doc_id"], docs["text"], spans["spans"])
