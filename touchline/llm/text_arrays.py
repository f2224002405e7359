"""Numpy views of Arrow text columns: bytes, words and hashes of any span in constant time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; one longer document is handled alone.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_SYMBOLS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with about ``limit`` text bytes.

    Yields (rows, bytes, bounds): the text of row i is bytes[bounds[i]:bounds[i + 1]];
    a null text counts as empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            part = texts.slice(start, stop - start)
            offsets = np.frombuffer(part.buffers()[1], np.int64, stop - start + 1, part.offset * 8)
            size = int(offsets[-1] - offsets[0])
            data = np.frombuffer(part.buffers()[2], np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
            yield batch.slice(start, stop - start), data, offsets - offsets[0]
            start = stop


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


class Spans:
    """Hashes of spans of a sequence of 64-bit values, from sums of value times base power."""

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        if len(_powers[0]) < n:
            size = max(n, 2 * SLICE_BYTES)
            for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                _powers[k] = np.cumprod(table)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(values * _powers[0][:n - 1], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _powers[1][starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of the ``size`` values from each start; the last starts have none."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size:size + n] - self.sums[:n]) * _powers[1][:n])


def byte_spans(data: np.ndarray, lower: bool = False) -> Spans:
    return Spans((_SYMBOLS[_LOWER] if lower else _SYMBOLS)[data])


def words(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray = ~_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words and the first word of each row.

    Words are runs of the bytes that ``letters`` marks: by default, of all but ASCII white space.
    The words of row i are numbers first[i] to first[i + 1] - 1.
    """
    solid = letters[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.zeros(len(data), bool)
    before[1:] = solid[:-1]
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = solid[1:]
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def row_of(first: np.ndarray) -> np.ndarray:
    """The row of each element, given the first element of each row."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def sums_by_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each row, given the first element of each row."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]
