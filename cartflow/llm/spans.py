"""Words, lines and shingles of an Arrow text column as numpy arrays.

A text column is one long run of UTF-8 bytes, so words are found and hashed
for thousands of documents at once. A word is a run of characters other than
space, tab, line feed, vertical tab, form feed and carriage return. Columns
are worked through in slices of a few megabytes, which bounds memory whatever
the batch size; a single longer text makes one longer slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15  # any large odd number
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[str, np.ndarray] = {}

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that begin a code point; the others continue one.
IS_LEAD = (np.arange(256) & 0xC0) != 0x80


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < size:
        for name, factor in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit numbers so that all their bits look random."""
    x = values + np.uint64((seed * 0xD1B54A32D192ED03 + 0x8CB92BA72F3D8DD7) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Spans:
    """Pieces of the texts of a slice, in order; ``first[i]:first[i + 1]`` are those of row i."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


@dataclass
class Slice:
    """Some neighbouring rows of a text column: their bytes and where each row begins."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum of one value a byte for each row."""
        sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return np.diff(sums[self.offsets])

    def spans(self, inside: np.ndarray) -> Spans:
        """Runs of bytes that are ``inside``, cut at row boundaries, with their hashes."""
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
        start = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside
        end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return Spans(start, end, np.searchsorted(start, self.offsets), self._hashes(start, end))

    def _hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        up, down = _power_tables(len(self.data) + 1)
        terms = (self.data.astype(np.uint64) + np.uint64(1)) * up[: len(self.data)]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
        return mix((sums[end] - sums[start]) * down[start])

    def words(self) -> Spans:
        return self.spans(~IS_SPACE[self.data])

    def lines(self) -> Spans:
        """Lines that are not empty, split at line feeds."""
        return self.spans(self.data != 0x0A)


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of whole rows; a null text is an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    everything = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + max_bytes, "right")) - 1)
        yield Slice(everything[starts[at]: starts[to]], starts[at: to + 1] - starts[at])
        at = to


def runs(spans: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` neighbouring pieces of a row, and the piece each begins at."""
    n = len(spans.hash)
    if n < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    joined = np.zeros(n - size + 1, np.uint64)
    for i in range(size):
        joined = joined * np.uint64(_BASE) + spans.hash[i: n - size + 1 + i]
    row = spans.row
    begin = np.flatnonzero(row[: n - size + 1] == row[size - 1:])
    return mix(joined[begin]), begin


def per_text(fields: T.StructType, compute: Callable[[Slice], list[np.ndarray]]) -> Callable:
    """An Arrow function of a text column that gives a struct with ``fields`` for each text."""
    names = fields.fieldNames()

    def apply(column: pa.Array) -> pa.Array:
        parts = [compute(part) for part in slices(column)]
        arrays = [pa.array(np.concatenate([part[i] for part in parts]) if parts else []) for i in range(len(names))]
        kinds = [pa.float64() if f.dataType == T.DoubleType() else pa.int64() for f in fields]
        return pa.StructArray.from_arrays([a.cast(k) for a, k in zip(arrays, kinds)], names=names)

    return F.arrow_udf(apply, fields)


def with_columns_of(df: DataFrame, struct: F.Column, names: list[str]) -> DataFrame:
    """``df`` with the fields of a struct as columns; columns of these names are replaced."""
    held = "_fields_of_text"
    kept = [F.col(f"`{c}`") for c in df.columns if c not in names]
    return df.select(*kept, struct.alias(held)).select(*kept, *(F.col(held)[n].alias(n) for n in names))
