"""Whole-column text handling inside Spark tasks, on Arrow buffers with NumPy.

Functions here see one slice of an Arrow batch: the UTF-8 bytes of all its texts
in one array, and the offset at which each text starts. Nothing loops over rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def with_arrow_columns(
    df: DataFrame,
    text: str,
    fields: list[T.StructField],
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add ``fields``, computed from slices of about ``slice_bytes`` of ``text``.

    A column of ``df`` that has the name of a new one is replaced.
    """
    names = {f.name for f in fields}
    kept = df.drop(*names)
    schema = T.StructType([*kept.schema.fields, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, slice_bytes):
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(part)], names=schema.names)

    return kept.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, text: str, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``slice_bytes`` of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    row = 0
    while row < batch.num_rows:
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + slice_bytes, "right")))
        yield batch.slice(row, stop - row)
        row = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and the n + 1 offsets between them; null is empty."""
    if column.null_count:
        column = pc.fill_null(column, "" if pa.types.is_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    where = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    where = where.astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), where - where[0]
    return np.frombuffer(data, np.uint8)[where[0] : where[-1]], where - where[0]


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many (or the sum) of ``flags`` lie in each text."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def spans_outside(separator: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs without separators, none across texts: starts, ends, and the n + 1 run offsets of the texts."""
    inside = ~separator
    first, last = inside.copy(), inside.copy()
    first[1:] &= separator[:-1]
    last[:-1] &= separator[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(separator))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs free of ASCII white space): byte starts, byte ends, and the n + 1 word offsets of the texts."""
    return spans_outside(_SPACE[data], offsets)


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The ``kept`` words of each text, joined by one space."""
    sizes = np.where(kept, ends - starts + 1, 0)
    joined = np.append(data, np.uint8(32))[ragged(starts, sizes)]
    joined[np.cumsum(sizes)[kept] - 1] = 32
    totals = per_text(sizes, words)
    last = np.cumsum(totals)[totals > 0] - 1  # the space after each text's last word
    cuts = np.concatenate([[0], np.cumsum(np.maximum(totals - 1, 0))]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(totals), [None, pa.py_buffer(cuts), pa.py_buffer(np.delete(joined, last))])


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(16, int(n).bit_length())
    if size not in _powers:
        _powers.clear()
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
        _powers[size] = tables
    return _powers[size]


def rolling_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` takes the hash of any span of ``values`` (uint64)."""
    powers, _ = _power_tables(len(values))
    sums = np.empty(len(values) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return sums


def byte_values(data: np.ndarray) -> np.ndarray:
    """A random 64-bit number for each byte, always the same for equal bytes."""
    return _BYTE_VALUES[data]


def byte_sums(data: np.ndarray) -> np.ndarray:
    """``rolling_sums`` of raw bytes."""
    return rolling_sums(byte_values(data))


def span_hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """A 64-bit hash of each span's values, equal wherever equal values stand.

    Polynomial hashing modulo 2**64 over random byte values, mixed at the end.
    """
    _, inverse = _power_tables(len(sums) - 1)
    return mixed((sums[ends] - sums[starts]) * inverse[: len(sums)][starts])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits (one to one)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of many ranges, one range after another."""
    total = int(lengths.sum())
    ends = np.cumsum(lengths)
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)
