"""Removing byte strings that occur more than once, with deep-shallow suffix sorting.

A shard's suffixes are sorted by multikey quicksort, eight bytes at a time, to a
shallow depth. Groups that still agree then go through blind tries: each group's first
suffix is compared in full with the others, which branch off where they first differ,
and the branches are treated in the same way. Suffixes that agree over the whole window length
are repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from seismic_spark.llm.arrow_text import byte_values, per_text, ragged, utf8, with_arrow_columns
from seismic_spark.llm.repeats import Shard, covered, keyed, repeated_ranges

LENGTH = 200
_RUN = 24
_SHALLOW = 32
_STEP = 8


def _eights(data: np.ndarray) -> np.ndarray:
    """At each position, the next eight bytes as one number that sorts like them."""
    padded = np.concatenate([data, np.zeros(_STEP, np.uint8)])
    out = np.zeros(len(data), np.uint64)
    for k in range(_STEP):
        out = out << np.uint64(8) | padded[k : k + len(data)]
    return out


def _split(group: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts each group by ``keys``, and the numbers of the finer groups; members left alone are dropped."""
    order = np.lexsort((*keys[::-1], group))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in (group, *keys):
        new[1:] |= key[order][1:] != key[order][:-1]
    finer = np.cumsum(new) - 1
    many = np.bincount(finer)[finer] > 1
    return order[many], finer[many]


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes at each start also lie at another start. ``length`` is 8 or more."""
    eights, repeated = _eights(data), np.zeros(len(starts), bool)
    shallow = min(_SHALLOW, length)
    suffix, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, shallow - _STEP + 1, _STEP):
        order, group = _split(group, eights[starts[suffix] + depth])
        suffix = suffix[order]
    while len(suffix):
        leaf = np.searchsorted(group, group)  # the first member of each group
        mine, others = starts[suffix], starts[suffix[leaf]]
        branch = np.full(len(suffix), length)
        same = np.arange(len(suffix))
        for depth in [*range(0, length - _STEP, _STEP), length - _STEP]:
            differ = eights[mine[same] + depth] != eights[others[same] + depth]
            branch[same[differ]] = depth
            same = same[~differ]
        equal = branch == length
        several = np.bincount(group, weights=equal)[group] > 1
        repeated[suffix[equal & several]] = True
        rest = np.flatnonzero(~equal)
        order, group = _split(group[rest], branch[rest], eights[mine[rest] + branch[rest]])
        suffix = suffix[rest[order]]
    return repeated


def _find(length: int):
    def find(shard: Shard) -> np.ndarray:
        return repeated_suffixes(shard.data, ragged(shard.offsets[:-1], shard.windows), length)

    return find


def _items(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    at = np.arange(len(data) + 1)
    return byte_values(data), offsets, at, at[1:]


def without_repeated_bytes(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else in the corpus.

    Returns ``doc_id``, ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``, the number of gaps.
    Strings never cross documents; overlapping ones count.
    """
    rows = keyed(documents)
    ranges = repeated_ranges(rows, _items, length, _RUN, _find(length), earlier_only=False)
    long = T.LongType()
    fields = [T.StructField("kept", T.BinaryType()), *(T.StructField(n, long) for n in ("n_bytes", "n_removed", "n_spans"))]

    def remove(part: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = utf8(part.column("text"))
        gone = covered(part.column("_ranges"), offsets)
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        starts = offsets[:-1][np.diff(offsets) > 0]
        begins[starts] = gone[starts]
        removed = per_text(gone, offsets)
        cuts = np.concatenate([[0], np.cumsum(np.diff(offsets) - removed)]).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(cuts), pa.py_buffer(data[~gone])])
        return [kept, *map(pa.array, (np.diff(offsets), removed, per_text(begins, offsets)))]

    joined = rows.join(ranges, "_row", "left")
    return with_arrow_columns(joined, "text", fields, remove).select("doc_id", *(f.name for f in fields))
