"""Stretches of a text that repeat with a period, such as lines written over and over.

Words are appended one after another. Every completed block of a power of two words is a catcher: it
waits for its own words to be appended again within the distances that belong to its size.
Each appended word ends one more stretch of that size, which is compared with the waiting
blocks. From a match, comparisons to the left and right find how far the two places stay alike; if that is as
long as their distance, they form a square, and squares of one distance that touch are one run.
Blocks are small enough for every square to hold a whole one, so none escapes.

NumPy makes the comparisons of one block size for all appended words of a slice of texts at a
time. Stretches are compared by 64-bit hashes, each built from the hashes of its halves; this
needs about 8 bytes a word for each doubling of the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from seismic_spark.llm.arrow_text import byte_sums, joined_words, mixed, span_hashes, utf8, with_arrow_columns, word_spans

MIN_LENGTH = 12
_CELLS = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)

_RUN = ("start", "length", "period")


class Stretches:
    """Hashes of all stretches of a power of two items, ``levels[k][i]`` for the 2**k from ``i`` on."""

    def __init__(self, codes: np.ndarray, longest: int):
        self.levels = [mixed(codes)]
        for k in range(max(longest, 1).bit_length() - 1):
            half = self.levels[-1]
            self.levels.append(mixed(half[: -(1 << k)] * _ODD + half[1 << k :]))

    def alike(self, one: np.ndarray, other: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
        """How many items from ``one`` and ``other`` on are equal, at most ``room``; ``step`` -1 counts those before."""
        reach = np.zeros(len(one), np.int64)
        for k in reversed(range(len(self.levels))):
            size = 1 << k
            fits = np.flatnonzero(reach + size <= room)
            moved = reach[fits] if step > 0 else -reach[fits] - size
            same = self.levels[k][one[fits] + moved] == self.levels[k][other[fits] + moved]
            reach[fits[same]] += size
        return reach


def _distances(longest: int, min_length: int) -> Iterator[tuple[int, int, int]]:
    """The distances that catchers of 2**k items wait for: k, and the first and last of a range.

    A run of period p repeats at least ``max(min_length, 2 * p) - p`` of its items p later, and a
    stretch of 2 * size - 1 items holds a whole block of ``size``.
    """
    period = np.arange(1, longest // 2 + 1 if longest >= min_length else 1)
    repeated = np.maximum(min_length, 2 * period) - period
    level = np.frexp((repeated + 1) // 2)[1] - 1
    cuts = np.flatnonzero(np.diff(level)) + 1
    for part in np.split(period, cuts) if len(period) else []:
        yield int(level[part[0] - 1]), int(part[0]), int(part[-1])


def _caught(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, size: int, near: int, far: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks, and distances from ``near`` to ``far`` at which their items come again before ``stops``."""
    width = far - near + 1
    views = np.lib.stride_tricks.sliding_window_view(np.append(hashes, np.zeros(width, np.uint64)), width)
    blocks, distances = [], []
    rows = max(1, _CELLS // width)
    for at in range(0, len(starts), rows):
        start, stop = starts[at : at + rows], stops[at : at + rows]
        hit = views[start + near] == hashes[start, None]
        follows = (np.diff(start) == size) & (np.diff(stop) == 0)
        hit[1:] &= ~(hit[:-1] & follows[:, None])  # the block before has caught the same squares
        row, column = np.nonzero(hit)
        inside = start[row] + near + column + size <= stop[row]
        blocks.append(start[row[inside]])
        distances.append(near + column[inside])
    return np.concatenate([np.zeros(0, np.int64), *blocks]), np.concatenate([np.zeros(0, np.int64), *distances])


def find_runs(codes: np.ndarray, offsets: np.ndarray, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in sequences of codes (uint64), in order of start and period.

    Sequence i lies between ``offsets`` i and i + 1; starts count from the first sequence's first item.
    """
    sizes = np.diff(offsets)
    longest = int(sizes.max(initial=0))
    stretches = Stretches(codes, longest)
    stop_of = np.repeat(offsets[1:], sizes)
    found = []
    for level, near, far in _distances(longest, min_length):
        size = 1 << level
        starts = np.arange(0, len(codes), size)
        starts = starts[starts + size + near <= stop_of[starts]]
        block, distance = _caught(stretches.levels[level], starts, stop_of[starts], size, near, far)
        found.append((block, distance))
    block = np.concatenate([np.zeros(0, np.int64), *(b for b, _ in found)])
    period = np.concatenate([np.zeros(0, np.int64), *(d for _, d in found)])
    first = np.repeat(offsets[:-1], sizes)[block]
    start = block - stretches.alike(block, block + period, block - first, -1)
    end = block + period
    end += stretches.alike(block, end, stop_of[block] - end, 1)
    long = end - start >= np.maximum(min_length, 2 * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.ones(len(start), bool)  # a run also repeats at multiples of its period
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def with_periodic_runs(df: DataFrame, min_length: int = MIN_LENGTH, text: str = "text") -> DataFrame:
    """Add the periodic runs of every text and the text without their repeats.

    ``runs`` has the first word's number (from 0), the number of words and the smallest period of every
    run of at least ``min_length`` words and two periods that can't be extended, in order of start and period.
    ``collapsed`` has the words that lie in no run after its first period, joined by one space.
    A null text has no words.
    """
    fields = [T.StructField("runs", T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in _RUN]))), T.StructField("collapsed", T.StringType())]

    def search(part: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = utf8(part.column(text))
        starts, ends, words = word_spans(data, offsets)
        start, length, period = find_runs(span_hashes(byte_sums(data), starts, ends), words, min_length)
        cuts = np.searchsorted(start, words)
        of_text = np.repeat(np.arange(len(part)), np.diff(cuts))
        runs = pa.StructArray.from_arrays([pa.array(c) for c in (start - words[of_text], length, period)], names=_RUN)
        steps = np.bincount(start + period, minlength=len(starts) + 1) - np.bincount(start + length, minlength=len(starts) + 1)
        return [
            pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), runs),
            joined_words(data, starts, ends, words, np.cumsum(steps)[:-1] == 0),
        ]

    return with_arrow_columns(df, text, fields, search)
