"""Removing passages that an earlier document already has, with a compressed FM-index per shard.

A shard's segments are indexed as one sequence of words: the Burrows-Wheeler transform
in a wavelet matrix of packed bits. The documents' windows stream past it. Backward search
extends each match word by word from the window's end; a match that narrows down to
a single place is the window itself and ends there, and one that reaches the window
length is reported with the smallest document among its places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from seismic_spark.llm.arrow_text import byte_sums, per_text, ragged, span_hashes, utf8, with_arrow_columns, word_spans
from seismic_spark.llm.repeats import Shard, covered, keyed, repeated_ranges

LENGTH = 50
_RUN = 8


class Bits:
    """Packed bits that count the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view("<u8")
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(ones) - ones
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling. No two suffixes may be equal up to the longest repeat."""
    rank, reach = codes.astype(np.int64), 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-reach] = rank[reach:] + 1
        pairs = rank * (int(rank.max()) + 2) + following
        order = np.argsort(pairs, kind="stable")
        new = np.concatenate([[0], np.cumsum(pairs[order][1:] != pairs[order][:-1])])
        rank = np.empty(len(order), np.int64)
        rank[order] = new
        reach *= 2
        if new[-1] == len(order) - 1 or reach >= len(order):
            return order


class FMIndex:
    """Index of sequences of word codes (from 1), each followed by a separator of its own."""

    def __init__(self, codes: np.ndarray):
        """``codes`` has 0 for the separators."""
        ends = codes == 0
        n_ends = int(ends.sum())
        self.places = suffix_order(np.where(ends, np.cumsum(ends) - 1, codes + n_ends))
        last = codes[self.places - 1]
        self.levels = []
        size = int(codes.max()) + 1
        counts = np.bincount(codes, minlength=size)
        for bit in reversed(range(max(1, (size - 1).bit_length()))):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(ones)))
            last = np.concatenate([last[~ones], last[ones]])
        begins = np.zeros(size, np.int64)
        begins[last[::-1]] = np.arange(len(last))[::-1]  # where each code starts in the last level's order
        self.shift = np.cumsum(counts) - counts - begins

    def extend(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        """One step of backward search: the bounds ``at`` after putting ``code`` in front."""
        for bit, bits in self.levels:
            ones = bits.ones(at)
            at = np.where(code >> bit & 1, bits.zeros + ones, at - ones)
        return at + self.shift[code]

    def repeats(self, codes: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the windows at ``starts`` occur more than once, and the bounds of their places."""
        query = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.places), np.int64)
        for k in reversed(range(length)):
            code = codes[starts[query] + k]
            bounds = self.extend(np.concatenate([code, code]), np.concatenate([low, high]))
            low, high = bounds[: len(query)], bounds[len(query) :]
            several = high - low > 1
            query, low, high = query[several], low[several], high[several]
        return query, low, high


def _find(length: int):
    def find(shard: Shard) -> np.ndarray:
        starts, ends, words = word_spans(shard.data, shard.offsets)
        sizes = np.diff(words)
        _, found = np.unique(span_hashes(byte_sums(shard.data), starts, ends), return_inverse=True)
        codes = np.zeros(len(found) + len(sizes), np.int64)
        first = words[:-1] + np.arange(len(sizes))
        codes[ragged(first, sizes)] = found + 1
        document = np.repeat(shard.document, sizes + 1)
        index = FMIndex(codes)
        window = ragged(first, shard.windows)
        query, low, high = index.repeats(codes, window, length)
        marked = np.zeros(len(window), bool)
        if len(query):
            low, one, which = np.unique(low, return_index=True, return_inverse=True)
            bounds = np.column_stack([low, high[one]]).ravel()
            owners = np.append(document[index.places], np.iinfo(np.int64).max)
            smallest = np.minimum.reduceat(owners, bounds)[::2][which]
            marked[query] = smallest < document[window[query]]
        return marked

    return find


def _items(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, words = word_spans(data, offsets)
    return span_hashes(byte_sums(data), starts, ends), words, starts, ends


def without_repeated_words(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every word covered by a ``length``-word window that also starts in a document with a smaller id.

    Returns ``doc_id``, ``kept`` (the words left, joined by one space), ``n_words`` and ``n_removed``.
    """
    rows = keyed(documents)
    ranges = repeated_ranges(rows, _items, length, _RUN, _find(length), earlier_only=True)
    fields = [T.StructField("kept", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]

    def remove(part: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = utf8(part.column("text"))
        starts, ends, words = word_spans(data, offsets)
        gone = covered(part.column("_ranges"), words)
        sizes = np.where(gone, 0, ends - starts + 1)
        joined = np.append(data, np.uint8(32))[ragged(starts, sizes)]
        stops = np.cumsum(sizes)
        joined[stops[~gone] - 1] = 32
        totals = per_text(sizes, words)
        last = np.cumsum(totals)[totals > 0] - 1  # the space after each text's last word
        cuts = np.concatenate([[0], np.cumsum(np.maximum(totals - 1, 0))]).astype(np.int32)
        kept = pa.Array.from_buffers(pa.string(), len(part), [None, pa.py_buffer(cuts), pa.py_buffer(np.delete(joined, last))])
        return [kept, pa.array(np.diff(words)), pa.array(per_text(gone, words))]

    joined = rows.join(ranges, "_row", "left")
    return with_arrow_columns(joined, "text", fields, remove).select("doc_id", *(f.name for f in fields))
