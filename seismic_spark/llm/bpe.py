"""Byte-level BPE encoding and decoding with NumPy matrices.

Words of similar length form the rows of one matrix of token ids, padded at the
end. Each round, every row merges its leftmost pair of lowest rank, found by a hashed
lookup of neighbouring ids, and closes the gap; rows without a pair that can merge
are done and leave the matrix. The time for one word grows with the square of its
length.

A null text has null ids and decodes to null; an empty text has no ids.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from seismic_spark.llm.arrow_text import ragged, with_arrow_columns
from seismic_spark.llm.chunks import SPLIT, ChunkEncoder, TokenLists

_NONE = np.iinfo(np.int32).max
_PAD = -1
_CELLS = 1 << 20
_LOOKUP_BITS = 20


class PairRanks:
    """Open-addressing hash table from two neighbouring ids to the id they merge into."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = max(_LOOKUP_BITS, int(2 * len(merged)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, _NONE, np.int32)
        keys = left.astype(np.int64) << 32 | right
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = merged[placed]
            keys, merged, slots = keys[~placed], merged[~placed], (slots[~placed] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair; ``_NONE`` where the pair doesn't merge or is padding."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        slots = self._slot(keys)
        found = self.keys[slots]
        out = np.where((found == keys) & (found != -1), self.values[slots], _NONE)
        rest = np.flatnonzero((found != keys) & (found != -1))
        while len(rest):
            slots_of = slots.flat[rest] = (slots.flat[rest] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slots_of]
            same = found == keys.flat[rest]
            out.flat[rest[same]] = self.values[slots_of[same]]
            rest = rest[~same & (found != -1)]
        return out


class Vocabulary:
    """Ranks of a byte-level BPE, read from lines of base64 token and rank."""

    def __init__(self, ranks: bytes):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.first = np.array([tokens[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (tokens[token[:k]], tokens[token[k:]], rank)
            for token, rank in tokens.items()
            for k in range(1, len(token))
            if token[:k] in tokens and token[k:] in tokens
        ]
        self.merge = PairRanks(*np.array(pairs, np.int32).reshape(-1, 3).T)
        in_order = [b""] * (max(tokens.values()) + 1)
        for token, rank in tokens.items():
            in_order[rank] = token
        self.token_bytes = np.frombuffer(b"".join(in_order), np.uint8)
        self.token_length = np.array([len(t) for t in in_order], np.int64)
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.encoder = ChunkEncoder(self.encode_chunks)

    def encode_words(self, words: list[bytes]) -> TokenLists:
        """Ids of byte strings that merge each on its own: all ids, and ids per word."""
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts, order = np.cumsum(sizes) - sizes, np.argsort(sizes, kind="stable")
        lengths, parts, row = np.zeros(len(words), np.int64), [], 0
        while row < len(order):
            low = max(int(sizes[order[row]]), 1)
            stop = min(int(np.searchsorted(sizes[order], low + low // 8, "right")), row + max(1, _CELLS // low))
            rows = order[row:stop]
            width = int(sizes[rows[-1]])
            ids = np.full((len(rows), width), _PAD, np.int32)
            ids[np.arange(width) < sizes[rows, None]] = self.first[data[ragged(starts[rows], sizes[rows])]]
            merged = self._merged(ids)
            used = merged != _PAD
            lengths[rows] = used.sum(axis=1)
            parts.append(merged[used])
            row = stop
        ids = np.concatenate([np.zeros(0, np.int32), *parts])
        begin = np.empty(len(words), np.int64)
        begin[order] = np.cumsum(lengths[order]) - lengths[order]
        return ids[ragged(begin, lengths)], lengths

    def _merged(self, ids: np.ndarray) -> np.ndarray:
        """Merge in every row until no pair is left."""
        out, at = np.full_like(ids, _PAD), np.arange(len(ids))
        ranks = self.merge(ids[:, :-1], ids[:, 1:])
        while len(ids):
            width = ids.shape[1]
            best = ranks.argmin(axis=1) if width > 1 else np.zeros(len(ids), np.int64)
            lowest = ranks[np.arange(len(ids)), best] if width > 1 else np.full(len(ids), _NONE)
            done = lowest == _NONE
            if done.any():
                out[at[done], :width] = ids[done]
                ids, ranks, at, best, lowest = ids[~done], ranks[~done], at[~done], best[~done], lowest[~done]
                if not len(ids):
                    break
            row = np.arange(len(ids))
            ids[row, best] = lowest
            keep = np.ones(ids.shape, bool)
            keep[row, best + 1] = False
            ids = ids[keep].reshape(len(row), width - 1)
            keep = np.ones(ranks.shape, bool)
            keep[row, best] = False
            ranks = ranks[keep].reshape(len(row), width - 2)
            left, right = np.flatnonzero(best > 0), np.flatnonzero(best < width - 2)
            ranks[left, best[left] - 1] = self.merge(ids[left, best[left] - 1], ids[left, best[left]])
            ranks[right, best[right]] = self.merge(ids[right, best[right]], ids[right, best[right] + 1])
        return out

    def encode_chunks(self, chunks: list[str]) -> TokenLists:
        """Ids of chunks of text, each split by ``SPLIT`` and merged piece by piece."""
        pieces = [SPLIT.findall(chunk) for chunk in chunks]
        ids, lengths = self.encode_words([piece.encode() for of_chunk in pieces for piece in of_chunk])
        total = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(total[np.concatenate([[0], np.cumsum([len(p) for p in pieces], dtype=np.int64)])])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids. Ids outside the vocabulary and null ids have no bytes."""
        ids = ids.cast(pa.large_list(pa.int64()))
        offsets = ids.offsets.to_numpy()
        values = ids.values.slice(offsets[0], offsets[-1] - offsets[0]).fill_null(-1).to_numpy()
        known = (values >= 0) & (values < len(self.token_length))
        safe = np.where(known, values, 0)
        lengths = np.where(known, self.token_length[safe], 0)
        total = np.concatenate([[0], np.cumsum(lengths)])[offsets - offsets[0]]
        data = self.token_bytes[ragged(self.token_start[safe], lengths)]
        missing = ids.is_null()
        nulls = pa.array(~missing.to_numpy(zero_copy_only=False)).buffers()[1] if ids.null_count else None
        buffers = [nulls, pa.py_buffer(total.astype(np.int32)), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


@lru_cache(2)
def vocabulary(ranks: bytes) -> Vocabulary:
    """The vocabulary of a rank file's content, built once per worker process."""
    return Vocabulary(ranks)


def read_ranks(path: str) -> bytes:
    """The content of a rank file (under a megabyte), which goes along with the tasks."""
    with open(path, "rb") as f:
        return f.read()


def with_token_ids(df: DataFrame, ranks: bytes, text: str = "text", name: str = "token_ids") -> DataFrame:
    """Add the token ids (array of int) of every text."""

    def encode(part: pa.RecordBatch) -> list[pa.Array]:
        texts = part.column(text)
        ids, lengths = vocabulary(ranks).encoder(texts)
        offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
        missing = np.append(texts.is_null().to_numpy(zero_copy_only=False), False)
        if texts.null_count:
            offsets = pa.array(offsets.to_numpy(), mask=missing)
        return [pa.ListArray.from_arrays(offsets, pa.array(ids))]

    return with_arrow_columns(df, text, [T.StructField(name, T.ArrayType(T.IntegerType()))], encode)


def with_decoded(df: DataFrame, ranks: bytes, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """Add the bytes (binary) that the token ids stand for."""
    kept = df.drop(name)
    schema = T.StructType([*kept.schema.fields, T.StructField(name, T.BinaryType())])

    def decode(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield pa.RecordBatch.from_arrays([*part.columns, vocabulary(ranks).decode(part.column(ids))], names=schema.names)

    return kept.mapInArrow(decode, schema)
