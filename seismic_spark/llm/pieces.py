"""SentencePiece encoding and decoding for merge-type vocabularies.

Every pair of adjacent symbols that is a piece waits in an agenda ordered by score, leftmost
first among equals. The best pair merges, its new neighbours join the agenda, and so on
until it is empty. No piece has a space mark after another character, so a text's words merge
independently, and words met before are looked up. Signs at a word's end are cut off where no piece
joins them to it.

After each slice of an Arrow batch, the ids of its new words are compared with those that the
sentencepiece library gives; should they differ, the library's hold.

Token ids are packed as little-endian 32-bit numbers. A null text has null ids, which decode to
null; an empty text has the begin and end ids alone.
"""

from __future__ import annotations

import struct
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from seismic_spark.llm.arrow_text import with_arrow_columns

SPACE = "▁"
MAX_KNOWN_CHARS = 16_000_000
_WORD = regex.compile(f"{SPACE}+[^{SPACE}]*")
_INSIDE = regex.compile(f"[^{SPACE}]{SPACE}")
_SIGNS = "#$%&*!?.,;:()\"'|\n"


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceEncoder(dict):
    """Packed ids of words, each named without the space mark that it starts with."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = library = SentencePieceProcessor(model_proto=model)
        everything = range(library.get_piece_size())
        pieces = [library.id_to_piece(i) for i in everything]
        plain = [i for i in everything if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.ids = {pieces[i]: i for i in plain}
        self.cost = {pieces[i]: -library.get_score(i) for i in plain if len(pieces[i]) > 1}
        self.joined = {piece[i : i + 2] for piece in self.cost for i in range(len(piece) - 1)}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(_INSIDE.search(piece) for piece in self.cost) or not all(map(library.is_byte, self.bytes)):
            raise ValueError("the model must have byte pieces, and space marks at the start of pieces only")
        self.begin, self.end = packed([library.bos_id()]), packed([library.eos_id()])
        self.parts: dict[str, bytes] = {}
        self.new: list[str] = []
        self.chars = 0

    def merged(self, text: str) -> list[str]:
        """The symbols of ``text`` after all merges."""
        cost, n = self.cost, len(text)
        end = list(range(1, n + 1))  # of the symbol that starts here; 0 if none does
        begin = list(range(-1, n))  # of the symbol that ends here
        agenda = [(cost[pair], i, i + 1, i + 2) for i in range(n - 1) if (pair := text[i : i + 2]) in cost]
        heapify(agenda)
        while agenda:
            _, left, right, stop = heappop(agenda)
            if end[left] != right or end[right] != stop:
                continue  # one of the two has merged with another symbol
            end[left], end[right], begin[stop] = stop, 0, left
            if left and (pair := text[begin[left] : stop]) in cost:
                heappush(agenda, (cost[pair], begin[left], left, stop))
            if stop < n and (pair := text[left : end[stop]]) in cost:
                heappush(agenda, (cost[pair], left, stop, end[stop]))
        return [text[i:stop] for i, stop in enumerate(end) if stop]

    def part(self, text: str) -> bytes:
        """Packed ids of a stretch of text that merges on its own."""
        ids: list[int] = []
        for symbol in self.merged(text):
            known = self.ids.get(symbol)
            if known is None:
                ids.extend(self.bytes[b] for b in symbol.encode())
            else:
                ids.append(known)
        self.parts[text] = found = packed(ids)
        self.chars += len(text)
        return found

    def __missing__(self, word: str) -> bytes:
        text = SPACE + word
        parts = [text]
        body = text.rstrip(_SIGNS)
        if len(body) < len(text) and text[len(body) - 1 : len(body) + 1] not in self.joined:
            parts = [body, text[len(body) :]]
        self[word] = found = b"".join([self.parts.get(part) or self.part(part) for part in parts])
        self.new.append(word)
        self.chars += len(word)
        return found

    def _check(self) -> bool:
        """Compare new words with the library; false if any differed and was put right."""
        words = [word for word in self.new if word]  # the library drops a space mark that stands alone
        self.new = []
        agree = True
        for word, ids in zip(words, self.library.encode(words, num_threads=1), strict=True):
            if self[word] != (theirs := packed(ids)):
                self[word], agree = theirs, False
        return agree

    def encode(self, texts: list[str | None]) -> list[bytes | None]:
        """Packed ids of each text, between the begin and end ids."""
        if self.chars > MAX_KNOWN_CHARS:
            self.clear()
            self.parts.clear()
            self.chars = 0
        while True:
            found = [
                None if text is None else b"".join((self.begin, *map(self.__getitem__, words(text)), self.end)) for text in texts
            ]
            if self._check():
                return found


def words(text: str) -> list[str]:
    """The text's words, each without the space mark before it; marks before that one stay."""
    if not text:
        return []
    if text[0] == " " or "  " in text or SPACE in text:
        return [word[1:] for word in _WORD.findall(SPACE + text.replace(" ", SPACE))]
    return text.split(" ")


@lru_cache(2)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model file's content, built once per worker process."""
    return PieceEncoder(model)


def read_model(path: str) -> bytes:
    """The content of a model file (under a megabyte), which goes along with the tasks."""
    with open(path, "rb") as f:
        return f.read()


def with_piece_ids(df: DataFrame, model: bytes, text: str = "text", name: str = "tokens") -> DataFrame:
    """Add the packed token ids (binary) of every text, with begin and end ids."""

    def encode(part: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(encoder(model).encode(part.column(text).to_pylist()), pa.binary())]

    return with_arrow_columns(df, text, [T.StructField(name, T.BinaryType())], encode)


def with_piece_text(df: DataFrame, model: bytes, tokens: str = "tokens", name: str = "decoded") -> DataFrame:
    """Add the text (string) that packed token ids stand for, as the sentencepiece library decodes them."""

    def decode(part: pa.RecordBatch) -> list[pa.Array]:
        column = part.column(tokens)
        ids = [np.frombuffer(value, "<u4").tolist() for value in column.to_pylist() if value is not None]
        texts = iter(encoder(model).library.decode(ids, num_threads=1) if ids else [])
        return [pa.array([next(texts) if valid else None for valid in column.is_valid().to_pylist()], pa.string())]

    return with_arrow_columns(df, tokens, [T.StructField(name, T.StringType())], decode)
