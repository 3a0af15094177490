"""Encoding each distinct word of a text only once.

Tokenizers that split texts at white space before they merge give a word the same
tokens wherever it stands. Texts are therefore cut around single spaces, line feeds, commas
and full stops, and only chunks not met before go through the tokenizer.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
import regex

from seismic_spark.llm.arrow_text import ragged

#: The split pattern of byte-level BPE: contractions, then letters, digits or other signs with a leading space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(SPLIT_PATTERN)

#: Where the cuts of ``cut`` would tear white space or signs apart that ``SPLIT`` keeps together.
_UNSAFE = tuple(map(re.compile, (r"[^\S \n]", r"\s\s(?:\s|\Z)", r"[.,](?<=[\W_].)", r"\0")))

MAX_KNOWN = 200_000

TokenLists = tuple[np.ndarray, np.ndarray]


def cut(text: str) -> list[str]:
    """Chunks of ``text`` at borders where ``SPLIT`` splits it too."""
    if any(unsafe.search(text) for unsafe in _UNSAFE):
        return SPLIT.findall(text)
    text = text.replace(" ", "\0 ").replace("\n", "\0\n\0").replace(",", "\0,").replace(".", "\0.")
    return text.split("\0")


class ChunkEncoder:
    """Token ids of texts by way of ``encode``, which gives the ids of many chunks (all ids, ids per chunk).

    Remembers up to about ``max_known`` chunks between calls and then starts anew.
    """

    def __init__(self, encode: Callable[[list[str]], TokenLists], max_known: int = MAX_KNOWN):
        self.encode, self.max_known = encode, max_known
        self._forget()

    def _forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> TokenLists:
        """All ids of the texts, one text after another, and the number of ids of each text."""
        if len(self.numbers) > self.max_known:
            self._forget()
        known, found, sizes = len(self.numbers), [], []
        for text in texts.to_pylist():
            chunks = cut(text) if text else []
            found.extend(map(self.numbers.__getitem__, chunks))
            sizes.append(len(chunks))
        if len(self.numbers) > known:
            ids, lengths = self.encode(list(self.numbers)[known:])
            self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
        chunk = np.array(found, np.int64)
        lengths = self.lengths[chunk]
        ids = self.ids[ragged((np.cumsum(self.lengths) - self.lengths)[chunk], lengths)]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(total[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])])
