"""Token ids against the tokenizer libraries, and exact round trips."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from seismic_spark.llm.bpe import read_ranks, with_decoded, with_token_ids
from seismic_spark.llm.chunks import SPLIT, SPLIT_PATTERN, cut
from seismic_spark.llm.token_files import read_token_files, write_token_files

TEXTS = ["it's  a 'second ''s\n\n end", "日本語 テキスト \t x", "a" * 2000, "\0 a \0", "", None, "word, word.\nNext 3.14 <|endoftext|> ", "😀😀 é́"]


def _folder(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_cuts_agree_with_the_split_pattern():
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choices("ab'sé1 \n\t.,!_  \0", k=rng.randint(0, 9)))
        assert [p for chunk in cut(text) for p in SPLIT.findall(chunk)] == SPLIT.findall(text)


def test_byte_pairs_match_the_library_and_decode(table):
    ranks = read_ranks(_folder("byte_bpe_multi_50k.tiktoken"))
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
    rows = with_decoded(with_token_ids(table(list(enumerate(TEXTS)), ["token_ids"]), ranks), ranks).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id]
        assert r.token_ids == (None if text is None else library.encode_ordinary(text))
        assert r.decoded == (None if text is None else text.encode())
    assert with_token_ids(table([]), ranks).count() == 0


def test_files_hold_all_documents_in_order(table):
    with open(_folder("byte_bpe_50k.json"), encoding="utf-8") as f:
        source = f.read()
    library = Tokenizer.from_str(source)
    library.encode_special_tokens = True
    rows = read_token_files(write_token_files(table([*enumerate(TEXTS), (3, "again"), (None, "x")]), source, end_id=2)).collect()
    rows.sort(key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, 4, 5, 6, 7]
    position = 0
    for r in rows:
        assert r.start == position
        position += r.n_tokens
        if r.doc_id not in (None, 3):
            want = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
            assert np.frombuffer(r.tokens, "<u4").tolist() == [*want, 2]
    assert read_token_files(write_token_files(table([]), source, end_id=2)).count() == 0
