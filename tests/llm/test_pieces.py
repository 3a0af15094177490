"""The agenda of pairs against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from seismic_spark.llm import queries
from seismic_spark.llm.pieces import PieceEncoder, packed, read_model, with_piece_ids, with_piece_text

TEXTS = ["a b  c ", " lead", "  ", "", None, "日本語 テキスト\t\0x", "a" * 3000, "end.\nwww.x.com $$$ 3.14!", "<s> </s> <0x41> ▁ ▁▁x", "😀 é́", "a b  c "]


@pytest.fixture(scope="module")
def model() -> bytes:
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_merges_equal_the_library_without_its_help(model, monkeypatch):
    encoder, library = PieceEncoder(model), SentencePieceProcessor(model_proto=model)
    monkeypatch.setattr(encoder, "_check", lambda: True)
    rng = random.Random(1)
    vocabulary = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    for alphabet, most in (("ab ▁", 12), ("the in er\n\t\0.,é日本😀<>s/|▁ ", 14), (vocabulary, 5)):
        texts = ["".join(rng.choices(alphabet, k=rng.randint(0, most))) for _ in range(10_000)]
        want = [packed(ids) for ids in library.encode(texts, add_bos=True, add_eos=True)]
        assert encoder.encode(texts) == want


def test_the_library_puts_wrong_ids_right(model, monkeypatch):
    encoder = PieceEncoder(model)
    monkeypatch.setattr(encoder, "merged", list)
    assert encoder.encode(["the end"]) == [packed(encoder.library.encode("the end", add_bos=True, add_eos=True))]


def test_forgetting_known_words_changes_nothing(model, monkeypatch):
    monkeypatch.setattr("seismic_spark.llm.pieces.MAX_KNOWN_CHARS", 10)
    encoder = PieceEncoder(model)
    assert [encoder.encode(["many words here"]) for _ in range(3)] == [PieceEncoder(model).encode(["many words here"])] * 3


def test_columns_round_trip(table, model):
    library = SentencePieceProcessor(model_proto=model)
    rows = table(list(enumerate(TEXTS)), ["tokens", "decoded"])
    rows = with_piece_text(with_piece_ids(rows, model), model).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id]
        if text is None:
            assert r.tokens is None and r.decoded is None
            continue
        want = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(r.tokens, "<u4").tolist() == want
        assert r.decoded == library.decode(want)
    assert with_piece_text(with_piece_ids(table([]), model), model).count() == 0


def test_query_reports_digests_of_every_document(spark, table, model, tmp_path):
    table([*enumerate(TEXTS), (None, "no id")]).write.parquet(f"{tmp_path}/documents.parquet")
    library = SentencePieceProcessor(model_proto=model)
    rows = queries.piece_round_trip(spark, str(tmp_path)).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        ids = library.encode("no id" if r.doc_id is None else TEXTS[r.doc_id] or "", add_bos=True, add_eos=True)
        digest = lambda data: hashlib.sha256(data).hexdigest()
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(packed(ids)), digest(library.decode(ids).encode()))
