"""Repeated passages against brute force on small invented texts."""

from __future__ import annotations

import random
from collections import Counter

from seismic_spark.llm.repeated_bytes import without_repeated_bytes
from seismic_spark.llm.repeated_words import without_repeated_words


def _texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(4)
    words = ["ba", "né", "ko", "lu", "mi", "x,"]
    passage = " ".join(rng.choices(words, k=40))
    rows: list[tuple[int | None, str | None]] = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(30)]
    rows += [(30 + i, f"{rows[i][1]}\n{passage}  {rows[i + 1][1]}") for i in range(12)]
    rows += [(50, "ab " * 60), (51, "ab " * 45), (52, "zz" * 90), (53, None), (54, ""), (55, passage), (56, passage)]
    return rows


def test_words_match_brute_force(table):
    rows, n = _texts(), 12
    got = {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in without_repeated_words(table(rows, ["start"]), n).collect()}
    words = {i: (t or "").split() for i, t in rows}
    first: dict[tuple[str, ...], int] = {}
    for i, w in words.items():
        for k in range(len(w) - n + 1):
            first.setdefault(tuple(w[k : k + n]), i)
    for i, w in words.items():
        gone = {j for k in range(len(w) - n + 1) if first[tuple(w[k : k + n])] < i for j in range(k, k + n)}
        assert got[i] == (" ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone)), i


def test_bytes_match_brute_force(table):
    rows, n = _texts(), 40
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in without_repeated_bytes(table(rows, ["kept"]), n).collect()}
    data = {i: (t or "").encode() for i, t in rows}
    count = Counter(b[k : k + n] for b in data.values() for k in range(len(b) - n + 1))
    for i, b in data.items():
        gone = {j for k in range(len(b) - n + 1) if count[b[k : k + n]] > 1 for j in range(k, k + n)}
        spans = sum(j - 1 not in gone for j in gone)
        assert got[i] == (bytes(x for j, x in enumerate(b) if j not in gone), len(b), len(gone), spans), i


def test_repeated_rows_null_ids_and_empty_tables(table):
    text = " ".join(map(str, range(60)))
    rows = without_repeated_words(table([(None, text), (1, text), (1, text)]), 50).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, 60), (1, 60)]
    assert without_repeated_words(table([]), 50).count() == 0
    assert without_repeated_bytes(table([]), 50).count() == 0


def test_different_texts_may_share_an_id_or_have_none(table):
    rng = random.Random(9)
    text = lambda n: " ".join(str(rng.randint(100, 999)) for _ in range(n))
    passage, other = text(20), text(20)
    rows = [(None, f"{passage} {text(30)}"), (None, text(50)), (None, f"{text(9)} {other}"), (None, f"{text(5)} {other} {text(5)}")]
    rows += [(7, f"{text(12)} {passage}"), (7, text(40)), (7, f"{passage} {text(3)}"), (8, f"{text(2)} {other}"), (8, text(30))]
    n = 12
    words = [(i, t.split()) for i, t in rows]
    first: dict[tuple[str, ...], int] = {}
    for i, w in words:
        for k in range(len(w) - n + 1):
            first[tuple(w[k : k + n])] = min(i or 0, first.get(tuple(w[k : k + n]), 9))
    expected = []
    for i, w in words:
        gone = {j for k in range(len(w) - n + 1) if first[tuple(w[k : k + n])] < (i or 0) for j in range(k, k + n)}
        expected.append((i or 0, " ".join(x for j, x in enumerate(w) if j not in gone)))
    assert sorted((r.doc_id or 0, r.kept) for r in without_repeated_words(table(rows), n).collect()) == sorted(expected)

    n = 40
    count = Counter(t[k : k + n] for _, t in rows for k in range(len(t) - n + 1))
    expected = []
    for i, t in rows:
        gone = {j for k in range(len(t) - n + 1) if count[t[k : k + n]] > 1 for j in range(k, k + n)}
        expected.append((i or 0, "".join(x for j, x in enumerate(t) if j not in gone)))
    assert sorted((r.doc_id or 0, r.kept.decode()) for r in without_repeated_bytes(table(rows), n).collect()) == sorted(expected)
