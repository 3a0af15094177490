"""Text statistics against plain Python, and the forest's verdicts on texts it has not seen."""

from __future__ import annotations

import random

from seismic_spark.llm.quality import fit_quality_forest, with_quality


def _plain(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, lines, seen, copies = text.split(), text.split("\n"), set(), 0
    for line in lines:
        if line.split():
            copies += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), copies, len(again)


def _texts(rng: random.Random, n: int, good: bool) -> list[str]:
    words = [[rng.choice(["ra", "lé", "to", "mi"]) * rng.randint(1, 3) + str(rng.randint(0, 99)) for _ in range(80)] for _ in range(n)]
    return [" ".join(w) if good else " ".join(f"{x.upper()}!!" for x in w) for w in words]


def test_statistics_and_verdicts(table, spark):
    rng = random.Random(1)
    texts = _texts(rng, 300, True) + _texts(rng, 60, False)
    odd = [None, "", "one # two", "a b c a b c\nsame\nsame\n\n \n \n", "x y " * 60]
    documents = table([*enumerate(texts), *((1000 + i, t) for i, t in enumerate(odd))], ["kept"])
    labels = spark.createDataFrame(
        [(i, int(i < 300), 0) for i in range(0, 360, 2)] + [(2, None, 0), (None, 1, 0), (4, 7, 0)], "doc_id bigint, quality int, toxic int"
    )
    rows = {r.doc_id: r for r in with_quality(documents, fit_quality_forest(documents, labels)).collect()}
    for i, text in [(1000 + i, t) for i, t in enumerate(odd)] + [(0, texts[0]), (359, texts[359])]:
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _plain(text), text
    assert all(rows[i].base_failed and not rows[i].kept for i in range(1000, 1005))
    assert all(rows[i].kept for i in range(1, 300, 2))
    assert not any(rows[i].kept for i in range(301, 360, 2))


def test_without_labels_only_the_rules_apply(table, spark):
    documents = table([(1, " ".join(map(str, range(60)))), (2, "short")])
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert {r.doc_id: r.kept for r in with_quality(documents, fit_quality_forest(documents, none)).collect()} == {1: True, 2: False}
    assert with_quality(table([]), fit_quality_forest(table([]), none)).count() == 0
