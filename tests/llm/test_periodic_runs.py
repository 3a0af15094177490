"""Periodic runs against a search of every start and period."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from seismic_spark.llm import queries
from seismic_spark.llm.periodic_runs import find_runs, with_periodic_runs


def every_run(words, min_length=12):
    """All maximal stretches of every period; the smallest period of each counts."""
    runs = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(min_length, 2 * p):
                runs.setdefault((i, j + p - i), p)
            i = max(j, i) + 1
    return sorted((start, length, p) for (start, length), p in runs.items())


def periodic(rng, letters, n):
    words = rng.choices(letters, k=n)
    for _ in range(rng.randint(0, 3)):
        a, p = rng.randrange(n), rng.randint(1, n)
        for i in range(a, min(n, a + rng.randint(p, 5 * p))):
            words[i] = words[a + (i - a) % p]
    return words


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


@pytest.mark.parametrize("min_length", [2, 5, 12, 30])
def test_runs_equal_brute_force(min_length):
    rng = random.Random(min_length)
    for _ in range(150):
        texts = [periodic(rng, "abcdefgh"[: rng.randint(1, 8)], rng.randint(1, 90)) if rng.random() > 0.1 else [] for _ in range(rng.randint(1, 5))]
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        codes = np.array([ord(w) for t in texts for w in t], np.uint64)
        want = [(start + at, n, p) for t, at in zip(texts, offsets[:-1], strict=True) for start, n, p in every_run(t, min_length)]
        assert list(zip(*(c.tolist() for c in find_runs(codes, offsets, min_length)), strict=True)) == want


def test_words_of_one_letter_and_of_two_that_never_overlap_themselves():
    """Equal words throughout are one run; the Thue-Morse sequence has squares, but nothing longer."""
    start, length, period = find_runs(np.zeros(50_000, np.uint64), np.array([0, 50_000]))
    assert (start.tolist(), length.tolist(), period.tolist()) == ([0], [50_000], [1])
    bits = np.array([i.bit_count() % 2 for i in range(1 << 14)], np.uint64)
    start, length, period = find_runs(bits, np.array([0, len(bits)]))
    assert len(start) and (length == 2 * period).all()


def test_columns_of_odd_texts(spark, table):
    line = "the same line again\n" * 6
    texts = [f"before it {line} after", "x " * 40, "", None, " \n", "one", line, "é " * 12 + "ü " * 12]
    rows = with_periodic_runs(table(list(enumerate(texts)), ["runs", "collapsed", "start"])).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = (texts[r.doc_id] or "").split()
        want = every_run(words)
        assert [tuple(run) for run in r.runs] == want
        assert r.collapsed == collapsed(words, want)
        assert r.start == "own"
    assert with_periodic_runs(table([])).count() == 0


def test_report_names_the_longest_run(spark, table):
    texts = ["a b c " * 5 + "x y " * 7 + "z " * 15, None, "no run here", "q " * 30]
    rows = {r.doc_id: r for r in queries.periodic_run_report(table(list(enumerate(texts)))).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs, r = every_run(words), rows[i]
        assert r.n_runs == len(runs)
        longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None))
        assert (r.start, r.length, r.period) == longest
        assert r.exponent_milli == (1000 * r.length // r.period if runs else None)
        assert r.runs_sha256 == digest("".join(f"{s},{n},{p}\n" for s, n, p in runs))
        assert r.collapsed_sha256 == digest(collapsed(words, runs))
