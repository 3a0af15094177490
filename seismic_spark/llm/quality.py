"""Quality rules: text statistics, fixed rules on them, and an isolation forest for the rest.

Two rules reject a text outright: fewer than ``MIN_WORDS`` words, or more than
half of its words inside repeated three-word windows. The remaining texts are
judged by an isolation forest: random splits of the statistics separate unusual
texts after few steps, so a short mean path marks an anomaly. The path length
below which a text is rejected is calibrated on labelled texts.

The forest is fitted on a bounded, repeatable sample of labelled texts
(``sample_rows``); statistics and verdicts cover every text in full.

A null text counts as empty and an empty text fails the word minimum. Texts that
repeat get the same verdict. Without usable labels only the fixed rules apply.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismic_spark.llm.arrow_text import (
    byte_sums,
    mixed,
    per_text,
    span_hashes,
    spans_outside,
    utf8,
    with_arrow_columns,
    word_spans,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_ROWS = 20_000

RULE_STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
STATISTICS = [*RULE_STATISTICS, "n_capitals", "n_marks"]


def _byte_class(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_SYMBOL = _byte_class(b"#*$%&|<>")
_CAPITAL = _byte_class(bytes(range(65, 91)))
_MARK = _byte_class(b"!?\"'()[]{}=+/\\^_`~@:;-")


def _repeats(keys: np.ndarray) -> np.ndarray:
    """For each key, how often it occurs."""
    _, where, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[where]


def _later_copies(keys: np.ndarray) -> np.ndarray:
    """Whether each key has occurred before."""
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    return later


def statistics(texts: pa.Array) -> np.ndarray:
    """One row per text with the columns of ``STATISTICS``."""
    data, offsets = utf8(texts)
    out = np.zeros((len(texts), len(STATISTICS)), np.int64)
    if not len(data):
        return out
    sums = byte_sums(data)
    starts, ends, words = word_spans(data, offsets)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    salt = mixed(np.arange(1, len(texts) + 1, dtype=np.uint64))

    line_start, line_end, lines = spans_outside(data == 0x0A, offsets)
    with_word = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_keys = span_hashes(sums, line_start, line_end) ^ np.repeat(salt, np.diff(lines))
    copied = np.zeros(len(line_keys), bool)
    copied[with_word] = _later_copies(line_keys[with_word])

    repeated = np.zeros(len(starts), bool)
    if len(starts) > 2:
        h = span_hashes(sums, starts, ends)
        text_of = np.repeat(np.arange(len(texts)), np.diff(words))
        whole = np.flatnonzero(text_of[:-2] == text_of[2:])
        windows = mixed(mixed(h[whole] + salt[text_of[whole]]) ^ h[whole + 1]) ^ h[whole + 2]
        again = whole[_repeats(mixed(windows)) > 1]
        for k in range(3):
            repeated[again + k] = True

    out[:, 0] = np.diff(words)
    out[:, 1] = per_text(characters[ends] - characters[starts], words)
    out[:, 2] = per_text(_SYMBOL[data], offsets)
    out[:, 3] = per_text(copied, lines)
    out[:, 4] = per_text(repeated, words)
    out[:, 5] = per_text(_CAPITAL[data], offsets)
    out[:, 6] = per_text(_MARK[data], offsets)
    return out


def base_failed(stats: np.ndarray) -> np.ndarray:
    """The fixed rules."""
    n_words, n_repeat = stats[:, 0], stats[:, 4]
    return (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)


def _features(stats: np.ndarray) -> np.ndarray:
    """Shares between 0 and 1 that don't depend on the text's length: of symbols, marks, repeated words and
    copied lines per word, and of capitals per character."""
    words, characters = np.maximum(stats[:, :1], 1), np.maximum(stats[:, 1], 1)
    return np.clip(np.column_stack([stats[:, [2, 3, 4, 6]] / words, stats[:, 5] / characters]), 0, 1)


def _expected_path(n: int) -> float:
    """Mean depth at which a search in a random binary tree of ``n`` leaves ends."""
    return 0.0 if n < 2 else 2 * (math.log(n - 1) + 0.5772156649 - (n - 1) / n) if n > 2 else 1.0


@dataclass(frozen=True)
class IsolationForest:
    """Random split trees, one row of nodes per tree; leaves point to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    path: np.ndarray
    depth: int
    min_path: float = -1.0

    def paths(self, x: np.ndarray) -> np.ndarray:
        """Mean path length of each row."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, threshold, child, path in zip(self.feature, self.threshold, self.child, self.path, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = child[node, (x[rows, feature[node]] >= threshold[node]).astype(np.int64)]
            total += path[node]
        return total / max(len(self.feature), 1)

    def keeps(self, stats: np.ndarray) -> np.ndarray:
        """The verdict on each row of statistics."""
        return ~base_failed(stats) & (self.paths(_features(stats)) >= self.min_path)


def grow_forest(x: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 11) -> IsolationForest:
    """Fit on the rows of ``x``: each tree cuts the unit cube at random and counts its own sample in the cells.

    Cuts fall anywhere in a cell, also where no row of the sample lies, so that a text unlike all of them
    soon stands alone.
    """
    rng = np.random.default_rng(seed)
    sample = min(sample, len(x))
    depth = max(1, math.ceil(math.log2(max(sample, 2))))
    size = 2 << depth
    feature, child = np.zeros((trees, size), np.int64), np.zeros((trees, size, 2), np.int64)
    threshold, path = np.zeros((trees, size)), np.zeros((trees, size))
    for t in range(trees):
        rows = x[rng.choice(len(x), sample, replace=False)]
        used, todo = 1, [(0, rows, 0, np.zeros(x.shape[1]), np.ones(x.shape[1]))]
        while todo:
            node, rows, level, low, high = todo.pop()
            if level == depth or len(rows) < 2:
                child[t, node], path[t, node] = node, level + _expected_path(len(rows))
                continue
            f = rng.integers(x.shape[1])
            at = rng.uniform(low[f], high[f])
            right = rows[:, f] >= at
            feature[t, node], threshold[t, node], child[t, node] = f, at, (used, used + 1)
            below, above = high.copy(), low.copy()
            below[f] = above[f] = at
            todo += [(used, rows[~right], level + 1, low, below), (used + 1, rows[right], level + 1, above, high)]
            used += 2
    return IsolationForest(feature, threshold, child, path, depth)


NO_FOREST = IsolationForest(*(np.zeros((0, 1)) for _ in range(4)), depth=0)


def calibrated(forest: IsolationForest, stats: np.ndarray, good: np.ndarray) -> IsolationForest:
    """Set the shortest path that is kept: the one that best separates good from bad labelled rows.

    A good row lost weighs ten times as much as a bad row kept.
    """
    judged = ~base_failed(stats)
    paths, good = forest.paths(_features(stats[judged])), good[judged]
    order = np.argsort(paths, kind="stable")
    paths, good = paths[order], good[order]
    gain = np.concatenate([[0], np.cumsum(np.where(good, -10.0 / max(good.sum(), 1), 1.0 / max((~good).sum(), 1)))])
    possible = np.concatenate([[True], paths[1:] > paths[:-1], [False]])[: len(gain)]
    cut = int(np.argmax(np.where(possible, gain, -np.inf)))
    low = -1.0 if cut == 0 else (paths[cut - 1] + paths[cut]) / 2
    return IsolationForest(forest.feature, forest.threshold, forest.child, forest.path, forest.depth, float(low))


def fit_quality_forest(
    documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, text: str = "text"
) -> IsolationForest:
    """Forest and threshold from at most ``sample_rows`` labelled texts, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); other values are ignored.
    """
    sample = (
        labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("_quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    labelled = documents.select("doc_id", F.col(text).alias("_text")).join(F.broadcast(sample), "doc_id")
    rows = with_statistics(labelled, "_text").select("doc_id", "_quality", *STATISTICS).toPandas()
    rows = rows.sort_values(["doc_id", *STATISTICS])
    stats, good = rows[STATISTICS].to_numpy(np.int64).reshape(-1, len(STATISTICS)), rows["_quality"].to_numpy() == 1
    judged = ~base_failed(stats)
    if not (good & judged).any():
        return NO_FOREST
    return calibrated(grow_forest(_features(stats[judged & good])), stats, good)


def with_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of ``STATISTICS`` (bigint)."""
    fields = [T.StructField(name, T.LongType()) for name in STATISTICS]
    return with_arrow_columns(df, text, fields, lambda part: [pa.array(c) for c in statistics(part.column(text)).T])


def with_quality(df: DataFrame, forest: IsolationForest, text: str = "text") -> DataFrame:
    """Add the statistics, ``base_failed`` and the verdict ``kept`` to every row."""
    names = [*STATISTICS, "base_failed", "kept"]
    fields = [T.StructField(n, T.BooleanType() if n in names[-2:] else T.LongType()) for n in names]

    def judge(part: pa.RecordBatch) -> list[pa.Array]:
        stats = statistics(part.column(text))
        return [*map(pa.array, stats.T), pa.array(base_failed(stats)), pa.array(forest.keeps(stats))]

    return with_arrow_columns(df, text, fields, judge)
