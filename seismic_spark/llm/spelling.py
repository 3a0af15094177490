"""Grouping the spelling variants of a corpus's words by products of letter-count blocks.

A letter inserted or deleted changes one letter count by one, a letter replaced changes two. So the
squared distance between the letter counts of two words one edit apart is 1 or 2, and their
lengths are equal or adjacent. Words are packed into blocks of equal length and equally many letters
from each of a few groups of letters; a block meets the blocks that one edit can lead to. For two
blocks, NumPy takes all squared distances from one matrix product (a Gram matrix), and the few
pairs within reach are compared letter by letter.

Counting words is a partial aggregate over the texts. The number of distances grows with the square
of the number of different words, thinned out by the letter groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismic_spark.llm.arrow_text import utf8
from seismic_spark.session import work_dir

#: The letters that make up words: A to Z in either case, and the Latin-1 letters with their two signs.
LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters of about equal frequency in European languages; all others form a group of their own.
GROUPS = ("eèéêëdy", "aàáâäcz", "niì", "tslk", "rohv")

BLOCK_WORDS = 1024
BLOCK_LETTERS = 1 << 20


def word_counts(documents: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences, of all words with enough letters and occurrences.

    Words are unbroken runs of ``LETTERS``; only A to Z are lower-cased. A null text has none.
    """
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    counts = documents.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") >= min_count)


def _group_counts(word: Column) -> list[Column]:
    """How many letters of the word are in each of ``GROUPS``, and how many in none."""
    counts = [F.length(word) - F.length(F.translate(word, group, "")) for group in GROUPS]
    return [*counts, F.length(word) - sum(counts[1:], counts[0])]


def _reachable(cell: Column) -> Column:
    """The cells that a cell's words can reach by keeping, replacing or inserting one letter.

    Of two cells that reach each other by replacing, only one lists the other.
    """
    size = len(GROUPS) + 1
    one = lambda i, by=1: [by * (i == k) for k in range(size)]
    steps = [[0] * size, *map(one, range(size))]
    steps += [[a + b for a, b in zip(one(i, -1), one(j), strict=True)] for i in range(size) for j in range(i + 1, size)]
    return F.array(*(F.array(*(cell[k] + step[k] for k in range(size))) for step in steps))


def _letters(words: pa.Array) -> np.ndarray:
    """A row of letter codes for each word; all words must be equally long."""
    data, _ = utf8(pa.array([word.encode("latin-1") for word in words.to_pylist()], pa.binary()))
    return data.reshape(len(words), -1)


def _counted(letters: np.ndarray) -> np.ndarray:
    rows, length = letters.shape
    at = letters + 256 * np.arange(rows)[:, None]
    counts = np.bincount(at.ravel(), minlength=256 * rows).reshape(rows, 256)
    used = np.r_[97:123, 192:256]
    return counts[:, used].astype(np.float32 if length < 2000 else np.float64)  # whole numbers up to the squared length


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two letter blocks that differ by one letter; the second may be longer by one."""
    a, b = _counted(short), _counted(long)
    distance = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    one, other = np.nonzero((distance <= 2) & (distance > 0 if short.shape[1] < long.shape[1] else True))
    first, second = short[one], long[other]
    if short.shape[1] == long.shape[1]:
        near = (first != second).sum(axis=1) == 1
    else:
        before, after = first == second[:, :-1], first == second[:, 1:]
        head = np.logical_and.accumulate(before, axis=1).sum(axis=1)
        tail = np.logical_and.accumulate(after[:, ::-1], axis=1).sum(axis=1)
        near = head + tail >= short.shape[1]
    return one[near], other[near]


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for each word and each other word one edit away, in both directions.

    ``words`` has distinct ``word`` and ``n``; words are made of ``LETTERS`` without A to Z.
    """
    cells = words.withColumn("cell", F.array(*_group_counts(F.col("word"))))
    per_block = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(BLOCK_LETTERS / F.length("word"))))
    blocks_of = cells.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / F.first(per_block)).alias("blocks"))
    blocks = (
        cells.join(blocks_of, "cell")
        .groupBy("cell", F.pmod(F.xxhash64("word"), "blocks").alias("block"))
        .agg(F.collect_list(F.struct("word", "n")).alias("words"))
    )
    guests = blocks.select(F.col("cell").alias("home"), F.col("block").alias("guest"), F.col("words").alias("guests"), F.explode(_reachable(F.col("cell"))).alias("cell"))
    met = guests.join(blocks, "cell").filter("home != cell OR guest <= block")
    alone = F.col("home").eqNullSafe(F.col("cell")) & (F.col("guest") == F.col("block"))
    met = met.select("guests", "words", alone.alias("alone"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                guests, hosts = (batch.column(c)[row].values for c in ("guests", "words"))
                one, other = one_edit_apart(_letters(guests.field(0)), _letters(hosts.field(0)))
                if len(one):
                    pair = guests.take(pa.array(one)).flatten(), hosts.take(pa.array(other)).flatten()
                    # A block that meets itself, its words perhaps in another order, has each pair in both directions already.
                    directions = (pair,) if batch.column("alone")[row].as_py() else (pair, pair[::-1])
                    for (word, _), (near, near_n) in directions:
                        yield pa.RecordBatch.from_arrays([word, near, near_n], names=["word", "near", "near_n"])

    return met.mapInArrow(compare, "word string, near string, near_n bigint")


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The form that each word is probably a variant of.

    ``words`` has distinct ``word`` and ``n`` as from ``word_counts``. Adds ``n_near``, the number of words one
    edit away; ``form``, the most frequent of them (of equals the first in code-point order) if it is at least
    ``ratio`` times (2 or more) as frequent as the word, else null; ``form_n``, its occurrences; and ``root``, the last
    word that forms of forms lead to, the word itself if it has no form.
    """
    work_dir(words.sparkSession)  # a local session without a checkpoint folder gets one
    words = words.select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.order") >= ratio * F.col("n")
    found = (
        words.join(near, "word", "left")
        .select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("best.form")).alias("form"),
            F.when(frequent, -F.col("best.order")).alias("form_n"),
        )
        .checkpoint()
    )
    most = words.agg(F.max("n")).first()[0] or 1
    roots, reach = found.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), 1
    while ratio**reach < most:  # each form is ``ratio`` times as frequent, so chains are short
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
        reach *= 2
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
