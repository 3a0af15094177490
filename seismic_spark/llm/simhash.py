"""Near-duplicate groups by SimHash with deletion-variant signatures.

A text's fingerprint has a bit for each bit position that is set in more than half
of its shingles' hashes. Fingerprints that differ in at most ``distance`` bits are
linked, and linked texts, directly or through others, form one group.

To find links without comparing all pairs, the 64 bits are cut into
``(distance + 2) // 2`` segments: two linked fingerprints then agree in one segment
but for one bit at most. Every fingerprint is listed under each of its segments with
each one of the bits left out, 64 keys in all, an equality join on the keys finds
the candidates, and the join condition verifies the distance on all 64 bits.

Copies never multiply: equal fingerprints are merged into one row first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismic_spark.llm.arrow_text import with_arrow_columns
from seismic_spark.operators.components import smallest_reachable
from seismic_spark.session import work_dir

BITS = 64


def shingle_hashes(text: bytes, length: int) -> list[int]:
    """XXH64 (seed 42) of every run of ``length`` words, lower-cased in A-Z and joined by spaces.

    A text with fewer words is one run; a text without words has none.
    """
    words = text.lower().split()
    joined = memoryview(b" ".join(words))
    digest = xxhash.xxh64_intdigest
    if len(words) <= length:
        return [digest(joined, 42)] if words else []
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes)
    starts = (ends - sizes).tolist()
    return [digest(joined[a:b], 42) for a, b in zip(starts, (ends[length - 1 :] - 1).tolist(), strict=False)]


def fingerprints(texts: pa.Array, length: int) -> np.ndarray:
    """The signed 64-bit fingerprint of each text; zero for a null text or one without words."""
    out = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        hashes = shingle_hashes(text or b"", length)
        if hashes:
            bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
            out[i] = np.packbits(majority, bitorder="little").view("<i8")[0]
    return out


def with_fingerprint(df: DataFrame, shingle_words: int = 4, text: str = "text", name: str = "simhash") -> DataFrame:
    """Add each text's fingerprint as a bigint column."""
    return with_arrow_columns(
        df, text, [T.StructField(name, T.LongType())], lambda part: [pa.array(fingerprints(part.column(text), shingle_words))]
    )


def _segments(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    count = (distance + 2) // 2
    cuts = [BITS * k // count for k in range(count + 1)]
    return [(low, high - low) for low, high in zip(cuts, cuts[1:], strict=False)]


def _mask(low: int, width: int) -> Column:
    """A signed 64-bit number with ``width`` bits set from bit ``low``."""
    value = ((1 << width) - 1) << low
    return F.lit(value - (1 << BITS) if value >> (BITS - 1) else value).cast("bigint")


def _variants(value: Column, distance: int) -> Column:
    """Every segment of ``value`` with each one of its bits left out, marked with the bit."""
    return F.array(
        *(
            F.struct(
                F.lit(bit).alias("bit"),
                value.bitwiseAND(_mask(low, width)).bitwiseAND(F.bitwise_not(_mask(bit, 1))).alias("rest"),
            )
            for low, width in _segments(distance)
            for bit in range(low, low + width)
        )
    )


def _first_shared_bit(difference: Column, distance: int) -> Column:
    """The first variant under which two values with this exclusive-or meet, so that each pair counts once."""
    found = F.lit(None).cast("int")
    for low, width in reversed(_segments(distance)):
        part = difference.bitwiseAND(_mask(low, width))
        left_out = F.when(part == 0, low).otherwise(F.bit_count(part.bitwiseXOR(part - 1)) - 1)
        found = F.when(F.bit_count(part) <= 1, left_out).otherwise(found)
    return found


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``src`` < ``dst`` of the distinct values in ``simhash`` that differ in at most ``distance`` bits.

    The values are spread over all shuffle partitions first, as each one grows into 64 keys. Spark's estimate of
    sizes doesn't count that growth, so the join is told to sort both sides instead of collecting one on the driver.
    """
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = prints.select("simhash").repartition(parts, F.xxhash64("simhash"))
    keyed = spread.select(F.col("simhash").alias("src"), F.explode(_variants(F.col("simhash"), distance)).alias("key"))
    a = keyed.select("key.bit", "key.rest", "src")
    b = a.withColumnRenamed("src", "dst")
    difference = F.col("src").bitwiseXOR(F.col("dst"))
    near = (
        (F.col("src") < F.col("dst"))
        & (F.bit_count(difference) <= distance)
        & (F.col("bit") == _first_shared_bit(difference, distance))
    )
    return a.join(b.hint("merge"), ["bit", "rest"]).filter(near).select("src", "dst")


def simhash_groups(
    documents: DataFrame, shingle_words: int = 4, distance: int = 4, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """``doc_id``, ``simhash`` and ``component_id`` (the group's smallest id) for every row.

    Null and empty texts have the fingerprint zero and are linked like any other. Rows
    with a null id get their group's id, null if no row of the group has one.
    """
    work_dir(documents.sparkSession)
    rows = with_fingerprint(documents.select(F.col(key).alias("doc_id"), F.col(text).alias("_text")), shingle_words, "_text")
    rows = rows.select("doc_id", "simhash").checkpoint()
    prints = rows.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    roots = smallest_reachable(fingerprint_links(prints, distance)).withColumnRenamed("node", "simhash")
    grouped = prints.join(roots, "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Both tables grow with the documents, so neither is broadcast.
    named = grouped.join(smallest.hint("merge"), "root").select("simhash", "component_id")
    return rows.join(named.hint("merge"), "simhash").select("doc_id", "simhash", "component_id")
