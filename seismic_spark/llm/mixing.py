"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's documents, in order of id, form blocks of ``block_chars`` characters. A
document goes where the block that it starts in goes; one that is longer than a block
uses up the slots of all blocks it fills. A source with ``s`` of ``S`` shares is due one
block every ``S / s`` slots: its j-th block is released at slot ``floor((j-1) * S / s)``
and has its deadline at ``ceil(j * S / s)``. Giving each slot to the released block with
the earliest deadline interleaves the sources so that at every point each one is within
one block of its exact share, apart from the rest of a long document. The schedule repeats
after ``S`` slots, so it is worked out once per set of sources and every block finds its
slot by arithmetic.

When a source has no blocks left, the others go on in proportion to their shares.
Nothing is dropped or repeated. Rows that share an id share a place; a null source is a
source of its own; null and empty texts take one character's room. The sources themselves, one
row each, are handled on the driver.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismic_spark.session import work_dir

BLOCK_CHARS = 1 << 16
TOTAL_SHARES = 1000
TEMPERATURE = 0.7


def tempered_shares(sizes: Mapping[str, int], temperature: float = TEMPERATURE, total: int = TOTAL_SHARES) -> dict[str, int]:
    """Whole shares in proportion to ``size ** temperature``: below 1, small sources come up more often at first."""
    weights = {source: size**temperature for source, size in sizes.items()}
    scale = total / sum(weights.values()) if weights else 0
    return {source: max(1, round(weight * scale)) for source, weight in weights.items()}


def frame(shares: Mapping[str, int]) -> list[str]:
    """The sources in the order of one round of slots, one slot per share."""
    length = sum(shares.values())
    released: list[list[tuple[int, str]]] = [[] for _ in range(length)]
    for source, share in shares.items():
        for j in range(share):
            released[j * length // share].append((-(-(j + 1) * length // share), source))
    ready: list[tuple[int, str]] = []
    order = []
    for blocks in released:
        for block in blocks:
            heapq.heappush(ready, block)
        order.append(heapq.heappop(ready)[1])
    return order


def schedule(blocks: Mapping[str, int], shares: Mapping[str, int]) -> list[tuple]:
    """Where each source's blocks go: (source, first block, blocks per round, end, first slot, round length, slots).

    Block ``b`` has slot ``first slot + (b - first) // per round * length + slots[(b - first) % per round]``.
    """
    left = {source: n for source, n in sorted(blocks.items()) if n > 0}
    done, base, out = dict.fromkeys(left, 0), 0, []
    while left:
        order = frame({source: shares[source] for source in left})
        rounds = min(n // shares[source] for source, n in left.items())
        for count in (rounds, 1):
            slots: dict[str, list[int]] = {}
            for slot, source in enumerate(order):
                slots.setdefault(source, []).append(slot)
                if count == 1 and len(slots[source]) == left[source]:
                    order = order[: slot + 1]
                    break
            if not count:
                continue
            for source, at in slots.items():
                end = done[source] + count * len(at)
                out.append((source, done[source], len(at), end, base, len(order), at))
                left[source] -= end - done[source]
                done[source] = end
            base += count * len(order)
            if any(n == 0 for n in left.values()):
                break
        left = {source: n for source, n in left.items() if n > 0}
    return out


def mixed_slots(
    documents: DataFrame,
    shares: Mapping[str, int] | None = None,
    block_chars: int = BLOCK_CHARS,
    text: str = "text",
) -> DataFrame:
    """``doc_id``, ``source``, ``block`` within the source, the block's ``slot`` in the mix, and ``start``, the
    characters of the source before the document. One row per id.

    ``shares`` names whole shares by source; a source without shares counts one. By
    default they follow the sources' sizes (``tempered_shares``).
    """
    spark = documents.sparkSession
    work_dir(spark)
    size = F.greatest(F.length(F.coalesce(text, F.lit(""))), F.lit(1)).cast("bigint")
    rows = documents.select("doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"), size.alias("_size"))
    rows = rows.groupBy("doc_id").agg(F.min("_source").alias("_source"), F.sum("_size").alias("_size"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartitionByRange(parts, "_source", "doc_id").withColumn("_part", F.spark_partition_id()).checkpoint()

    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("_source", "_part").agg(F.sum("_size").alias("_sum"))
    offsets = sums.withColumn("_offset", F.coalesce(F.sum("_sum").over(before("_source").orderBy("_part")), F.lit(0))).drop("_sum")
    within = F.coalesce(F.sum("_size").over(before("_source", "_part").orderBy("doc_id")), F.lit(0))
    rows = placed.withColumn("_within", within).join(F.broadcast(offsets), ["_source", "_part"])  # a row per source and partition
    rows = rows.withColumn("start", F.col("_offset") + F.col("_within")).withColumn("block", F.expr(f"start div {block_chars}"))

    # A document longer than a block fills the following ones too, and their slots pass while it is read.
    sizes = {r["_source"]: r["n"] for r in sums.groupBy("_source").agg(F.sum("_sum").alias("n")).collect()}
    blocks = {source: -(-size // block_chars) for source, size in sizes.items()}
    if shares is None:
        own = tempered_shares(sizes)
    else:
        own = {source: max(1, shares.get(source[1:] if source else None, 1)) for source in blocks}
    plan = spark.createDataFrame(
        schedule(blocks, own),
        "_source string, _from bigint, _each bigint, _to bigint, _base bigint, _length bigint, _slots array<bigint>",
    )
    at = F.col("block") - F.col("_from")
    slot = F.col("_base") + F.expr("(block - _from) div _each") * F.col("_length") + F.get("_slots", (at % F.col("_each")).cast("int"))
    slots = (
        rows.select("_source", "block")
        .distinct()
        .join(F.broadcast(plan), "_source")
        .filter("block >= _from AND block < _to")
        .select("_source", "block", slot.alias("slot"))
    )
    return rows.join(slots, ["_source", "block"]).select(
        "doc_id",
        F.when(F.col("_source") != "", F.expr("substring(_source, 2)")).alias("source"),
        "block",
        "slot",
        "start",
    )


def in_mixed_order(documents: DataFrame, slots: DataFrame) -> DataFrame:
    """All rows of ``documents`` in the order of the mix, across and within partitions."""
    spark = documents.sparkSession
    place = slots.select(F.col("doc_id").alias("_id"), F.col("slot").alias("_slot"), F.col("start").alias("_start"))
    joined = documents.join(place, documents["doc_id"].eqNullSafe(place["_id"]))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["_slot", "_start"]
    return joined.repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("_id", *order)
