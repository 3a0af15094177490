"""Connected groups of a link table, by repeated joins and no graph in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismic_spark.session import work_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every linked node but the roots.

    ``links`` has bigint columns ``src`` and ``dst``. Each pass hangs the neighbours of
    every node onto its smallest neighbour, first the larger ones, then the smaller
    ones, until only stars around the roots are left; the number of passes grows with
    the logarithm of the longest path. Every pass is checkpointed to the shared folder.
    """
    work_dir(links.sparkSession)  # a local session without a checkpoint folder gets one
    down = links.filter("src != dst").select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("root")
    ).distinct().checkpoint()
    before = None
    while True:
        both = down.unionByName(down.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        larger = both.filter("root > node").join(smallest, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        smallest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(smallest, "node").filter("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        down = smaller.unionByName(smallest.withColumnRenamed("least", "root")).distinct().checkpoint()
        state = down.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            return down
        before = state
