"""Validation of a raw feed against the basic expectations of an event catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Report order of the checks.
CHECKS = [
    "rows",
    "repeated_rows",
    "repeated_versions",
    "revised_ids",
    "mag_missing",
    "coords_missing",
    "coords_out_of_range",
    "depth_missing",
    "depth_outside_0_700",
    "place_missing",
    "late_rows",
    "updated_before_time",
]


def feed_validation(feed: DataFrame) -> DataFrame:
    """One row per check with the number of feed rows (or ids) it finds.

    Row-level checks are conditional counts in one aggregate. Repeats need
    distinct counts: whole rows, (id, updated) versions, and ids with more
    than one version; each is a partial aggregate, so copies collapse on the
    map side. The one-row results are cross-joined (all one row) and turned
    into one row per check.
    """
    lat, lon, depth, mag = (F.col(c) for c in ("latitude", "longitude", "depth", "mag"))
    simple = feed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(mag.isNull() | F.isnan(mag)).alias("mag_missing"),
        F.count_if(lat.isNull() | lon.isNull()).alias("coords_missing"),
        F.count_if(~lat.between(-90, 90) | ~lon.between(-180, 180)).alias("coords_out_of_range"),
        F.count_if(depth.isNull()).alias("depth_missing"),
        F.count_if((depth <= 0) | (depth > 700)).alias("depth_outside_0_700"),
        F.count_if(F.col("place").isNull() | F.col("place").rlike(r"^\s*$")).alias("place_missing"),
        F.count_if(F.col("fetched_at") > F.col("time") + F.expr("INTERVAL 1 DAY")).alias("late_rows"),
        F.count_if(F.col("updated") < F.col("time")).alias("updated_before_time"),
    )
    distinct_rows = feed.distinct().agg(F.count(F.lit(1)).alias("_distinct_rows"))
    versions = feed.select("id", "updated").distinct()
    n_versions = versions.agg(F.count(F.lit(1)).alias("_versions"))
    revised = (
        versions.groupBy("id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("revised_ids"))
    )
    wide = (
        simple.crossJoin(distinct_rows)
        .crossJoin(n_versions)
        .crossJoin(revised)
        .withColumn("repeated_rows", F.col("rows") - F.col("_distinct_rows"))
        .withColumn("repeated_versions", F.col("rows") - F.col("_versions"))
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("value")) for c in CHECKS])
    )
    return wide.select(rows.alias("r")).select("r.check", "r.value")
