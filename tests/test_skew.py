"""Hot keys: one event id with a third of all feed rows, one place with a third of all events."""

from __future__ import annotations

from pyspark.sql import functions as F

from seismic_spark.operators.catalog import current_catalog, merge_state
from seismic_spark.schema import FEED_SCHEMA

ROWS = 300_000


def _skewed_feed(spark):
    """Generated feed rows: ids 0..199999, plus 100000 re-downloads of id 'hot'."""
    return spark.range(ROWS).select(
        F.when(F.col("id") < ROWS // 3, F.lit("hot")).otherwise(F.concat(F.lit("ev"), F.col("id").cast("string"))).alias("id"),
        F.timestamp_seconds(F.lit(1_735_689_600) + F.col("id") % 86_400).alias("time"),
        (F.col("id") % 7).cast("double").alias("mag"),
        F.when(F.col("id") % 3 == 0, F.lit("5 km NE of Hot Springs")).otherwise(
            F.concat(F.lit("place "), (F.col("id") % 1000).cast("string"))
        ).alias("place"),
        # The hot id's copies carry three versions; its latest is updated at second 2.
        F.timestamp_seconds(F.lit(1_735_689_600) + F.when(F.col("id") < ROWS // 3, F.col("id") % 3).otherwise(0)).alias("updated"),
        F.timestamp_seconds(F.lit(1_735_700_000) + F.col("id")).alias("fetched_at"),
    )


def test_hot_id_collapses_to_one_current_row(spark):
    feed = _skewed_feed(spark)
    cur = current_catalog(feed, ["time", "mag", "place"])
    assert cur.count() == ROWS - ROWS // 3 + 1
    hot = cur.filter(F.col("id") == "hot").collect()
    assert len(hot) == 1 and hot[0].updated.second == 2
    # The earliest download of the latest version wins: id 2 is the first with id % 3 == 2.
    assert hot[0].mag == 2.0
    plan = cur._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan


def test_hot_id_state_keeps_only_distinct_versions(spark):
    feed = _skewed_feed(spark)
    full = feed.select(
        *[F.col(f.name) if f.name in feed.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA]
    )
    state = merge_state(full).filter(F.col("id") == "hot").first()
    assert len(state.updates) == 3

