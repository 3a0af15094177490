"""The history of a catalog: every version of an event with the period in which it was the current one.

Reports and models built on an earlier catalog can be reproduced from it. A version is current from its
arrival until a newer one arrives; one that arrives after a newer version, or with it, never is. Earlier
arrivals can only shorten the history that a table holds or add versions with their whole rows, so
versions that were never current can be left out for good: histories merge like the feed itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seismic_spark.functions.columns import nan_to_null

VALUES = ["time", "latitude", "longitude", "depth", "mag", "place", "status"]


def version_periods(arrivals: DataFrame) -> DataFrame:
    """``id, updated, valid_from, valid_to`` and the event's values for every version that was ever current.

    ``arrivals`` has ``id``, ``updated``, ``fetched_at`` and the values; of a version's copies the first fetched
    counts. Copies are combined before the shuffle, so only different versions of an id meet in one task.
    """
    versions = arrivals.groupBy("id", "updated").agg(
        F.min("fetched_at").alias("valid_from"), F.min_by(F.struct(*VALUES), "fetched_at").alias("values")
    )
    by_arrival = Window.partitionBy("id").orderBy("valid_from", F.desc("updated"))
    newest_before = F.max("updated").over(by_arrival.rowsBetween(Window.unboundedPreceding, -1))
    current = versions.withColumn("_newest", newest_before).filter("_newest IS NULL OR _newest < updated")
    return current.select(
        "id", "updated", "valid_from", F.lead("valid_from").over(by_arrival).alias("valid_to"), "values.*"
    ).withColumn("mag", nan_to_null("mag"))


def merge_into_history(feed: DataFrame, path: str) -> None:
    """Add downloaded feed rows to the history stored at ``path``.

    Each merge appends a subfolder with what it knows of the rows' versions. Merges may run in any
    order, at once or again after a failure; the history read afterwards is the same.
    """
    version_periods(feed).drop("valid_to").write.parquet(f"{path.rstrip('/')}/merge=m{uuid.uuid4().hex}")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history, one row per version that was ever current."""
    return version_periods(spark.read.parquet(path).withColumnRenamed("valid_from", "fetched_at"))


def catalog_as_of(history: DataFrame, moment: str) -> DataFrame:
    """The current catalog as it was at ``moment``, a timestamp in the session's time zone."""
    then = F.lit(moment).cast("timestamp")
    return history.filter((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
