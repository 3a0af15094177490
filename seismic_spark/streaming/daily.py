"""Daily statistics kept current as catalog downloads arrive.

Arrival is measured in hours of ``fetched_at``. The watermark of an arrival
hour is the latest origin ``time`` seen in all earlier hours minus the allowed
lateness (one day by default); a row at or before its hour's watermark is
dropped as late. Of the remaining rows, only the first row of each event id
counts (earliest arrival hour, then earliest ``updated``, then earliest
``fetched_at``), so repeated
downloads and later revisions never change the statistics; a revision needs a
batch rerun of the daily statistics.

The hour-level watermark is computed inside each micro-batch from the hours
it holds plus the carried maximum, so the result does not depend on how the
trigger groups hours into micro-batches. State carried between batches is one
timestamp and the ids counted within the watermark horizon; an id is evicted
once its origin time falls behind the watermark, after which any copy of it
is late anyway (versions of an event share its origin time). Each batch
writes the live id set as one snapshot folder: its size is bounded by the
events of one lateness window, and reading state never lists the history of
the stream.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from seismic_spark.functions.columns import energy_tnt, nan_to_null
from seismic_spark.streaming.batches import BatchLog
from seismic_spark.streaming.feed import start_foreach_batch

_SEEN = "id STRING, time TIMESTAMP"
_CLOCK = "max_time TIMESTAMP"
_PARTIALS = (
    "date DATE, n BIGINT, n_mag BIGINT, sum_mag DOUBLE, max_mag DOUBLE, energy_tnt DOUBLE, "
    "batch_id BIGINT, attempt STRING"
)


def _lateness(lateness: str):
    return F.expr(f"INTERVAL {lateness}")


def process_daily_batch(batch: DataFrame, batch_id: int, root: str, lateness: str = "1 day") -> None:
    """Fold one micro-batch of feed rows into the daily partial aggregates."""
    spark = batch.sparkSession
    log = BatchLog(root)
    prev = log.last_before(spark, batch_id)
    seen = log.read_batch(spark, "seen", prev, _SEEN)
    clock = log.read_batch(spark, "clock", prev, _CLOCK)

    rows = batch.select(
        "id",
        "time",
        "updated",
        "fetched_at",
        nan_to_null("mag").alias("mag"),
        F.date_trunc("hour", "fetched_at").alias("arrival_hour"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One row per arrival hour in this batch: small, ordered by hour.
        hours = rows.groupBy("arrival_hour").agg(F.max("time").alias("hour_max"))
        before = Window.orderBy("arrival_hour").rowsBetween(Window.unboundedPreceding, -1)
        carried = clock.agg(F.max("max_time").alias("carried"))
        hour_wm = hours.crossJoin(carried).select(
            "arrival_hour",
            (
                F.greatest(F.max("hour_max").over(before), F.col("carried")) - _lateness(lateness)
            ).alias("watermark"),
        )
        kept = rows.join(F.broadcast(hour_wm), "arrival_hour").filter(
            F.col("watermark").isNull() | (F.col("time") > F.col("watermark"))
        )
        first = kept.groupBy("id").agg(
            F.min_by(F.struct("time", "mag"), F.struct("arrival_hour", "updated", "fetched_at")).alias("_r")
        ).select("id", "_r.time", "_r.mag")
        new = first.join(seen, "id", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            partials = new.groupBy(F.to_date("time").alias("date")).agg(
                F.count(F.lit(1)).alias("n"),
                F.count("mag").alias("n_mag"),
                F.sum("mag").alias("sum_mag"),
                F.max("mag").alias("max_mag"),
                F.sum(energy_tnt("mag")).alias("energy_tnt"),
            )
            log.write(partials, "partials", batch_id)

            new_clock = hours.select("hour_max").unionByName(
                clock.select(F.col("max_time").alias("hour_max"))
            ).agg(F.max("hour_max").alias("max_time"))
            log.write(new_clock, "clock", batch_id)
            horizon = spark.read.schema(_CLOCK).parquet(log.batch_path("clock", batch_id)).select(
                (F.col("max_time") - _lateness(lateness)).alias("_wm")
            )
            still_open = (
                seen.unionByName(new.select("id", "time"))
                .crossJoin(F.broadcast(horizon))
                .filter(F.col("_wm").isNull() | (F.col("time") > F.col("_wm")))
                .select("id", "time")
            )
            log.write(still_open, "seen", batch_id)
            log.commit(spark, batch_id)
        finally:
            new.unpersist()
    finally:
        rows.unpersist()


def read_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily statistics of all committed batches."""
    partials = BatchLog(root).read_committed(spark, "partials", _PARTIALS)
    return partials.groupBy("date").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.try_divide(F.sum("sum_mag"), F.sum("n_mag")).alias("avg_magnitude"),
        F.max("max_mag").alias("max_magnitude"),
        F.sum("energy_tnt").alias("energy_tnt"),
    )


def start_daily_stats(
    stream: DataFrame, root: str, checkpoint: str, lateness: str = "1 day", available_now: bool = True
) -> StreamingQuery:
    """Start the streaming query; outputs under ``root``, progress under ``checkpoint``."""
    return start_foreach_batch(
        stream, lambda df, batch_id: process_daily_batch(df, batch_id, root, lateness), checkpoint, available_now
    )


def write_daily_table(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Materialise the current daily statistics as a new Parquet table at ``path``."""
    read_daily_stats(spark, root).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
