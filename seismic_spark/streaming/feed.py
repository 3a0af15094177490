"""The arriving feed as a stream, and starting jobs on it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seismic_spark.schema import FEED_SCHEMA


def feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Feed rows from Parquet files landing in ``path``, oldest files first.

    ``files_per_batch`` bounds a micro-batch, so a backlog is worked off in
    several batches instead of one.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start(
    writer: DataStreamWriter, checkpoint: str, available_now: bool = True, processing_time: str = "1 minute"
) -> StreamingQuery:
    """Start a stream that keeps its progress under ``checkpoint``.

    ``available_now`` works off everything that has arrived and stops (for
    scheduled runs); otherwise the query runs on a processing-time trigger.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_foreach_batch(
    stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run ``process(batch_df, batch_id)`` per micro-batch."""
    return start(stream.writeStream.foreachBatch(process), checkpoint, available_now)
