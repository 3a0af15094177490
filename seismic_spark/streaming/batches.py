"""Exactly-once bookkeeping for ``foreachBatch`` jobs.

Every attempt at micro-batch ``N`` writes what it produces into new folders
``<name>/batch_id=N/attempt=<id>`` and then appends ``(N, attempt)`` to a
commit log. Spark replays an unfinished batch with the same id and the same
rows after a restart; the replay writes under a new attempt and commits it,
and the partial output of the failed attempt is simply never read. Readers
see only committed attempts (the first committed attempt of a batch when a
batch was committed twice; both hold the same rows). Nothing is overwritten
or deleted. State for batch ``N`` is read from the latest committed batch
before ``N``, never from a later one, so a replay reads the same state as the
first attempt.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BatchRef = tuple[int, str]


class BatchLog:
    """Commit log and per-attempt folders under ``root``; one instance per attempt."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        # A letter first keeps partition discovery from reading it as a number.
        self.attempt = "a" + uuid.uuid4().hex[:16]

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def part(self, name: str) -> str:
        return f"{self.root}/{name}"

    def batch_path(self, name: str, batch_id: int, attempt: str | None = None) -> str:
        return f"{self.root}/{name}/batch_id={batch_id}/attempt={attempt or self.attempt}"

    def committed(self, spark: SparkSession) -> DataFrame:
        """``batch_id, attempt`` of every committed batch (its first committed attempt)."""
        try:
            log = spark.read.parquet(self.log_path)
        except AnalysisException:
            return spark.createDataFrame([], "batch_id BIGINT, attempt STRING")
        return log.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))

    def last_before(self, spark: SparkSession, batch_id: int) -> BatchRef | None:
        row = (
            self.committed(spark)
            .filter(F.col("batch_id") < batch_id)
            .agg(F.max_by("attempt", "batch_id").alias("attempt"), F.max("batch_id").alias("batch_id"))
            .first()
        )
        return None if row is None or row["batch_id"] is None else (row["batch_id"], row["attempt"])

    def commit(self, spark: SparkSession, batch_id: int) -> None:
        spark.createDataFrame([(batch_id, self.attempt)], "batch_id BIGINT, attempt STRING").write.mode(
            "append"
        ).parquet(self.log_path)

    def read_committed(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """All committed batches' rows of the per-batch table ``name``."""
        try:
            rows = spark.read.parquet(self.part(name))
        except AnalysisException:
            return spark.createDataFrame([], schema)
        return rows.join(F.broadcast(self.committed(spark)), ["batch_id", "attempt"], "left_semi")

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("errorifexists").parquet(self.batch_path(name, batch_id))

    def read_batch(self, spark: SparkSession, name: str, ref: BatchRef | None, schema: str) -> DataFrame:
        if ref is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.batch_path(name, ref[0], ref[1]))
