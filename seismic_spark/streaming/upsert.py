"""The current catalog kept up to date from the arriving feed.

Every micro-batch is merged into the stored current catalog (see
``operators.catalog``): the newest version of each id wins, an older one never
overwrites it, ``first_seen`` is the earliest ``fetched_at`` and the distinct
``updated`` values are counted. Late and out-of-order rows are never dropped.
The merge is idempotent, so a batch replayed after a restart leaves the table
as it was; nothing else needs to be remembered between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seismic_spark.operators.catalog import current_from_state, merge_feed_into_catalog, read_catalog_state
from seismic_spark.streaming.feed import start_foreach_batch

UPSERT_COLUMNS = [
    "id", "time", "latitude", "longitude", "depth", "mag", "place", "status", "updated", "versions", "first_seen",
]


def process_upsert_batch(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Merge one micro-batch into the stored current catalog (idempotent)."""
    merge_feed_into_catalog(batch, table_path)


def start_catalog_upsert(
    stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the upsert stream; the table lives at ``table_path``."""
    return start_foreach_batch(
        stream, lambda df, batch_id: process_upsert_batch(df, batch_id, table_path), checkpoint, available_now
    )


def read_current_catalog(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored catalog with the upsert's public columns."""
    return current_from_state(read_catalog_state(spark, table_path)).select(
        *[F.col(c) for c in UPSERT_COLUMNS]
    )
