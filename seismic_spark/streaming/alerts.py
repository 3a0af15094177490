"""Site alerts emitted as significant events arrive.

An event id alerts once, at its first qualifying row (magnitude at least the
threshold, coordinates known), taken in arrival order (earliest
``fetched_at``, then earliest ``updated``); later rows of the id never alert.
Each alert lists every monitored site within ``max_km`` with distance,
warning time and status, and carries the ``fetched_at`` of the alerting row.

Spark's state store remembers the ids that have alerted, without expiry, because a late
revision of an old event must still be suppressed; they are significant events only. Spark's file
sink commits the alerts of each micro-batch once, so a restart neither repeats nor loses any.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.stateful_processor import TimerValues

from seismic_spark.functions.columns import nan_to_null
from seismic_spark.operators.alerts import site_alert_pairs
from seismic_spark.sources.tables import read_or_empty
from seismic_spark.streaming.feed import start

ALERT_SCHEMA = "id STRING, site_id BIGINT, distance_km DOUBLE, warning_s DOUBLE, status STRING, fetched_at TIMESTAMP"
_EVENT = "id STRING, latitude DOUBLE, longitude DOUBLE, fetched_at TIMESTAMP"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class FirstRow(StatefulProcessor):
    """Passes on the first row of an event that has not alerted yet, and nothing ever after."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.alerted = handle.getValueState("alerted", "alerted BOOLEAN")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        if not self.alerted.exists():
            self.alerted.update((True,))
            first = min(rows, key=lambda row: (row.fetched_at, row.updated))
            yield Row(id=first.id, latitude=first.latitude, longitude=first.longitude, fetched_at=first.fetched_at)


def first_significant_rows(stream: DataFrame, min_mag: float = 5.0) -> DataFrame:
    """``id``, ``latitude``, ``longitude`` and ``fetched_at`` of each event's first row of ``min_mag`` or more."""
    qualifying = stream.filter((nan_to_null("mag") >= min_mag) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    rows = qualifying.select("id", "latitude", "longitude", "fetched_at", "updated")
    return rows.groupBy("id").transformWithState(FirstRow(), _EVENT, "append", "none")


def start_site_alerts(
    stream: DataFrame,
    sites: DataFrame,
    root: str,
    checkpoint: str,
    min_mag: float = 5.0,
    max_km: float = 500.0,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the alert stream, which appends to the table at ``root``; ``sites`` is a static table."""
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)  # the one that keeps such state
    pairs = site_alert_pairs(first_significant_rows(stream, min_mag), sites, max_km, keep=["fetched_at"])
    alerts = pairs.select("id", "site_id", "distance_km", "warning_s", "status", "fetched_at")
    return start(alerts.writeStream.format("parquet").option("path", root).outputMode("append"), checkpoint, available_now)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alert rows emitted so far."""
    return read_or_empty(spark, root, ALERT_SCHEMA)
