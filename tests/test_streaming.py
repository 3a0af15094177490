"""Streaming jobs on small feeds written here: order, lateness, repeats and restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from seismic_spark.streaming import alerts as AL
from seismic_spark.streaming import daily as DY
from seismic_spark.streaming import upsert as UP
from seismic_spark.streaming.feed import feed_stream
from tests.compare import normalised_rows, spark_rows

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def at(hours: float) -> dt.datetime:
    """The collected (naive UTC) timestamp ``hours`` after T0."""
    return (T0 + dt.timedelta(hours=hours)).replace(tzinfo=None)
FEED = (
    "id STRING, time TIMESTAMP, latitude DOUBLE, longitude DOUBLE, depth DOUBLE, mag DOUBLE, magType STRING, "
    "nst INT, gap DOUBLE, dmin DOUBLE, rms DOUBLE, net STRING, updated TIMESTAMP, place STRING, type STRING, "
    "horizontalError DOUBLE, depthError DOUBLE, magError DOUBLE, magNst INT, status STRING, "
    "locationSource STRING, magSource STRING, fetched_at TIMESTAMP"
)


def row(eid, time_h, fetched_h, mag=3.0, updated_h=None, lat=10.0, lon=20.0):
    """A feed row made up for the test; hours are offsets from 1 March 2025."""
    t = T0 + dt.timedelta(hours=time_h)
    u = T0 + dt.timedelta(hours=updated_h if updated_h is not None else time_h + 0.1)
    return (eid, t, lat, lon, 10.0, mag, "ml", None, None, None, None, "xx", u, "somewhere", "earthquake",
            None, None, None, None, "automatic", "xx", "xx", T0 + dt.timedelta(hours=fetched_h))


def land(spark, rows, landing, index):
    """Write one arriving file into ``landing``; file times follow arrival order."""
    staged = f"{landing}-staging/arrival-{index:04d}"
    spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(staged)
    os.makedirs(landing, exist_ok=True)
    for name in os.listdir(staged):
        if name.endswith(".parquet"):
            target = os.path.join(landing, f"arrival-{index:04d}.parquet")
            shutil.copyfile(os.path.join(staged, name), target)
            os.utime(target, (1_600_000_000 + index, 1_600_000_000 + index))


ARRIVALS = [
    # Hour 0: two events; e2 arrives twice in the same hour with two versions.
    [row("e1", 0, 0.2, 3.0), row("e2", 0.5, 0.5, 4.0, updated_h=0.6), row("e2", 0.5, 0.7, 4.4, updated_h=0.9)],
    # Hour 30: a new event moves the watermark to hour 6; e1 repeats.
    [row("e3", 30, 30.1, 5.5), row("e1", 0, 30.2, 3.3, updated_h=20)],
    # Hour 31: e4 is later than the watermark (hour 6), e5 is not.
    [row("e4", 5, 31.1, 2.0), row("e5", 7, 31.2, 2.5)],
    # Hour 40: a NaN magnitude counts as an event without magnitude.
    [row("e6", 39, 40.0, float("nan"))],
]


def _daily(spark, tmp_out, restart_after):
    landing, root, ckpt = f"{tmp_out}/landing", f"{tmp_out}/daily", f"{tmp_out}/ckpt"
    for i, rows in enumerate(ARRIVALS):
        land(spark, rows, landing, i)
        if i + 1 in restart_after:
            DY.start_daily_stats(feed_stream(spark, landing, 1), root, ckpt).awaitTermination()
    return {r.date: (r["count"], r.avg_magnitude, r.max_magnitude) for r in DY.read_daily_stats(spark, root).collect()}


def test_daily_stats_drop_late_rows_and_repeats(spark, tmp_out):
    got = _daily(spark, tmp_out, restart_after={len(ARRIVALS)})
    # 1 March: e1, e2 (its earliest version, 4.0) and e5; e4 at hour 5 is behind
    # the hour-31 watermark (hour 30 minus one day) and is dropped.
    # 2 March: e3 and e6, whose NaN magnitude counts as unknown.
    assert got == {
        dt.date(2025, 3, 1): (3, (3.0 + 4.0 + 2.5) / 3, 4.0),
        dt.date(2025, 3, 2): (2, 5.5, 5.5),
    }


def test_daily_stats_do_not_depend_on_restarts(spark, tmp_path):
    once = _daily(spark, str(tmp_path / "a"), restart_after={len(ARRIVALS)})
    stepwise = _daily(spark, str(tmp_path / "b"), restart_after={1, 2, 3, 4})
    assert once == stepwise


def test_replayed_batch_changes_nothing(spark, tmp_out):
    root = f"{tmp_out}/daily"
    first = spark.createDataFrame(ARRIVALS[0], FEED)
    second = spark.createDataFrame(ARRIVALS[1], FEED)
    DY.process_daily_batch(first, 0, root)
    DY.process_daily_batch(second, 1, root)
    before = sorted(spark_rows(DY.read_daily_stats(spark, root)))
    DY.process_daily_batch(second, 1, root)  # a restart re-runs the unfinished batch
    assert sorted(spark_rows(DY.read_daily_stats(spark, root))) == before


def test_alerts_fire_once_per_event(spark, tmp_out):
    sites = spark.createDataFrame(
        [(1, 10.0, 20.5), (2, 10.0, 30.0), (3, None, 20.0)], "site_id BIGINT, lat DOUBLE, lon DOUBLE"
    )
    landing, root, ckpt = f"{tmp_out}/landing", f"{tmp_out}/alerts", f"{tmp_out}/ckpt"
    arrivals = [
        [row("big", 0, 1, 5.5), row("big", 0, 1.5, 5.9, updated_h=1.2), row("small", 0, 1, 4.0)],
        [row("big", 0, 2, 6.0, updated_h=2)],
        [row("nan", 0, 3, float("nan")), row("late", 0, 3, 7.0)],
    ]
    for i, rows in enumerate(arrivals):
        land(spark, rows, landing, i)
        AL.start_site_alerts(feed_stream(spark, landing), sites, root, ckpt).awaitTermination()
    got = {(r.id, r.site_id): r.fetched_at for r in AL.read_alerts(spark, root).collect()}
    assert got == {("big", 1): at(1), ("late", 1): at(3)}


def test_upsert_keeps_the_newest_version_across_restarts(spark, tmp_out):
    landing, table, ckpt = f"{tmp_out}/landing", f"{tmp_out}/catalog", f"{tmp_out}/ckpt"
    arrivals = [
        [row("a", 0, 1, 3.0, updated_h=1)],
        [row("a", 0, 5, 3.4, updated_h=4), row("b", 2, 5, 2.0)],
        [row("a", 0, 6, 3.0, updated_h=1)],  # an old version arriving late never wins
    ]
    for i, rows in enumerate(arrivals):
        land(spark, rows, landing, i)
        UP.start_catalog_upsert(feed_stream(spark, landing), table, ckpt).awaitTermination()
    got = {r.id: (r.mag, r.versions, r.first_seen) for r in UP.read_current_catalog(spark, table).collect()}
    assert got == {"a": (3.4, 2, at(1)), "b": (2.0, 1, at(5))}


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_batch_size_does_not_change_alerts(spark, tmp_path, files_per_batch):
    sites = spark.createDataFrame([(1, 10.0, 20.5)], "site_id BIGINT, lat DOUBLE, lon DOUBLE")
    landing = str(tmp_path / "landing")
    for i, rows in enumerate(ARRIVALS):
        land(spark, [r for r in rows], landing, i)
    root = str(tmp_path / "alerts")
    AL.start_site_alerts(feed_stream(spark, landing, files_per_batch), sites, root, str(tmp_path / "c")).awaitTermination()
    got = normalised_rows(spark_rows(AL.read_alerts(spark, root).select("id", "site_id", "fetched_at")))
    assert got == [("e3", 1, at(30.1))]


def test_filters_stay_lazy_on_the_stream(spark, tmp_out):
    land(spark, ARRIVALS[0], f"{tmp_out}/landing", 0)
    stream = feed_stream(spark, f"{tmp_out}/landing")
    assert stream.isStreaming and stream.filter(F.col("mag") > 1).isStreaming


def test_replayed_alert_batch_neither_repeats_nor_loses_alerts(spark, tmp_out):
    sites = spark.createDataFrame([(1, 10.0, 20.5)], "site_id BIGINT, lat DOUBLE, lon DOUBLE")
    landing, root, ckpt = f"{tmp_out}/landing", f"{tmp_out}/alerts", f"{tmp_out}/ckpt"
    run = lambda: AL.start_site_alerts(feed_stream(spark, landing), sites, root, ckpt).awaitTermination()
    assert AL.read_alerts(spark, root).count() == 0
    land(spark, [row("a", 0, 1, 5.5)], landing, 0)
    run()
    land(spark, [row("a", 0, 2, 6.0, updated_h=2), row("b", 1, 2, 6.5)], landing, 1)
    run()
    before = sorted(spark_rows(AL.read_alerts(spark, root)))
    last = max(int(name) for name in os.listdir(f"{ckpt}/commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):  # as if the job had stopped before the batch was complete
        os.remove(f"{ckpt}/commits/{name}")
    run()
    after = sorted(spark_rows(AL.read_alerts(spark, root)))
    assert after == before and [r[0] for r in after] == ["a", "b"]


def test_alerted_ids_are_remembered_over_many_batches(spark, tmp_out):
    sites = spark.createDataFrame([(1, 10.0, 20.5)], "site_id BIGINT, lat DOUBLE, lon DOUBLE")
    for batch in range(5):
        # Every batch brings one new event and repeats all earlier ones.
        land(spark, [row(f"e{k}", 0, 10 + batch, 5.5) for k in range(batch + 1)], f"{tmp_out}/landing", batch)
    stream = feed_stream(spark, f"{tmp_out}/landing", files_per_batch=1)
    AL.start_site_alerts(stream, sites, f"{tmp_out}/alerts", f"{tmp_out}/ckpt").awaitTermination()
    got = [(r.id, r.fetched_at) for r in AL.read_alerts(spark, f"{tmp_out}/alerts").orderBy("id").collect()]
    assert got == [(f"e{k}", at(10 + k)) for k in range(5)]


def test_replayed_upsert_batch_changes_nothing(spark, tmp_out):
    table = f"{tmp_out}/catalog"
    batch = spark.createDataFrame([row("a", 0, 1, 3.0, updated_h=1), row("a", 0, 2, 3.5, updated_h=2)], FEED)
    UP.process_upsert_batch(batch, 0, table)
    before = normalised_rows(spark_rows(UP.read_current_catalog(spark, table)))
    UP.process_upsert_batch(batch, 0, table)
    assert normalised_rows(spark_rows(UP.read_current_catalog(spark, table))) == before
