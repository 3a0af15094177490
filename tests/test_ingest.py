"""Feed typing, quarantine, ledgered ingest, validation and the catalog merge."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from pyspark.sql import functions as F

from seismic_spark.operators import catalog as CAT
from seismic_spark.schema import CSV_HEADER
from seismic_spark.sources import feed_csv as FC
from tests.compare import normalised_rows, spark_rows
from tests.plain_feed_parser import plain_ingest

LINES = "file_id BIGINT, line_no INT, line STRING"


def _good(i: int, place: str = '"10 km N of Town, Region"', time: str = "2025-01-01T00:00:00.000Z", mag: str = "4.5"):
    return (
        f"{time},1.5,2.5,10,{mag},mb,12,,0.5,0.7,xx,xx{i:010d},2025-01-02T00:00:00Z,{place},earthquake,"
        ",,,7,reviewed,xx,xx"
    )


def _made_up_lines():
    """Downloaded files made up for the test, one per kind of damage."""
    return [
        (1, 1, "\ufeff" + CSV_HEADER + "\r"),
        (1, 2, _good(1) + "\r"),
        (1, 3, _good(2, place='"a ""quoted"" place, with comma"') + "\r"),
        (1, 4, _good(3, time="oops") + "\r"),
        (1, 5, _good(4, mag="abc")),
        (1, 6, _good(5, mag="NaN")),
        (1, 7, "2025-01-01T00:00:00Z,1,2"),
        (1, 8, ""),
        (1, 9, _good(6, time="2025-02-30T00:00:00Z")),
        (1, 10, _good(7, place='"left open')),
        (1, 11, _good(10, place='"quoted, then" not')),
        (1, 12, _good(11, time="")),
        (2, 1, ""),
        (3, 1, CSV_HEADER),
        (4, 1, "time,lat,lon"),
        (4, 2, _good(8)),
        (5, 2, _good(9)),
    ]


def test_typing_matches_the_plain_python_parser(spark):
    rows = _made_up_lines()
    typed, rejected = plain_ingest(rows)
    parsed = FC.parse_feed_lines(spark.createDataFrame(rows, LINES))
    assert normalised_rows(spark_rows(FC.typed_records(parsed))) == normalised_rows(typed)
    assert normalised_rows(spark_rows(FC.rejected_records(parsed))) == normalised_rows(rejected)
    reasons = {(r.file_id, r.line_no): r.failed_column for r in FC.rejected_records(parsed).collect()}
    assert reasons == {
        (1, 4): "time", (1, 5): "mag", (1, 7): "_fields", (1, 9): "time", (1, 10): "_fields", (1, 12): "time",
        (4, 2): "_header", (5, 2): "_header",
    }
    quoted = FC.typed_records(parsed).filter(F.col("line_no") == 3).first()
    assert quoted.place == 'a "quoted" place, with comma'
    nan_row = FC.typed_records(parsed).filter(F.col("line_no") == 6).first()
    assert nan_row.mag is None


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_ingest_of_the_feed_files_matches_the_plain_parser(spark, data_root, scale, tmp_out):
    path = f"{data_root}/{scale}/feed_csv.parquet"
    rows = duckdb.sql(f"SELECT file_id, line_no, line FROM '{path}'").fetchall()
    typed, rejected = plain_ingest(rows)
    target = FC.ingest_target(tmp_out)
    assert FC.ingest_feed(spark.read.parquet(path), target) is not None
    assert normalised_rows(spark_rows(FC.read_typed(spark, target))) == normalised_rows(typed)
    assert normalised_rows(spark_rows(FC.read_quarantine(spark, target))) == normalised_rows(rejected)


def test_rerun_ingests_no_file_twice(spark, tmp_out):
    lines = spark.createDataFrame(_made_up_lines(), LINES)
    target = FC.ingest_target(tmp_out)
    first = FC.ingest_feed(lines.filter(F.col("file_id") <= 2), target)
    n1 = FC.read_typed(spark, target).count()
    second = FC.ingest_feed(lines, target)
    assert first != second
    n2 = FC.read_typed(spark, target).count()
    assert FC.ingest_feed(lines, target) is None
    assert FC.read_typed(spark, target).count() == n2 >= n1
    assert FC.read_quarantine(spark, target).count() == 8


def _feed(spark, rows):
    return spark.createDataFrame(
        rows,
        "id STRING, time TIMESTAMP, latitude DOUBLE, longitude DOUBLE, depth DOUBLE, mag DOUBLE, magType STRING, "
        "nst INT, gap DOUBLE, dmin DOUBLE, rms DOUBLE, net STRING, updated TIMESTAMP, place STRING, type STRING, "
        "horizontalError DOUBLE, depthError DOUBLE, magError DOUBLE, magNst INT, status STRING, "
        "locationSource STRING, magSource STRING, fetched_at TIMESTAMP",
    )


def _row(i, updated_h, fetched_h, mag):
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return (f"id{i}", t0, 1.0, 2.0, 3.0, mag, "ml", None, None, None, None, "xx",
            t0 + dt.timedelta(hours=updated_h), "p", "earthquake", None, None, None, None,
            "reviewed", "xx", "xx", t0 + dt.timedelta(hours=fetched_h))


def test_merge_is_order_and_repeat_independent(spark, tmp_out):
    rows = [_row(1, 1, 2, 3.0), _row(1, 5, 6, 3.2), _row(1, 5, 9, 3.2), _row(2, 1, 1, float("nan")), _row(1, 1, 10, 3.0)]
    whole = f"{tmp_out}/whole"
    CAT.merge_feed_into_catalog(_feed(spark, rows), whole)
    parts = f"{tmp_out}/parts"
    for chunk in (rows[3:], rows[:1], rows[1:3], rows[:2]):
        CAT.merge_feed_into_catalog(_feed(spark, chunk), parts)
    a = CAT.current_from_state(CAT.read_catalog_state(spark, whole))
    b = CAT.current_from_state(CAT.read_catalog_state(spark, parts))
    assert normalised_rows(spark_rows(a)) == normalised_rows(spark_rows(b))
    got = {r.id: (r.mag, r.versions, r.first_seen.hour) for r in a.collect()}
    assert got == {"id1": (3.2, 2, 2), "id2": (None, 1, 1)}


def test_merges_at_once_all_count_and_write_only_what_arrived(spark, tmp_out):
    path = f"{tmp_out}/shared"
    CAT.merge_feed_into_catalog(_feed(spark, [_row(i, 1, 2, 3.0) for i in range(50)]), path)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: CAT.merge_feed_into_catalog(_feed(spark, [_row(i, 5, 6, 4.0)]), path), range(4)))
    sizes = sorted(r["count"] for r in spark.read.parquet(path).groupBy("merge").count().collect())
    assert sizes == [1, 1, 1, 1, 50]
    got = {r.id: (r.mag, r.versions) for r in CAT.current_from_state(CAT.read_catalog_state(spark, path)).collect()}
    assert got == {f"id{i}": (4.0, 2) if i < 4 else (3.0, 1) for i in range(50)}


def test_a_combined_catalog_goes_on_as_before(spark, tmp_out):
    old, new = f"{tmp_out}/old", f"{tmp_out}/new"
    for i in range(5):
        if i == 3:
            CAT.combine_catalog(spark, old, new)
            assert spark.read.parquet(new).count() == 4
        CAT.merge_feed_into_catalog(_feed(spark, [_row(0, i, i, float(i)), _row(i + 1, 1, 1, 1.0)]), old if i < 3 else new)
    got = {r.id: (r.mag, r.versions, r.first_seen.hour) for r in CAT.current_from_state(CAT.read_catalog_state(spark, new)).collect()}
    assert got == {"id0": (4.0, 5, 0)} | {f"id{i}": (1.0, 1, 1) for i in range(1, 6)}


def test_validation_counts_every_check(spark):
    from seismic_spark.operators.validation import CHECKS, feed_validation

    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    base = _row(1, 1, 2, 3.0)
    rows = [
        base,
        base,  # an exact repeat
        _row(1, 1, 30, 3.0),  # the same version fetched again, a day later
        _row(1, 5, 6, float("nan")),  # a revision with NaN magnitude
        _row(2, 0, 1, None),
    ]
    late = list(_row(3, -2, 1, 2.0))
    late[1] = t0 + dt.timedelta(hours=1)  # updated before time
    late[2], late[3], late[4], late[13] = None, 200.0, 0.0, "   "
    rows.append(tuple(late))
    got = {r.check: r.value for r in feed_validation(_feed(spark, rows)).collect()}
    assert set(got) == set(CHECKS)
    # Four distinct (id, updated) versions among six rows; a null latitude with
    # longitude 200 is both missing and out of range.
    assert got == {
        "rows": 6, "repeated_rows": 1, "repeated_versions": 2, "revised_ids": 1, "mag_missing": 2,
        "coords_missing": 1, "coords_out_of_range": 1, "depth_missing": 0, "depth_outside_0_700": 1,
        "place_missing": 1, "late_rows": 1, "updated_before_time": 1,
    }


def test_unreadable_times_are_null(spark):
    from seismic_spark.functions.columns import instant

    df = spark.createDataFrame([("2025-01-02T03:04:05.678Z",), ("oops",), (None,)], "time STRING")
    got = [r.time for r in df.select(instant("time").alias("time")).collect()]
    assert got == [dt.datetime(2025, 1, 2, 3, 4, 5, 678000), None, None]
