"""Loads of download files against a plain account, in one go and in several."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from seismic_spark.schema import CSV_HEADER, CSV_HEADER_COLUMNS
from seismic_spark.sources import downloads as DL
from tests.compare import normalised_rows, spark_rows
from tests.plain_feed_parser import plain_ingest
from tests.test_ingest import LINES, _good, _made_up_lines

_ID, _UPDATED = 2 + CSV_HEADER_COLUMNS.index("id"), 2 + CSV_HEADER_COLUMNS.index("updated")


def plain_account(rows):
    """Report rows, current events and the number of rejected records, file after file."""
    typed, rejected = plain_ingest(rows)
    good, bad = defaultdict(list), defaultdict(int)
    for record in sorted(typed, key=lambda r: r[:2]):
        if record[_ID]:
            good[record[0]].append(record)
        else:
            bad[record[0]] += 1
    for record in rejected:
        bad[record[0]] += 1
    headers = {f: line.removesuffix("\r").removeprefix("﻿") for f, n, line in rows if n == 1}
    report, events = [], {}
    for file_id in sorted({r[0] for r in rows}):
        header = headers.get(file_id)
        status = {"": "blank", CSV_HEADER: "loaded"}.get(header, "rejected")
        latest = {}
        for record in good[file_id]:
            if record[_ID] not in latest or record[_UPDATED] > latest[record[_ID]][_UPDATED]:
                latest[record[_ID]] = record
        new = [i for i in latest if i not in events]
        revised = [i for i in latest if i in events and latest[i][_UPDATED] > events[i][_UPDATED]]
        events |= {i: latest[i] for i in [*new, *revised]}
        report.append((file_id, status, len(good[file_id]) + bad[file_id], bad[file_id], len(new), len(revised)))
    return report, [r[2:] for r in events.values()], sum(bad.values())


def check(spark, root, rows):
    report, events, rejected = plain_account(rows)
    got = DL.read_load_report(spark, root)
    assert sorted(tuple(r) for r in got.select(*DL.REPORT_COLUMNS).collect()) == report
    assert normalised_rows(spark_rows(DL.read_loaded_catalog(spark, root))) == normalised_rows(events)
    assert sum(r[4] for r in report) == len(events)
    assert DL.read_load_quarantine(spark, root).count() == rejected


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
def test_files_loaded_at_once_and_in_steps(spark, data_root, scale, tmp_out):
    path = f"{data_root}/{scale}/feed_csv.parquet"
    lines = spark.read.parquet(path)
    rows = duckdb.sql(f"SELECT file_id, line_no, line FROM '{path}'").fetchall()
    assert DL.load_files(lines, f"{tmp_out}/once")
    check(spark, f"{tmp_out}/once", rows)
    ids = sorted({r[0] for r in rows})
    for upto in sorted({ids[len(ids) // 3], ids[-1]}):
        assert DL.load_files(lines.filter(F.col("file_id") <= upto), f"{tmp_out}/steps")
    assert not DL.load_files(lines, f"{tmp_out}/steps")
    check(spark, f"{tmp_out}/steps", rows)


def test_damaged_files_and_a_load_that_failed(spark, tmp_out):
    """Made-up files; one record has no id, and an event is revised twice and repeated."""
    version = lambda day, i=77: _good(i).replace("2025-01-02T00:00:00Z", f"2025-01-{day:02}T00:00:00Z")
    rows = _made_up_lines() + [(1, 13, _good(12).replace("xx0000000012", ""))]
    for file_id, days in ((6, [3]), (7, [5, 4]), (8, [5]), (9, [9]), (10, [])):
        rows += [(file_id, 1, CSV_HEADER), *((file_id, 2 + k, version(day)) for k, day in enumerate(days))]
    lines = spark.createDataFrame(rows, LINES)
    assert DL.read_load_report(spark, tmp_out).count() == DL.read_loaded_catalog(spark, tmp_out).count() == 0
    assert DL.load_files(lines.filter("file_id < 7"), tmp_out)
    # What a load leaves behind that failed before its report:
    lines.write.parquet(f"{tmp_out}/catalog/attempt=failed")
    lines.selectExpr("file_id", "line_no", "'x' AS failed_column", "line").write.parquet(f"{tmp_out}/quarantine/attempt=failed")
    assert DL.load_files(lines, tmp_out)
    check(spark, tmp_out, rows)
    revised = {r.file_id: r.revised_events for r in DL.read_load_report(spark, tmp_out).collect()}
    assert revised == dict.fromkeys(range(1, 11), 0) | {7: 1, 9: 1}
