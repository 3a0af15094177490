"""Plan shape: pushdown, pruning, no Python UDFs, no nested loops, exact cell joins."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from seismic_spark.operators.filters import filter_dates
from seismic_spark.plans import activity, selection, spatial
from seismic_spark.plans.common import current
from seismic_spark.plans.enrichment import enrich_catalog_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _all_plans(df) -> str:
    return df._jdf.queryExecution().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_scan_reads_only_needed_columns(spark, small):
    plan = _all_plans(activity.hourly_profile(spark, small))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read_schema and all("place" not in line and "magType" not in line for line in read_schema)


def test_no_python_udf_anywhere(spark, small):
    for q in (activity.daily_activity_report, spatial.site_alert_table, spatial.site_activity_report,
              selection.search_place_pattern, activity.magnitude_histogram):
        plan = _all_plans(q(spark, small))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_distance_joins_are_equi_joins(spark, small):
    for q in (spatial.nearby_event_pairs, spatial.site_alert_table, spatial.scenario_nearby_history):
        plan = _plan(q(spark, small))
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_dedup_runs_a_partial_aggregate_before_the_shuffle(spark, small):
    plan = _plan(activity.catalog_overview(spark, small))
    assert "partial_max_by" in plan or "partial_max" in plan


def _points(spark, n, seed, key):
    rng = random.Random(seed)
    special = [(90.0, 0.0), (-90.0, 180.0), (0.0, 180.0), (0.0, -180.0), (89.9, 179.9), (10.0, -179.99)]
    rows = [(i, *special[i]) if i < len(special) else (i, rng.uniform(-90, 90), rng.uniform(-180, 180))
            for i in range(n)]
    rows.append((n, None, 5.0))
    return spark.createDataFrame(rows, f"{key} BIGINT, lat DOUBLE, lon DOUBLE")


def _events(spark, n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        if i % 5 == 0:  # a dense cluster straddling cell edges
            lat, lon = 5.0 + rng.uniform(-0.2, 0.2), 180.0 - rng.uniform(0, 0.3)
        elif i % 7 == 0:
            lat, lon = rng.choice([-90.0, 90.0]), rng.uniform(-180, 180)
        else:
            lat, lon = rng.uniform(-90, 90), rng.uniform(-180, 180)
        rows.append((f"e{i}", lat, lon, None if i % 11 == 0 else rng.uniform(0, 8)))
    rows.append(("null", None, 10.0, 3.0))
    return spark.createDataFrame(rows, "id STRING, latitude DOUBLE, longitude DOUBLE, mag DOUBLE")


def test_results_do_not_depend_on_partitioning(spark, small):
    a = sorted(tuple(r) for r in activity.location_density(spark, small).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in activity.location_density(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_date_filter_prunes_month_partitions(spark, small, tmp_out):
    table = enrich_catalog_table(current(spark, small, ["time", "latitude", "longitude", "mag", "depth"]),
                                 f"{tmp_out}/enriched")
    march = filter_dates(table, "2025-03-01", "2025-03-31")
    plan = _all_plans(march)
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and all("GreaterThanOrEqual(time" in line and "LessThan(time" in line for line in pushed)
    expected = table.filter((F.col("year") == 2025) & (F.col("month") == 3)).count()
    assert march.count() == expected > 0
