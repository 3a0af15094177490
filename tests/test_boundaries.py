"""Boundary cases of the operators on small tables built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from seismic_spark.operators import enrich as E
from seismic_spark.operators import filters as FL
from seismic_spark.operators import stats as ST
from seismic_spark.operators.catalog import current_catalog
from seismic_spark.sources import feed_csv as FC

CATALOG = "id STRING, time TIMESTAMP, latitude DOUBLE, longitude DOUBLE, depth DOUBLE, mag DOUBLE, place STRING"
UTC = dt.timezone.utc


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def catalog(spark, rows):
    """Rows of (id, time, latitude, longitude, depth, mag, place); missing values are None."""
    return spark.createDataFrame(rows, CATALOG)


def ev(i, time=None, lat=0.0, lon=0.0, depth=10.0, mag=3.0, place="x"):
    return (f"e{i:03d}", time or ts(2024, 1, 1), lat, lon, depth, mag, place)


def test_dates_include_the_whole_end_day(spark):
    df = catalog(spark, [ev(1, ts(2024, 1, 2, 23, 59, 59, 999000)), ev(2, ts(2024, 1, 3))])
    kept = FL.filter_dates(df, "2024-01-01", "2024-01-02").select("id").collect()
    assert [r.id for r in kept] == ["e001"]


def test_pacific_box_wraps_the_antimeridian(spark):
    rows = [ev(i, lon=lon) for i, lon in enumerate([120.0, 180.0, -120.0, 0.0, -180.0])]
    rows.append(ev(9, lat=None, lon=150.0))
    kept = {r.longitude for r in FL.filter_region(catalog(spark, rows), "Pacific Ring of Fire").collect()}
    assert kept == {120.0, 180.0, -120.0, -180.0}


def test_place_search_ignores_case_and_skips_null(spark):
    # Place names made up for the test.
    rows = [ev(1, place="Japan"), ev(2, place="JAPAN"), ev(3, place="Chile"), ev(4, place=None),
            ev(5, place="near ØSTREVIK fjord")]
    df = catalog(spark, rows)
    assert {r.id for r in FL.search_place(df, "j.pan").collect()} == {"e001", "e002"}
    assert {r.id for r in FL.search_place(df, "østrevik").collect()} == {"e005"}
    assert FL.search_place(df, "").count() == 5


def test_significant_events_fall_back_to_the_five_largest(spark):
    weak = [ev(i, mag=4.0 + i / 10) for i in range(6)]
    got = FL.significant_events(catalog(spark, weak)).collect()
    assert sorted(r.mag for r in got) == [4.1, 4.2, 4.3, 4.4, 4.5]
    strong = weak + [ev(9, mag=5.0)]
    got = FL.significant_events(catalog(spark, strong)).collect()
    assert [r.id for r in got] == ["e009"]


def test_calendar_monday_is_zero(spark):
    row = E.with_calendar(catalog(spark, [ev(1, ts(2024, 1, 1, 5))])).first()
    assert (row.dayofweek, row.weekday, row.hour, row.date) == (0, "Monday", 5, dt.date(2024, 1, 1))


def test_rounding_halves_to_even(spark):
    rows = [ev(i, lat=v, lon=v) for i, v in enumerate([0.25, 0.35, 0.45, -0.04])]
    got = [r.lat_rounded for r in E.with_rounded_coords(catalog(spark, rows)).orderBy("id").collect()]
    assert got == [0.2, 0.4, 0.4, 0.0]
    assert all(math.copysign(1, v) > 0 for v in got if v == 0)


def test_magnitude_and_damage_bands(spark):
    mags = [1.9, 2.0, 4.0, 5.0, 6.0, 7.0, None]
    df = catalog(spark, [ev(i, mag=m) for i, m in enumerate(mags)])
    got = [r.magnitude_category for r in E.with_magnitude_category(df).orderBy("id").collect()]
    assert got == ["Minor (< 2.0)", "Light (2.0-4.0)", "Moderate (4.0-5.0)", "Strong (5.0-6.0)",
                   "Major (6.0-7.0)", "Great (7.0+)", None]
    dmg = [r.damage_level for r in E.with_damage_level(df).orderBy("id").collect()]
    assert dmg == ["Minimal to none", "Minimal to none", "Light", "Moderate", "Strong", "Major to Severe", None]


def test_energy_of_magnitude_4_8(spark):
    row = E.with_energy(catalog(spark, [ev(1, mag=4.8)])).first()
    assert math.isclose(row.energy_joules, 1e12, rel_tol=1e-12)
    assert math.isclose(row.energy_tnt, 239.0057, rel_tol=1e-6)


def test_tsunami_flag_edges(spark):
    rows = [ev(1, mag=6.5, depth=100.0), ev(2, mag=6.4, depth=10.0), ev(3, mag=7.0, depth=100.1),
            ev(4, mag=7.0, depth=None), ev(5, mag=None, depth=5.0)]
    got = [r.tsunami_potential for r in E.with_tsunami_flag(catalog(spark, rows)).orderBy("id").collect()]
    assert got == [1, 0, 0, 0, 0]


def test_depth_bands_are_right_closed(spark):
    depths = [-1.0, 0.0, 70.0, 70.1, 300.0, 700.0, 700.1, None]
    df = catalog(spark, [ev(i, depth=d) for i, d in enumerate(depths)])
    got = [r.depth_category for r in E.with_depth_category(df).orderBy("id").collect()]
    assert got == [None, None, "Shallow (<70km)", "Intermediate (70-300km)", "Intermediate (70-300km)",
                   "Deep (>300km)", None, None]


def _p_value(spark, pairs):
    df = catalog(spark, [ev(i, depth=d, mag=m) for i, (d, m) in enumerate(pairs)])
    return ST.depth_magnitude_correlation(df).first()


def test_correlation_p_values_match_closed_forms(spark):
    # (depth, mag) = (1, 1), (2, 3), (3, 2) has r = 0.5; with n = 3 the p-value is 2/3.
    r3 = _p_value(spark, [(1.0, 1.0), (2.0, 3.0), (3.0, 2.0)])
    assert math.isclose(r3.r, 0.5) and math.isclose(r3.p_value, 2 / 3, rel_tol=1e-9)
    assert r3.significant is False
    # With n = 4 (two degrees of freedom) the two-sided p is 1 - |t| / sqrt(t^2 + 2).
    r4 = _p_value(spark, [(1.0, 1.0), (2.0, 2.0), (3.0, 4.0), (4.0, 1.75)])
    t = r4.r * math.sqrt(2 / (1 - r4.r**2))
    assert math.isclose(r4.p_value, 1 - abs(t) / math.sqrt(t * t + 2), rel_tol=1e-9)


def test_correlation_of_constant_depth_is_null(spark):
    row = _p_value(spark, [(5.0, 1.0), (5.0, 2.0), (5.0, 3.0)])
    assert row.r is None and row.p_value is None and row.significant is None


def test_trend_of_too_few_rows_is_null(spark):
    row = ST.depth_magnitude_trend(catalog(spark, [ev(1, depth=3.0, mag=2.0)])).first()
    assert row.n == 1 and row.slope is None and row.mag_at_min is None


def test_current_catalog_keeps_the_latest_version(spark):
    feed = spark.createDataFrame(
        [
            ("a", ts(2024, 1, 1), ts(2024, 1, 2), 4.0, ts(2024, 1, 3)),
            ("a", ts(2024, 1, 1), ts(2024, 1, 5), 4.2, ts(2024, 1, 6)),
            ("a", ts(2024, 1, 1), ts(2024, 1, 5), 4.2, ts(2024, 1, 7)),
            ("b", ts(2024, 1, 1), ts(2024, 1, 2), float("nan"), ts(2024, 1, 3)),
        ],
        "id STRING, time TIMESTAMP, updated TIMESTAMP, mag DOUBLE, fetched_at TIMESTAMP",
    )
    got = {r.id: r.mag for r in current_catalog(feed, ["time", "mag"]).collect()}
    assert got == {"a": 4.2, "b": None}


def test_commas_and_quotes_inside_fields(spark):
    # Deliberately malformed lines, made up for the test.
    lines = ['a,"b, ""c""",d', 'abc "x, y" z,1', '"ab"c,"",', '"abc,d', 'a,b"']
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    rows = df.select("i", F.transform(FC.split_fields(F.col("line")), FC.unquote).alias("f")).collect()
    assert {r.i: r.f for r in rows} == {0: ["a", 'b, "c"', "d"], 1: ['abc "x, y" z', "1"], 2: ['"ab"c', "", ""], 3: [], 4: []}
