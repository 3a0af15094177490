"""Declustering, activity surges and recurrence on events made up for the tests, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from seismic_spark.operators.declustering import _cells_visited, _possible_parents, _with_least_parent, earthquake_parents, reach_days, reach_km
from seismic_spark.operators.recurrence import site_recurrence
from seismic_spark.operators.surges import activity_surges

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
EVENTS = "id STRING, time TIMESTAMP, mag DOUBLE, latitude DOUBLE, longitude DOUBLE"


def _km(lat, lon, other_lat, other_lon, at):
    dlon = abs(lon - other_lon)
    return math.hypot(min(dlon, 360 - dlon) * 111 * math.cos(math.radians(at)), (lat - other_lat) * 111)


def _parents(events):
    ranked = sorted(events, key=lambda e: (-e[2], e[1], e[0]))
    for i, (id_, time, _, lat, lon) in enumerate(ranked):
        found = None, "independent"
        for parent, when, mag, plat, plon in ranked[:i]:
            days = 10 ** (0.032 * mag + 2.7389 if mag >= 6.5 else 0.5409 * mag - 0.547)
            if abs(time - when) <= dt.timedelta(days=days) and _km(lat, lon, plat, plon, lat) <= 10 ** (0.1238 * mag + 0.983):
                found = parent, "foreshock" if time < when else "aftershock"
                break
        yield id_, *found


def _world(rng, n):
    """Events everywhere, at the poles and the antimeridian, and a dense swarm; magnitudes tie often."""
    for i in range(n):
        lat, lon = rng.uniform(-90, 90), rng.uniform(-180, 180)
        mag, day = round(rng.expovariate(0.7) - 0.5, 1), rng.uniform(0, 400)
        if i % 3 == 0:
            lat, lon, mag, day = 10 + rng.uniform(0, 0.2), 20 + rng.uniform(0, 0.2), round(rng.expovariate(2.3), 1), rng.uniform(50, 54)
        elif i % 5 == 0:
            lat, lon = rng.choice([-1, 1]) * rng.uniform(88, 90), rng.uniform(-180, 180)
        elif i % 5 == 1:
            lon = rng.choice([-180.0, 180.0, 179.9, -179.95])
            lat = rng.uniform(50, 53)
        yield f"e{i}", START + dt.timedelta(seconds=round(86400 * day)), min(mag, 9.6), lat, lon


def test_parents_equal_brute_force(spark):
    for seed in (1, 2):
        events = list(_world(random.Random(seed), 2500))
        got = earthquake_parents(spark.createDataFrame(events, EVENTS)).collect()
        assert sorted(tuple(r) for r in got) == sorted(_parents(events))
    assert earthquake_parents(spark.createDataFrame([], EVENTS)).count() == 0


def test_a_denser_swarm_has_hardly_more_possible_parents(spark):
    def left(n):
        rng = random.Random(3)
        rows = [(f"e{i}", rng.expovariate(2.3), rng.uniform(0, 0.1), rng.uniform(0, 0.1), rng.uniform(0, 2)) for i in range(n)]
        events = spark.createDataFrame(rows, "id STRING, mag DOUBLE, latitude DOUBLE, longitude DOUBLE, day DOUBLE")
        return _possible_parents(events.withColumns({"km": reach_km(events.mag), "days": reach_days(events.mag)})).count()

    assert left(64_000) < 2 * left(16_000)


def test_events_near_a_large_one_look_among_larger_ones_only(spark):
    """Small events around one of magnitude 7 can only hang on that or a larger one, so they meet no smaller neighbours."""
    rows = [(f"e{i}", 7.2 if i == 0 else 5.0, 10 + i / 1e4, 20 + i / 1e4, i / 1e3) for i in range(100)]
    events = spark.createDataFrame([*rows, ("far", 5.0, -40.0, 20.0, 0.0)], "id STRING, mag DOUBLE, latitude DOUBLE, longitude DOUBLE, day DOUBLE")
    bounded = _with_least_parent(events)
    assert {r.id: r.least for r in bounded.collect()} == {**{f"e{i}": 7.2 for i in range(100)}, "far": 5.0}
    assert {r["class"] for r in _cells_visited(bounded).filter("id != 'far'").collect()} == {7, 8, 9}


def _daily(spark, counts):
    rows = [(START + dt.timedelta(days=day, seconds=i), 5.5, 180.0 if i % 2 else -180.0) for day, n in counts.items() for i in range(n)]
    return spark.createDataFrame([*rows, (START, None, 0.0)], "time TIMESTAMP, latitude DOUBLE, longitude DOUBLE")


@pytest.mark.parametrize(
    "counts, surges",
    [
        ({0: 1, 29: 50}, []),  # too early
        ({0: 1, 30: 50}, [(30, 50, 1 / 30)]),
        ({0: 1, 40: 10}, []),  # ten events are few
        ({0: 1, 40: 11, 41: 11}, [(40, 11, 0.0), (41, 11, 11 / 30)]),  # days without events count as none
        (dict.fromkeys(range(60), 20), []),  # the usual level
        ({**dict.fromkeys(range(60), 20), 60: 21}, [(60, 21, 20.0)]),  # nothing varied before
        ({0: 1, 40: 90, 55: 50, 71: 50}, [(40, 90, 0.0), (71, 50, 50 / 30)]),  # a surge raises the baseline after it for 30 days
    ],
)
def test_surges_of_one_cell(spark, counts, surges):
    got = [((r.date - START.date()).days, r["count"], r.baseline_mean) for r in activity_surges(_daily(spark, counts)).orderBy("date").collect()]
    assert [g[:2] for g in got] == [s[:2] for s in surges]
    assert [g[2] for g in got] == pytest.approx([s[2] for s in surges])


def test_recurrence_by_hand(spark):
    """Thirty events over two years: ten at 4.0, ten at 4.1, five at 4.5 and five below the completeness magnitude."""
    mags = [4.0] * 10 + [4.1] * 10 + [4.5] * 5 + [3.0] * 5
    days = [730.5 * i / (len(mags) - 1) for i in range(len(mags))]
    rows = [(f"e{i}", START + dt.timedelta(days=day), mag, 0.0, 179.5) for i, (day, mag) in enumerate(zip(days, mags, strict=True))]
    rows += [(f"f{i}", START, 5.0, 40.0, 0.0) for i in range(20)]
    sites = spark.createDataFrame([(1, 0.0, -179.0), (2, 40.0, 1.0), (3, -60.0, 0.0), (4, None, 0.0)], "site_id BIGINT, lat DOUBLE, lon DOUBLE")
    got = {r.site_id: tuple(r)[1:] for r in site_recurrence(spark.createDataFrame(rows, EVENTS), sites).collect()}
    assert got[1] == (30, 4.1, None, None, None)  # of equally full bins the higher counts, which leaves 15 events
    assert got[2] == (20, 5.0, None, None, None)
    assert got[3] == got[4] == (0, None, None, None, None)
    rows += [(f"g{i}", START, 4.1, 0.0, 179.5) for i in range(10)]
    got = {r.site_id: tuple(r)[1:] for r in site_recurrence(spark.createDataFrame(rows, EVENTS), sites).collect()}
    b = math.log10(math.e) / ((20 * 4.1 + 5 * 4.5) / 25 - 4.1 + 0.05)
    rate = lambda mag: 25 / 2 * 10 ** (-b * (mag - 4.1))
    assert got[1] == pytest.approx((40, 4.1, b, rate(5), 1 - math.exp(-rate(7))))
