"""One selection of dates, magnitudes and region, applied before an analysis."""

from __future__ import annotations

import datetime as dt

import pytest

from seismic_spark.operators.filters import EVERYTHING, Selection
from seismic_spark.plans import activity

FEED = "id STRING, time TIMESTAMP, updated TIMESTAMP, fetched_at TIMESTAMP, latitude DOUBLE, longitude DOUBLE, depth DOUBLE, mag DOUBLE"


def version(eid, day, mag, lat=36.0, lon=-120.0, revised=0):
    """A feed row made up for the test, on a day of March 2025."""
    time = dt.datetime(2025, 3, day, 12, tzinfo=dt.timezone.utc)
    updated = time + dt.timedelta(hours=1 + revised)
    return eid, time, updated, updated, lat, lon, 10.0, mag


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    rows = [
        version("a", 1, 4.0),
        version("b", 2, 5.0),
        version("c", 3, 6.0),
        version("d", 2, 4.5, lat=50.0, lon=10.0),
        version("e", 2, 4.2),
        version("e", 2, 3.9, revised=1),  # the revision leaves the magnitude range
        version("f", 2, None),
    ]
    folder = str(tmp_path_factory.mktemp("selected"))
    spark.createDataFrame(rows, FEED).write.parquet(f"{folder}/quake_feed.parquet")
    return folder


@pytest.mark.parametrize(
    ("selection", "n", "mean", "largest"),
    [
        (EVERYTHING, 6, (4.0 + 5.0 + 6.0 + 4.5 + 3.9) / 5, 6.0),
        (Selection(dates=("2025-03-01", "2025-03-02")), 5, (4.0 + 5.0 + 4.5 + 3.9) / 4, 5.0),
        (Selection(mag=(4.0, 5.0)), 3, 4.5, 5.0),
        (Selection(region="California"), 5, (4.0 + 5.0 + 6.0 + 3.9) / 4, 6.0),
        (Selection(("2025-03-01", "2025-03-02"), (4.0, 9.0), "California"), 2, 4.5, 5.0),
    ],
)
def test_overview_of_a_selection(spark, base_dir, selection, n, mean, largest):
    row = activity.catalog_overview(spark, base_dir, selection=selection).first()
    assert (row["n"], row["avg_mag"], row["max_mag"]) == (n, pytest.approx(mean), largest)
