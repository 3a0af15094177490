"""The catalog's history and the alerts' outcomes on events made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from seismic_spark.operators.history import VALUES, catalog_as_of, merge_into_history, read_history

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
FEED = (
    "id STRING, updated TIMESTAMP, fetched_at TIMESTAMP, time TIMESTAMP, latitude DOUBLE, longitude DOUBLE, depth DOUBLE, "
    "mag DOUBLE, place STRING, status STRING"
)


def _at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def _downloads(seed: int) -> list[tuple]:
    """Versions that arrive late, twice or at the same instant as newer ones."""
    rng = random.Random(seed)
    keys = {(f"e{rng.randrange(8)}", rng.randrange(6), rng.randrange(10)) for _ in range(150)}
    rows = [(i, _at(u), _at(f), START, 0.0, 0.0, None, u + f / 10, None, "reviewed") for i, u, f in sorted(keys)]
    return [*rows, *rng.sample(rows, 20)]


def test_any_batches_give_the_history_and_past_catalogs(spark, tmp_out):
    rows = _downloads(1)
    for n, batches in enumerate(([rows], [rows[::2], rows[1::2], rows[:9]], [rows[60:], [], rows[:60]])):
        for batch in batches:
            merge_into_history(spark.createDataFrame(batch, FEED), f"{tmp_out}/{n}")
        history = read_history(spark, f"{tmp_out}/{n}").cache()
        assert history.columns == ["id", "updated", "valid_from", "valid_to", *VALUES]
        for minute in (-1, 0, 3, 9, 99):
            expected: dict[str, tuple] = {}
            for row in sorted((r for r in rows if r[2] <= _at(minute)), key=lambda r: (r[1], -r[2].timestamp())):
                expected[row[0]] = row[0], row[7]
            got = catalog_as_of(history, f"{_at(minute):%Y-%m-%d %H:%M:%S}").select("id", "mag").collect()
            assert sorted(map(tuple, got)) == sorted(expected.values())
