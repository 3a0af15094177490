"""Selections, lookups, orderings and the explorer export of the current catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismic_spark.functions import columns as C
from seismic_spark.operators import filters as FL
from seismic_spark.operators import ranking as R
from seismic_spark.operators.summaries import filtered_summary, place_stats
from seismic_spark.plans.common import CURRENT_CATALOG_CTE, ENERGY_TNT_SQL, current
from seismic_spark.plans.enrichment import DESCRIPTION_SQL
from seismic_spark.session import fresh_dir
from seismic_spark.sources.catalog_csv import read_catalog_csv, write_catalog_csv


def filter_date_range(spark: SparkSession, base_dir: str, start: str = "2025-03-01", end: str = "2025-03-31") -> DataFrame:
    """Events from ``start`` through the whole ``end`` date (exclusive next midnight)."""
    cur = current(spark, base_dir, ["time"])
    return FL.filter_dates(cur, start, end).select("id", "time")


FILTER_DATE_RANGE_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT id, time FROM cur
WHERE time >= TIMESTAMP '2025-03-01 00:00:00' AND time < TIMESTAMP '2025-04-01 00:00:00'"""


def filter_magnitude_range(spark: SparkSession, base_dir: str, lo: float = 4.0, hi: float = 9.0) -> DataFrame:
    """Events with magnitude in an inclusive range, by default 4 to 9."""
    cur = current(spark, base_dir, ["mag"])
    return FL.filter_magnitude(cur, lo, hi).select("id", "mag")


FILTER_MAGNITUDE_RANGE_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT id, mag FROM cur WHERE mag BETWEEN 4.0 AND 9.0"""


def filter_region_box(spark: SparkSession, base_dir: str, region: str = "Pacific Ring of Fire") -> DataFrame:
    """Events inside a region preset; the default box wraps across ±180°."""
    cur = current(spark, base_dir, ["latitude", "longitude"])
    return FL.filter_region(cur, region).select("id", "latitude", "longitude")


FILTER_REGION_BOX_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT id, latitude, longitude FROM cur
WHERE latitude BETWEEN -40 AND 60 AND (longitude >= 120 OR longitude <= -120)"""


def filter_magnitude_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Explorer ranges: magnitude 3 to 6 and depth 0 to 70 km, inclusive."""
    cur = current(spark, base_dir, ["mag", "depth"])
    return FL.filter_ranges(cur, mag=(3.0, 6.0), depth=(0.0, 70.0)).select("id", "mag", "depth")


FILTER_MAGNITUDE_DEPTH_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT id, mag, depth FROM cur WHERE mag BETWEEN 3.0 AND 6.0 AND depth BETWEEN 0 AND 70"""

SEARCH_PATTERN = "cindral|østrevik|vǣrnholt"


def search_place_pattern(spark: SparkSession, base_dir: str, pattern: str = SEARCH_PATTERN) -> DataFrame:
    """Events whose place matches a case-insensitive regex anywhere."""
    cur = current(spark, base_dir, ["place"])
    return FL.search_place(cur, pattern).select("id", "place")


SEARCH_PLACE_PATTERN_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT id, place FROM cur WHERE regexp_matches(lower(place), '{SEARCH_PATTERN}')"""


def significant_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Magnitude 5 or more, or the five largest when none reach it."""
    cur = current(spark, base_dir, ["mag", "time"])
    return FL.significant_events(cur).select("id", "mag", "time")


SIGNIFICANT_EVENTS_SQL = f"""WITH {CURRENT_CATALOG_CTE},
strong AS (SELECT id, mag, time FROM cur WHERE mag >= 5.0),
top5 AS (SELECT id, mag, time FROM cur WHERE mag IS NOT NULL ORDER BY mag DESC, time DESC, id LIMIT 5)
SELECT * FROM strong
UNION ALL
SELECT * FROM top5 WHERE NOT EXISTS (SELECT 1 FROM strong)"""


def lookup_event_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct label of significant events resolved to its newest event."""
    cur = current(spark, base_dir, ["mag", "time", "place"])
    sig = FL.significant_events(cur).withColumn("description", C.description())
    return FL.latest_per_label(sig).select("description", "id", F.col("events").cast("bigint"))


LOOKUP_EVENT_LABELS_SQL = f"""WITH {CURRENT_CATALOG_CTE},
strong AS (SELECT * FROM cur WHERE mag >= 5.0),
top5 AS (SELECT * FROM cur WHERE mag IS NOT NULL ORDER BY mag DESC, time DESC, id LIMIT 5),
sig AS (SELECT * FROM strong UNION ALL SELECT * FROM top5 WHERE NOT EXISTS (SELECT 1 FROM strong)),
lab AS (SELECT id, time, {DESCRIPTION_SQL} AS description FROM sig)
SELECT description, arg_min(id, (-epoch_us(time), id)) AS id, count(*) AS events
FROM lab GROUP BY description"""


def sort_events(spark: SparkSession, base_dir: str, by: str = "depth", ascending: bool = True) -> DataFrame:
    """Whole catalog ordered on one column, nulls last, ties by id, numbered from 1."""
    cur = current(spark, base_dir, [by])
    return R.sort_events(cur, by, ascending).select("position", "id", by)


SORT_EVENTS_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT row_number() OVER (ORDER BY depth ASC NULLS LAST, id) AS position, id, depth FROM cur"""


def strongest_events(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` largest magnitudes, newer events first on ties, ranked from 1."""
    cur = current(spark, base_dir, ["mag", "time"])
    return R.strongest_events(cur, k).select("rank", "id", "mag", "time")


STRONGEST_EVENTS_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT CAST(row_number() OVER (ORDER BY mag DESC, time DESC, id) AS INT) AS rank, id, mag, time
FROM cur WHERE mag IS NOT NULL ORDER BY mag DESC, time DESC, id LIMIT 5"""


def top_places(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` place texts with most events of known magnitude."""
    cur = current(spark, base_dir, ["mag", "time", "place"])
    order = [F.col("count").desc(), F.col("place").asc()]
    return R.top_k(place_stats(cur), order, k).select(
        "rank", "place", "count", "avg_mag", "max_mag", "last_event"
    )


TOP_PLACES_SQL = f"""WITH {CURRENT_CATALOG_CTE},
ps AS (SELECT place, count(mag) AS count, avg(mag) AS avg_mag, max(mag) AS max_mag, max(time) AS last_event
       FROM cur WHERE place IS NOT NULL GROUP BY place)
SELECT CAST(row_number() OVER (ORDER BY count DESC, place) AS INT) AS rank, place, count, avg_mag, max_mag, last_event
FROM ps ORDER BY count DESC, place LIMIT 10"""

EXPORT_COLUMNS = ["id", "time", "place", "mag", "depth", "latitude", "longitude", "energy_tnt"]


def explorer_selection(
    cur: DataFrame,
    mag: tuple[float, float] = (2.5, 7.0),
    depth: tuple[float, float] = (0.0, 300.0),
    pattern: str = "ridge|trench",
) -> DataFrame:
    """Explorer filters (ranges, then place regex) with energy, ordered by magnitude."""
    sel = FL.search_place(FL.filter_ranges(cur, mag=mag, depth=depth), pattern)
    sel = sel.withColumn("energy_tnt", C.energy_tnt("mag")).select(*EXPORT_COLUMNS)
    return R.with_position(sel, [F.col("mag").desc(), F.col("id").asc()])


def explorer_export_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Explorer selection sorted by magnitude, exported as headered UTF-8 CSV.

    The returned rows are read back from the written files, so the export is
    what the caller sees.
    """
    cur = current(spark, base_dir, ["time", "place", "mag", "depth", "latitude", "longitude"])
    rows = explorer_selection(cur).select("position", *EXPORT_COLUMNS)
    path = fresh_dir(spark, "explorer_export")
    write_catalog_csv(rows, path)
    schema = "position BIGINT, " + ", ".join(
        f"{c} {'STRING' if c in ('id', 'place') else 'TIMESTAMP' if c == 'time' else 'DOUBLE'}"
        for c in EXPORT_COLUMNS
    )
    return read_catalog_csv(spark, path, schema)


EXPLORER_EXPORT_CSV_SQL = f"""WITH {CURRENT_CATALOG_CTE},
sel AS (SELECT id, time, place, mag, depth, latitude, longitude, {ENERGY_TNT_SQL} AS energy_tnt FROM cur
        WHERE mag BETWEEN 2.5 AND 7.0 AND depth BETWEEN 0 AND 300
          AND regexp_matches(place, 'ridge|trench', 'i'))
SELECT row_number() OVER (ORDER BY mag DESC, id) AS position, * FROM sel"""


def explorer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures of the explorer's default selection (ranges spanning the data)."""
    cur = current(spark, base_dir, ["time", "mag", "depth"])
    return filtered_summary(FL.filter_ranges(cur))


EXPLORER_SUMMARY_SQL = f"""WITH {CURRENT_CATALOG_CTE},
sel AS (SELECT * FROM cur WHERE mag IS NOT NULL AND depth IS NOT NULL)
SELECT count(*) AS n, avg(mag) AS avg_mag, avg(depth) AS avg_depth, sum({ENERGY_TNT_SQL}) AS total_tnt,
       CASE WHEN count(*) > 1 THEN min(CAST(time AS DATE)) END AS first_date,
       CASE WHEN count(*) > 1 THEN max(CAST(time AS DATE)) END AS last_date
FROM sel"""


EXPLORER_VIEW_COLUMNS = ["time", "place", "mag", "depth", "latitude", "longitude", "energy_tnt"]


def explorer_view(spark: SparkSession, base_dir: str, by: str = "time", ascending: bool = False) -> DataFrame:
    """The explorer's table: every event of known magnitude and depth, newest first.

    Seven display columns plus ``id`` and a ``position`` in the chosen order
    (nulls last, ties by id).
    """
    cur = current(spark, base_dir, ["time", "place", "mag", "depth", "latitude", "longitude"])
    rows = FL.filter_ranges(cur).withColumn("energy_tnt", C.energy_tnt("mag"))
    return R.with_position(rows, R.sort_order(by, ascending)).select("position", "id", *EXPLORER_VIEW_COLUMNS)


EXPLORER_VIEW_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT row_number() OVER (ORDER BY time DESC NULLS LAST, id) AS position, id, time, place, mag, depth,
       latitude, longitude, {ENERGY_TNT_SQL} AS energy_tnt
FROM cur WHERE mag IS NOT NULL AND depth IS NOT NULL"""
