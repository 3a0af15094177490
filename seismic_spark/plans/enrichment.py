"""Per-event derived columns of the current catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismic_spark.operators import enrich as E
from seismic_spark.plans.common import (
    CURRENT_CATALOG_CTE,
    ENERGY_TNT_SQL,
    MAG_CATEGORY_SQL,
    current,
)
from seismic_spark.session import fresh_dir
from seismic_spark.schema import CSV_HEADER_COLUMNS


def calendar_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """UTC date, year, month, day, hour, Monday-based weekday and its name per event."""
    cur = current(spark, base_dir, ["time"])
    return E.with_calendar(cur).select(
        "id", "date", "year", "month", "day", "hour", "dayofweek", "weekday"
    )


CALENDAR_COLUMNS_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT id, CAST(time AS DATE) AS date, CAST(year(time) AS INT) AS year,
       CAST(month(time) AS INT) AS month, CAST(day(time) AS INT) AS day,
       CAST(hour(time) AS INT) AS hour, CAST(isodow(time) - 1 AS INT) AS dayofweek,
       dayname(time) AS weekday
FROM cur"""


def rounded_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Epicentres snapped to 0.1°, halves to even."""
    cur = current(spark, base_dir, ["latitude", "longitude"])
    return E.with_rounded_coords(cur).select("id", "lat_rounded", "lon_rounded")


ROUNDED_COORDINATES_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT id, round_even(latitude * 10, 0) / 10 + 0.0 AS lat_rounded,
       round_even(longitude * 10, 0) / 10 + 0.0 AS lon_rounded
FROM cur"""


def magnitude_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event's magnitude band."""
    cur = current(spark, base_dir, ["mag"])
    return E.with_magnitude_category(cur).select("id", "magnitude_category")


MAGNITUDE_CATEGORIES_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT id, {MAG_CATEGORY_SQL} AS magnitude_category FROM cur"""


def energy_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event's energy in joules and in tons of TNT."""
    cur = current(spark, base_dir, ["mag"])
    return E.with_energy(cur).select("id", "energy_joules", "energy_tnt")


ENERGY_RELEASE_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT id, pow(10, 1.5e0 * mag + 4.8e0) AS energy_joules, {ENERGY_TNT_SQL} AS energy_tnt FROM cur"""


def tsunami_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event's tsunami-potential flag."""
    cur = current(spark, base_dir, ["mag", "depth"])
    return E.with_tsunami_flag(cur).select("id", "tsunami_potential")


TSUNAMI_FLAGS_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT id, CAST(CASE WHEN mag >= 6.5 AND depth <= 100 THEN 1 ELSE 0 END AS INT) AS tsunami_potential
FROM cur"""


def depth_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event's depth band (null outside the bands)."""
    cur = current(spark, base_dir, ["depth"])
    return E.with_depth_category(cur).select("id", "depth_category")


DEPTH_CATEGORY_SQL = """CASE WHEN depth > 0 AND depth <= 70 THEN 'Shallow (<70km)'
       WHEN depth > 70 AND depth <= 300 THEN 'Intermediate (70-300km)'
       WHEN depth > 300 AND depth <= 700 THEN 'Deep (>300km)' END"""

DEPTH_CATEGORIES_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT id, {DEPTH_CATEGORY_SQL} AS depth_category FROM cur"""


def event_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """``place - M<mag> (<date>)`` for events of known magnitude."""
    cur = current(spark, base_dir, ["time", "mag", "place"])
    return E.with_description(cur.filter(F.col("mag").isNotNull())).select("id", "description")


DESCRIPTION_SQL = (
    "coalesce(place, 'unknown') || ' - M' || CAST(mag AS VARCHAR) || ' (' "
    "|| strftime(time, '%Y-%m-%d') || ')'"
)

EVENT_DESCRIPTIONS_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT id, {DESCRIPTION_SQL} AS description FROM cur WHERE mag IS NOT NULL"""


def damage_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event's potential-impact band."""
    cur = current(spark, base_dir, ["mag"])
    return E.with_damage_level(cur).select("id", "damage_level")


DAMAGE_LEVEL_SQL = """CASE WHEN mag IS NULL THEN NULL
       WHEN mag < 3 THEN 'Minimal to none' WHEN mag < 4 THEN 'Minor'
       WHEN mag < 5 THEN 'Light' WHEN mag < 6 THEN 'Moderate'
       WHEN mag < 7 THEN 'Strong' ELSE 'Major to Severe' END"""

DAMAGE_LEVELS_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT id, {DAMAGE_LEVEL_SQL} AS damage_level FROM cur"""

ENRICHED_COLUMNS = [
    "id", "date", "year", "month", "day", "hour", "dayofweek", "weekday",
    "lat_rounded", "lon_rounded", "magnitude_category", "energy_joules",
    "energy_tnt", "tsunami_potential",
]


def enrich_catalog_table(cur: DataFrame, path: str) -> DataFrame:
    """Write the current catalog with every derived column as Parquet at ``path``.

    The table is partitioned by ``year`` and ``month`` so date-bounded reads
    prune whole folders. Rows are range-partitioned on (year, month, id)
    first, so each task writes one contiguous slice: files stay few and large,
    and a busy month is still split across tasks. Returns the written table,
    read back.
    """
    enriched = E.enrich(cur).repartitionByRange("year", "month", "id")
    enriched.write.mode("errorifexists").partitionBy("year", "month").parquet(path)
    return cur.sparkSession.read.parquet(path)


def enrich_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrich every current event and write the enriched catalog table."""
    cur = current(spark, base_dir, CSV_HEADER_COLUMNS)
    written = enrich_catalog_table(cur, fresh_dir(spark, "enriched_catalog"))
    return written.select(*ENRICHED_COLUMNS)


ENRICH_CATALOG_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT id, CAST(time AS DATE) AS date, CAST(year(time) AS INT) AS year,
       CAST(month(time) AS INT) AS month, CAST(day(time) AS INT) AS day,
       CAST(hour(time) AS INT) AS hour, CAST(isodow(time) - 1 AS INT) AS dayofweek,
       dayname(time) AS weekday,
       round_even(latitude * 10, 0) / 10 + 0.0 AS lat_rounded,
       round_even(longitude * 10, 0) / 10 + 0.0 AS lon_rounded,
       {MAG_CATEGORY_SQL} AS magnitude_category,
       pow(10, 1.5e0 * mag + 4.8e0) AS energy_joules,
       {ENERGY_TNT_SQL} AS energy_tnt,
       CAST(CASE WHEN mag >= 6.5 AND depth <= 100 THEN 1 ELSE 0 END AS INT) AS tsunami_potential
FROM cur"""

