"""Activity summaries of the current catalog: totals, time profiles, mixes, statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismic_spark.operators import stats as ST
from seismic_spark.operators import summaries as S
from seismic_spark.operators import temporal as TM
from seismic_spark.operators.filters import EVERYTHING, Selection
from seismic_spark.plans.common import (
    CURRENT_CATALOG_CTE,
    ENERGY_TNT_SQL,
    MAG_CATEGORY_SQL,
    current,
)
from seismic_spark.plans.enrichment import DEPTH_CATEGORY_SQL

REPORTED = Selection(dates=("2025-01-01", "2025-12-31"), mag=(4.0, 9.0), region="Worldwide")


def catalog_overview(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Headline totals: events, mean and largest magnitude, total energy in kilotons of TNT."""
    cur = current(spark, base_dir, ["mag"], selection)
    return S.overview(cur)


CATALOG_OVERVIEW_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT count(*) AS n, avg(mag) AS avg_mag, max(mag) AS max_mag, sum({ENERGY_TNT_SQL}) / 1000 AS total_kt
FROM cur"""


def location_density(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Events per 0.1 degree cell, for density maps."""
    cur = current(spark, base_dir, ["latitude", "longitude"], selection)
    return S.location_density(cur)


LOCATION_DENSITY_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT round_even(latitude * 10, 0) / 10 + 0.0 AS lat_rounded,
       round_even(longitude * 10, 0) / 10 + 0.0 AS lon_rounded, count(*) AS count
FROM cur WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL"""


def place_stats(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Per exact place text: events of known magnitude, mean and largest magnitude, latest time."""
    cur = current(spark, base_dir, ["mag", "time", "place"], selection)
    return S.place_stats(cur)


PLACE_STATS_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT place, count(mag) AS count, avg(mag) AS avg_mag, max(mag) AS max_mag, max(time) AS last_event
FROM cur WHERE place IS NOT NULL GROUP BY place"""


def daily_stats(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Per UTC date: events, mean and largest magnitude, energy in tons of TNT."""
    cur = current(spark, base_dir, ["time", "mag"], selection)
    return TM.daily_stats(cur)


DAILY_STATS_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT CAST(time AS DATE) AS date, count(*) AS count, avg(mag) AS avg_magnitude,
       max(mag) AS max_magnitude, sum({ENERGY_TNT_SQL}) AS energy_tnt
FROM cur GROUP BY 1"""


def daily_moving_average(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Daily event counts with the mean over each date row and the two before it."""
    cur = current(spark, base_dir, ["time"], selection)
    daily = cur.groupBy(F.to_date("time").alias("date")).agg(F.count(F.lit(1)).alias("count"))
    return TM.daily_moving_average(daily).select("date", "count", "count_ma3")


DAILY_MOVING_AVERAGE_SQL = f"""WITH {CURRENT_CATALOG_CTE},
d AS (SELECT CAST(time AS DATE) AS date, count(*) AS count FROM cur GROUP BY 1)
SELECT date, count, avg(count) OVER (ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS count_ma3
FROM d"""


def hourly_profile(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Events and mean magnitude per UTC hour of day."""
    cur = current(spark, base_dir, ["time", "mag"], selection)
    return TM.hourly_profile(cur)


HOURLY_PROFILE_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT CAST(hour(time) AS INT) AS hour, count(*) AS count, avg(mag) AS avg_magnitude FROM cur GROUP BY 1"""


def weekday_profile(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Events and mean magnitude per weekday, Monday first."""
    cur = current(spark, base_dir, ["time", "mag"], selection)
    return TM.weekday_profile(cur)


WEEKDAY_PROFILE_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT CAST(isodow(time) - 1 AS INT) AS dayofweek, dayname(time) AS weekday, count(*) AS count,
       avg(mag) AS avg_magnitude
FROM cur GROUP BY 1, 2 ORDER BY 1"""


def magnitude_histogram(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Events per magnitude bin of a round width (about fifty bins) with the overall mean."""
    cur = current(spark, base_dir, ["mag"], selection)
    return S.magnitude_histogram(cur)


MAGNITUDE_HISTOGRAM_SQL = f"""WITH {CURRENT_CATALOG_CTE},
m AS (SELECT mag FROM cur WHERE mag IS NOT NULL),
ext AS (SELECT min(mag) AS lo, max(mag) AS hi, avg(mag) AS mean_mag FROM m),
w AS (SELECT mean_mag, CASE WHEN hi > lo THEN
        (SELECT min(c) FROM (SELECT unnest([1e0, 2e0, 5e0]) * pow(10, e) AS c
                             FROM range(-12, 13) t(e)) WHERE c >= (hi - lo) / 50)
        ELSE 0.1 END AS width FROM ext)
SELECT (a - ((a % b) + b) % b) // b AS bin, any_value(width) * ((a - ((a % b) + b) % b) // b) AS bin_start,
       count(*) AS count, any_value(mean_mag) AS mean_mag
FROM (SELECT CAST(round(mag * 1e6) AS BIGINT) AS a, CAST(round(width * 1e6) AS BIGINT) AS b, width, mean_mag
      FROM m, w)
GROUP BY 1"""


def magnitude_mix(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Count, share and rank of each magnitude band."""
    cur = current(spark, base_dir, ["mag"], selection)
    return S.magnitude_mix(cur).select("magnitude_category", "count", "share", "rank")


MAGNITUDE_MIX_SQL = f"""WITH {CURRENT_CATALOG_CTE},
c AS (SELECT {MAG_CATEGORY_SQL} AS magnitude_category, count(*) AS count FROM cur WHERE mag IS NOT NULL GROUP BY 1)
SELECT magnitude_category, count, count / sum(count) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count DESC, magnitude_category) AS INT) AS rank
FROM c"""


def depth_mix(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Count and share of each depth band, depths outside them as a null band."""
    cur = current(spark, base_dir, ["depth"], selection)
    return S.depth_mix(cur).select("depth_category", "count", "share")


DEPTH_MIX_SQL = f"""WITH {CURRENT_CATALOG_CTE},
c AS (SELECT {DEPTH_CATEGORY_SQL} AS depth_category, count(*) AS count FROM cur GROUP BY 1)
SELECT depth_category, count, count / sum(count) OVER () AS share FROM c"""


def tsunami_summary(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Number and percentage of events flagged for tsunami potential."""
    cur = current(spark, base_dir, ["mag", "depth"], selection)
    return S.tsunami_summary(cur)


TSUNAMI_SUMMARY_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT CAST(count(*) FILTER (WHERE mag >= 6.5 AND depth <= 100) AS BIGINT) AS flagged, count(*) AS n,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE mag >= 6.5 AND depth <= 100) / count(*) END AS percent
FROM cur"""


def daily_activity_report(spark: SparkSession, base_dir: str, selection: Selection = REPORTED) -> DataFrame:
    """Daily activity of a selection with a three-row moving average of counts."""
    cur = current(spark, base_dir, ["time", "mag"], selection)
    daily = TM.daily_stats(cur)
    return TM.daily_moving_average(daily).select(
        "date", "count", "avg_magnitude", "max_magnitude", "energy_tnt", "count_ma3"
    )


DAILY_ACTIVITY_REPORT_SQL = f"""WITH {CURRENT_CATALOG_CTE},
sel AS (SELECT * FROM cur
        WHERE time >= TIMESTAMP '2025-01-01' AND time < TIMESTAMP '2026-01-01'
          AND mag BETWEEN 4.0 AND 9.0 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
d AS (SELECT CAST(time AS DATE) AS date, count(*) AS count, avg(mag) AS avg_magnitude,
             max(mag) AS max_magnitude, sum({ENERGY_TNT_SQL}) AS energy_tnt FROM sel GROUP BY 1)
SELECT *, avg(count) OVER (ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS count_ma3 FROM d"""


def catalog_profile(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Magnitude and depth bounds, size, and whether hazard and model analyses have enough rows."""
    cur = current(spark, base_dir, ["mag", "depth"], selection)
    return S.catalog_profile(cur)


CATALOG_PROFILE_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT count(*) AS n, min(mag) AS mag_min, max(mag) AS mag_max, min(depth) AS depth_min,
       max(depth) AS depth_max, count(*) > 0 AS has_data, count(*) > 10 AS hazard_ready,
       count(*) > 20 AS model_ready
FROM cur"""


def depth_magnitude_trend(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Least-squares line of magnitude on depth, evaluated at the depth extremes."""
    cur = current(spark, base_dir, ["mag", "depth"], selection)
    return ST.depth_magnitude_trend(cur)


DEPTH_MAGNITUDE_TREND_SQL = f"""WITH {CURRENT_CATALOG_CTE},
p AS (SELECT mag, depth FROM cur WHERE mag IS NOT NULL AND depth IS NOT NULL),
f AS (SELECT count(*) AS n, regr_slope(mag, depth) AS slope, regr_intercept(mag, depth) AS intercept,
             min(depth) AS depth_min, max(depth) AS depth_max, var_pop(depth) AS vx FROM p)
SELECT n, CASE WHEN n >= 2 AND vx > 0 THEN slope END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN intercept END AS intercept, depth_min, depth_max,
       CASE WHEN n >= 2 AND vx > 0 THEN intercept + slope * depth_min END AS mag_at_min,
       CASE WHEN n >= 2 AND vx > 0 THEN intercept + slope * depth_max END AS mag_at_max
FROM f"""


def depth_magnitude_correlation(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Pearson correlation of depth and magnitude, its two-sided p-value and 5% verdict."""
    cur = current(spark, base_dir, ["mag", "depth"], selection)
    return ST.depth_magnitude_correlation(cur)


def regional_activity_matrix(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Events and largest magnitude per region preset and magnitude band, in one pass."""
    cur = current(spark, base_dir, ["mag", "latitude", "longitude"], selection)
    return S.regional_activity_matrix(cur)


REGIONAL_ACTIVITY_MATRIX_SQL = f"""WITH {CURRENT_CATALOG_CTE},
regions(region, s, n, w, e) AS (VALUES
  ('Worldwide', -90, 90, -180, 180), ('North America', 15, 72, -170, -50),
  ('South America', -60, 15, -90, -30), ('Europe', 35, 75, -10, 40), ('Asia', 0, 60, 60, 150),
  ('Africa', -40, 40, -20, 55), ('Australia & Oceania', -50, 0, 110, 180),
  ('Japan & East Asia', 20, 50, 120, 150), ('Mediterranean', 30, 45, -5, 40),
  ('Pacific Ring of Fire', -40, 60, 120, -120), ('California', 32, 42, -125, -114))
SELECT region, {MAG_CATEGORY_SQL} AS magnitude_category, count(*) AS count, max(mag) AS max_mag
FROM cur JOIN regions
  ON latitude BETWEEN s AND n
 AND (CASE WHEN w <= e THEN longitude BETWEEN w AND e ELSE longitude >= w OR longitude <= e END)
WHERE mag IS NOT NULL
GROUP BY 1, 2"""
