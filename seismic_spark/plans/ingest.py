"""Feed ingest, quarantine, validation and the current-catalog merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismic_spark.operators import catalog as CAT
from seismic_spark.operators.validation import feed_validation
from seismic_spark.plans.common import table
from seismic_spark.session import fresh_dir
from seismic_spark.sources import downloads as DL
from seismic_spark.sources import feed_csv as FC


def _ingest(spark: SparkSession, base_dir: str) -> FC.IngestPaths:
    """Ingest the feed files into a new target folder."""
    lines = table(spark, base_dir, "feed_csv", ["file_id", "line_no", "line"])
    target = FC.ingest_target(fresh_dir(spark, "feed_ingest"))
    FC.ingest_feed(lines, target)
    return target


def ingest_feed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type the raw downloaded files; malformed records go to quarantine.

    Runs an ingest into a new target folder and returns the committed typed records.
    """
    return FC.read_typed(spark, _ingest(spark, base_dir))


def quarantine_feed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw record line that cannot be typed, with its first failing column."""
    return FC.read_quarantine(spark, _ingest(spark, base_dir))


def load_download_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the downloaded files into a new catalog and report what each file added, revised or had rejected."""
    lines = table(spark, base_dir, "feed_csv", ["file_id", "line_no", "line"])
    root = fresh_dir(spark, "downloads")
    DL.load_files(lines, root)
    return DL.read_load_report(spark, root).select(*DL.REPORT_COLUMNS)


def feed_validation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of feed rows breaking each basic expectation; the report is also written."""
    feed = table(spark, base_dir, "quake_feed")
    report = feed_validation(feed)
    path = fresh_dir(spark, "feed_validation")
    report.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


FEED_VALIDATION_SUMMARY_SQL = """WITH f AS (SELECT * FROM quake_feed),
v AS (SELECT DISTINCT id, updated FROM f)
SELECT * FROM (VALUES
  ('rows', (SELECT count(*) FROM f)),
  ('repeated_rows', (SELECT count(*) FROM f) - (SELECT count(*) FROM (SELECT DISTINCT * FROM f))),
  ('repeated_versions', (SELECT count(*) FROM f) - (SELECT count(*) FROM v)),
  ('revised_ids', (SELECT count(*) FROM (SELECT id FROM v GROUP BY id HAVING count(*) > 1))),
  ('mag_missing', (SELECT count(*) FROM f WHERE mag IS NULL OR isnan(mag))),
  ('coords_missing', (SELECT count(*) FROM f WHERE latitude IS NULL OR longitude IS NULL)),
  ('coords_out_of_range', (SELECT count(*) FROM f WHERE latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180)),
  ('depth_missing', (SELECT count(*) FROM f WHERE depth IS NULL)),
  ('depth_outside_0_700', (SELECT count(*) FROM f WHERE depth <= 0 OR depth > 700)),
  ('place_missing', (SELECT count(*) FROM f WHERE place IS NULL OR regexp_full_match(place, '\\s*'))),
  ('late_rows', (SELECT count(*) FROM f WHERE fetched_at > time + INTERVAL 1 DAY)),
  ('updated_before_time', (SELECT count(*) FROM f WHERE updated < time))
) AS t("check", value)"""


def refresh_current_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the feed into a current-catalog table keyed by id and return the stored table."""
    feed = table(spark, base_dir, "quake_feed")
    path = fresh_dir(spark, "current_catalog")
    CAT.merge_feed_into_catalog(feed, path)
    return CAT.current_from_state(CAT.read_catalog_state(spark, path))


REFRESH_CURRENT_CATALOG_SQL = """WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated DESC, fetched_at) AS rn,
         min(fetched_at) OVER (PARTITION BY id) AS first_seen
  FROM quake_feed),
v AS (SELECT id, CAST(count(DISTINCT updated) AS INT) AS versions FROM quake_feed GROUP BY id)
SELECT time AT TIME ZONE 'UTC' AS time, latitude, longitude, depth,
       CASE WHEN isnan(mag) THEN NULL ELSE mag END AS mag, magType, nst, gap, dmin, rms, net, id,
       updated AT TIME ZONE 'UTC' AS updated, place, type, horizontalError, depthError, magError, magNst,
       status, locationSource, magSource, first_seen AT TIME ZONE 'UTC' AS first_seen, versions
FROM r JOIN v USING (id) WHERE rn = 1"""

