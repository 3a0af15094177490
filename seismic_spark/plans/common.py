"""Pieces shared by the catalog queries.

The ``*_SQL`` constants beside each query state its result in DuckDB SQL over
views named after the tables; the test suite runs them as an independent
cross-check of the Spark plans. They are written in the plain, brute-force
form (window dedup, nested-loop distance tests, interval joins).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from seismic_spark.operators.filters import EVERYTHING, Selection
from seismic_spark.session import ensure_utc
from seismic_spark.sources.tables import read_current, read_table

# Current catalog in DuckDB: latest version per id, times as naive UTC, NaN
# magnitude as null.
CURRENT_CATALOG_CTE = """cur AS (
  SELECT id,
         time AT TIME ZONE 'UTC' AS time,
         latitude, longitude, depth,
         CASE WHEN isnan(mag) THEN NULL ELSE mag END AS mag,
         place, status,
         updated AT TIME ZONE 'UTC' AS updated
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated DESC, fetched_at) AS rn
        FROM quake_feed)
  WHERE rn = 1
)"""

ENERGY_TNT_SQL = "(pow(10, 1.5e0 * mag + 4.8e0) / 4.184e9)"

MAG_CATEGORY_SQL = """CASE WHEN mag IS NULL THEN NULL
       WHEN mag < 2 THEN 'Minor (< 2.0)' WHEN mag < 4 THEN 'Light (2.0-4.0)'
       WHEN mag < 5 THEN 'Moderate (4.0-5.0)' WHEN mag < 6 THEN 'Strong (5.0-6.0)'
       WHEN mag < 7 THEN 'Major (6.0-7.0)' ELSE 'Great (7.0+)' END"""


def current(
    spark: SparkSession, base_dir: str, columns: Iterable[str], selection: Selection = EVERYTHING
) -> DataFrame:
    """UTC session, then the selected events of the current catalog.

    Has ``columns`` and those that the selection reads.
    """
    ensure_utc(spark)
    return selection.apply(read_current(spark, base_dir, [*columns, *selection.columns()]))


def table(spark: SparkSession, base_dir: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """UTC session, then ``<base_dir>/<name>.parquet`` restricted to ``columns``."""
    ensure_utc(spark)
    return read_table(spark, base_dir, name, columns)
