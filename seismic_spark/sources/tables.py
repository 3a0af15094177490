"""Reading the catalog tables from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from seismic_spark.operators.catalog import current_catalog


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` in ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, base_dir: str, name: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, projecting ``columns`` at the scan."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns is not None else df


def read_current(
    spark: SparkSession, base_dir: str, columns: Iterable[str] | None = None, feed: str = "quake_feed"
) -> DataFrame:
    """Current catalog (latest version per id) of the feed table in ``base_dir``."""
    return current_catalog(read_table(spark, base_dir, feed), columns)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, empty if nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
