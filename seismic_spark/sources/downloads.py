"""Loading raw download files into a current catalog, with an account of every file.

Files are loaded in the order of their ids. A load types the records of files not seen before, sets
those aside that can't be typed, writes the new state of the catalog, and reports per file what it
added or revised. The report is written last and commits the load: readers see only what a
reported load wrote, and a file in the report is never loaded again. A load that fails before
leaves files that nobody reads; the next one does its work anew. Nothing is overwritten or
deleted. Loads into one folder must run one after another.

Folders under the root, one subfolder for each attempt: ``catalog`` (all current events),
``quarantine`` (rejected records) and ``report`` (files).
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seismic_spark.schema import CATALOG_SCHEMA, CSV_HEADER, CSV_HEADER_COLUMNS
from seismic_spark.sources.feed_csv import QUARANTINE_COLUMNS, parse_feed_lines, strip_line
from seismic_spark.sources.tables import read_or_empty

REPORT_COLUMNS = ["file_id", "status", "records", "rejected", "new_events", "revised_events"]
_REPORT = (
    "file_id BIGINT, status STRING, records BIGINT, rejected BIGINT, new_events BIGINT, revised_events BIGINT, load INT, attempt STRING"
)
_CATALOG = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CATALOG_SCHEMA.fields)
_QUARANTINE = "file_id BIGINT, line_no INT, failed_column STRING, line STRING, attempt STRING"


def read_load_report(spark: SparkSession, root: str) -> DataFrame:
    """What each loaded file held: one row per file, with the number of its load."""
    return read_or_empty(spark, f"{root}/report", _REPORT)


def read_loaded_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every event in the loaded files."""
    last = read_load_report(spark, root).agg(F.max_by("attempt", "load")).first()[0]
    return spark.createDataFrame([], _CATALOG) if last is None else spark.read.schema(_CATALOG).parquet(f"{root}/catalog/attempt={last}")


def read_load_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records of the loaded files, with the first column that fails."""
    loads = read_load_report(spark, root).select("attempt").distinct()
    return read_or_empty(spark, f"{root}/quarantine", _QUARANTINE).join(loads, "attempt", "left_semi").select(*QUARANTINE_COLUMNS)


def file_statuses(lines: DataFrame) -> DataFrame:
    """``status`` and number of ``records`` of each file.

    A file is ``blank`` if its first line is empty, ``rejected`` if that isn't the catalog header, else ``loaded``.
    """
    first = F.col("line_no") == 1
    text = strip_line(F.col("line"), first)
    header = F.max(F.when(first, text))
    status = F.when(header == "", "blank").when(header == CSV_HEADER, "loaded").otherwise("rejected")
    files = lines.groupBy("file_id").agg(status.alias("status"), F.count_if(~first & (text != "")).alias("_lines"))
    return files.select("file_id", "status", F.when(F.col("status") == "blank", 0).otherwise(F.col("_lines")).alias("records"))


def _event_changes(good: DataFrame, known: DataFrame) -> DataFrame:
    """Per file, the events that no earlier file had, and those that got a later version than in all earlier files.

    Every file counts once per event, so an event in every download takes one row per file in its window.
    """
    here = good.groupBy("id", "file_id").agg(F.max("updated").alias("updated"))
    before = known.select("id", F.lit(None).cast("bigint").alias("file_id"), "updated")
    earlier = Window.partitionBy("id").orderBy(F.asc_nulls_first("file_id")).rowsBetween(Window.unboundedPreceding, -1)
    seen = here.unionByName(before).withColumn("_latest", F.max("updated").over(earlier)).filter(F.col("file_id").isNotNull())
    return seen.groupBy("file_id").agg(
        F.count_if(F.col("_latest").isNull()).alias("new_events"), F.count_if(F.col("updated") > F.col("_latest")).alias("revised_events")
    )


def _latest_versions(good: DataFrame, known: DataFrame) -> DataFrame:
    """The catalog after a load; of equal versions the one loaded first stays."""
    rows = known.withColumns({"file_id": F.lit(None).cast("bigint"), "line_no": F.lit(None).cast("int")}).unionByName(good)
    # A version that was there before has no file and comes after the negated numbers of new ones.
    order = F.struct("updated", F.coalesce(-F.col("file_id"), F.lit(2**63 - 1)), F.coalesce(-F.col("line_no"), F.lit(0)))
    return rows.groupBy("id").agg(F.max_by(F.struct(*CSV_HEADER_COLUMNS), order).alias("_event")).select("_event.*")


def load_files(lines: DataFrame, root: str) -> bool:
    """Load the files of ``lines`` (``file_id``, ``line_no``, ``line``) that were not loaded yet; false if there are none.

    Beside what can't be typed, records without an event id are rejected.
    """
    spark = lines.sparkSession
    report = read_load_report(spark, root)
    new = lines.join(report.select("file_id"), "file_id", "left_anti")
    if new.isEmpty():
        return False
    number = (report.agg(F.max("load")).first()[0] or 0) + 1
    known = read_loaded_catalog(spark, root)
    attempt = f"attempt={uuid.uuid4().hex}"
    failed = F.coalesce("failed_column", F.when(F.col("id").isNull(), "id"))
    parsed = parse_feed_lines(new).withColumn("failed_column", failed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = parsed.filter("failed_column IS NULL").select("file_id", "line_no", *CSV_HEADER_COLUMNS)
        bad = parsed.filter("failed_column IS NOT NULL").select(*QUARANTINE_COLUMNS)
        bad.write.parquet(f"{root}/quarantine/{attempt}")
        _latest_versions(good, known).write.parquet(f"{root}/catalog/{attempt}")
        counted = (
            file_statuses(new)
            .join(bad.groupBy("file_id").agg(F.count(F.lit(1)).alias("rejected")), "file_id", "left")
            .join(_event_changes(good, known), "file_id", "left")
            .fillna(0, ["rejected", "new_events", "revised_events"])
            .select(*REPORT_COLUMNS, F.lit(number).alias("load"))
        )
        # One short row per file, in one file, so that all of them appear at once.
        counted.repartition(1).write.parquet(f"{root}/report/{attempt}")
    finally:
        parsed.unpersist()
    return True
