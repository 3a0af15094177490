"""Raw catalog downloads, one row per text line: typing, quarantine and ingest.

Input rows are ``(file_id, line_no, line)``. Line 1 of a file is its header;
later non-empty lines are records in the service's CSV column order. Parsing
runs in Spark SQL expressions: a possessive Java regex splits a line on commas
outside double quotes, and every field is validated and cast with ``try_*``
functions, so malformed rows become quarantine rows instead of errors.

Each file's header is checked by joining its records to the file's line 1 on
``file_id`` (broadcast when the number of files is proven small), never by
gathering a file into one task.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismic_spark.functions.columns import instant
from seismic_spark.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from seismic_spark.schema import (
    CSV_HEADER,
    CSV_HEADER_COLUMNS,
    DOUBLE_COLUMNS,
    INTEGER_COLUMNS,
    TIMESTAMP_COLUMNS,
)

# One field: complete quoted runs and anything else but commas and quotes, in any order.
_FIELD = r'(?:[^",]++|"[^"]*+")*+'
_FIELD_RE = rf",({_FIELD})"  # of a line with a comma in front, so that an empty first field counts
_LINE_RE = rf"^{_FIELD}(?:,{_FIELD})*+$"
_INTEGER_RE = r"^[+-]?\d+$"
_DECIMAL_RE = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

TYPED_COLUMNS = ["file_id", "line_no", *CSV_HEADER_COLUMNS]
QUARANTINE_COLUMNS = ["file_id", "line_no", "failed_column", "line"]


def strip_line(line: Column, first: Column) -> Column:
    """Drop one trailing carriage return, and a byte-order mark on line 1."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(first, F.regexp_replace(no_cr, r"^\x{FEFF}", "")).otherwise(no_cr)


def split_fields(line: Column) -> Column:
    """Raw field texts of a CSV line (quotes still on); none if a quote is left open."""
    return F.when(line.rlike(_LINE_RE), F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_RE), 1)).otherwise(
        F.array().cast("array<string>")
    )


def unquote(field: Column) -> Column:
    """Strip a wholly quoted field's outer quotes and read doubled quotes as one."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    single = ~F.contains(F.replace(inner, F.lit('""'), F.lit("")), F.lit('"'))
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2) & single
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _typed_value(name: str, raw: Column) -> tuple[Column, Column]:
    """(value, failed) of one field: empty is null; NaN in a number is null."""
    empty = raw == ""
    if name in TIMESTAMP_COLUMNS:
        val = instant(raw)
        return val, val.isNull()
    if name in INTEGER_COLUMNS:
        val = F.when(raw.rlike(_INTEGER_RE), raw.try_cast("int"))
        return val, ~empty & val.isNull()
    if name in DOUBLE_COLUMNS:
        is_nan = raw == "NaN"
        val = F.when(raw.rlike(_DECIMAL_RE), raw.try_cast("double"))
        return val, ~empty & ~is_nan & val.isNull()
    return F.when(~empty, raw), F.lit(False)


def parse_feed_lines(lines: DataFrame, file_count: int | None = None) -> DataFrame:
    """Classify every record line: typed columns plus ``failed_column`` (null when valid).

    Blank-header files contribute nothing; empty record lines are skipped.
    Fields are split and unquoted once, then typed, then checked, each step
    its own projection. ``file_count``, when the caller knows it, bounds the
    header table for the broadcast decision without another scan.
    """
    is_first = F.col("line_no") == 1
    stripped = lines.select(
        "file_id", "line_no", strip_line(F.col("line"), is_first).alias("line")
    )
    headers = stripped.filter(is_first).select(
        "file_id", F.col("line").alias("_header")
    )
    records = stripped.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    if file_count is None:
        headers = broadcast_if_small(headers)
    elif file_count <= DEFAULT_BROADCAST_ROWS:
        headers = F.broadcast(headers)
    joined = records.join(headers, "file_id", "left").filter(
        F.col("_header").isNull() | (F.col("_header") != "")
    )
    split = joined.select(
        "file_id",
        "line_no",
        "line",
        (F.col("_header").isNull() | (F.col("_header") != CSV_HEADER)).alias("_bad_header"),
        split_fields(F.col("line")).alias("_raw"),
    )
    fielded = split.select(
        "file_id",
        "line_no",
        "line",
        "_bad_header",
        (
            (F.size("_raw") == len(CSV_HEADER_COLUMNS)) & (F.array_join("_raw", ",") == F.col("line"))
        ).alias("_fields_ok"),
        F.transform("_raw", unquote).alias("_f"),
    )
    typed = []
    checks = []
    for i, name in enumerate(CSV_HEADER_COLUMNS):
        value, failed = _typed_value(name, F.try_element_at(F.col("_f"), F.lit(i + 1)))
        typed.append(value.alias(name))
        checks.append(failed.alias(f"_bad_{i}"))
    valued = fielded.select("file_id", "line_no", "line", "_bad_header", "_fields_ok", *typed, *checks)
    failed_column = F.when(F.col("_bad_header"), F.lit("_header")).when(~F.col("_fields_ok"), F.lit("_fields"))
    for i, name in enumerate(CSV_HEADER_COLUMNS):
        failed_column = failed_column.when(F.col(f"_bad_{i}"), F.lit(name))
    return valued.select(
        "file_id", "line_no", "line", *CSV_HEADER_COLUMNS, failed_column.alias("failed_column")
    )


def typed_records(parsed: DataFrame) -> DataFrame:
    """The valid records of parsed lines with the catalog columns."""
    return parsed.filter(F.col("failed_column").isNull()).select(*TYPED_COLUMNS)


def rejected_records(parsed: DataFrame) -> DataFrame:
    """The rejected records of parsed lines with their first failing column."""
    return parsed.filter(F.col("failed_column").isNotNull()).select(*QUARANTINE_COLUMNS)


# ------------------------------------------------------------------ ingest


@dataclass(frozen=True)
class IngestPaths:
    """Folders of an ingest target: typed records, quarantine and the file ledger."""

    root: str

    @property
    def typed(self) -> str:
        return f"{self.root}/typed"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table exists at ``path`` (resolving it runs no job)."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def ingest_feed(lines: DataFrame, target: IngestPaths) -> str | None:
    """Ingest the files of ``lines`` that the ledger has not seen; returns the run id.

    Each run writes typed and quarantined rows into new partitions named by a
    run id derived from the set of new file ids and by an attempt id, then
    appends those file ids, with the run and attempt, to the ledger, which
    commits the run. A run that failed before its ledger append leaves an
    attempt that readers never see; the retry writes a new attempt. Files
    already in the ledger are skipped, so rerunning an ingest adds nothing.
    Nothing is overwritten or deleted.
    """
    spark = lines.sparkSession
    if _exists(spark, target.ledger):
        ledger = spark.read.parquet(target.ledger).select("file_id")
        lines = lines.join(ledger, "file_id", "left_anti")
    files = lines.select("file_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    summary = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.bit_xor(F.xxhash64("file_id")), F.lit(0)).alias("h"),
        F.min("file_id").alias("lo"),
    ).first()
    if summary is None or summary["n"] == 0:
        files.unpersist()
        return None
    run_id = f"r{summary['lo']}-{summary['n']}-{summary['h'] & 0xFFFFFFFFFFFF:012x}"
    attempt = "a" + uuid.uuid4().hex[:16]

    parsed = parse_feed_lines(lines, file_count=summary["n"]).persist()
    try:
        for rows, path in ((typed_records(parsed), target.typed), (rejected_records(parsed), target.quarantine)):
            (
                rows.withColumn("ingest_run", F.lit(run_id))
                .withColumn("attempt", F.lit(attempt))
                .write.mode("append")
                .partitionBy("ingest_run", "attempt")
                .parquet(path)
            )
    finally:
        parsed.unpersist()
    (
        files.withColumn("ingest_run", F.lit(run_id))
        .withColumn("attempt", F.lit(attempt))
        .write.mode("append")
        .parquet(target.ledger)
    )
    files.unpersist()
    return run_id


def _committed(spark: SparkSession, path: str, ledger: str, columns: list[str], schema: str) -> DataFrame:
    if not _exists(spark, path) or not _exists(spark, ledger):
        return spark.createDataFrame([], schema)
    runs = spark.read.parquet(ledger).select("ingest_run", "attempt").distinct()
    return (
        spark.read.parquet(path)
        .join(F.broadcast(runs), ["ingest_run", "attempt"], "left_semi")
        .select(*columns)
    )


def read_typed(spark: SparkSession, target: IngestPaths) -> DataFrame:
    """Typed records of committed runs."""
    from seismic_spark.schema import CATALOG_SCHEMA

    schema = "file_id BIGINT, line_no INT, " + ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in CATALOG_SCHEMA.fields
    )
    return _committed(spark, target.typed, target.ledger, TYPED_COLUMNS, schema)


def read_quarantine(spark: SparkSession, target: IngestPaths) -> DataFrame:
    """Rejected record lines of committed runs, with the first failing column."""
    schema = "file_id BIGINT, line_no INT, failed_column STRING, line STRING"
    return _committed(spark, target.quarantine, target.ledger, QUARANTINE_COLUMNS, schema)


def ingest_target(root: str) -> IngestPaths:
    """Ingest folders (typed, quarantine, ledger) under ``root``."""
    return IngestPaths(root.rstrip(os.sep))
