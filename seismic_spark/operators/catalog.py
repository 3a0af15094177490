"""The current catalog: one row per event id, its latest version.

A feed carries every version of an event as often as it was downloaded. The
current catalog keeps, per ``id``, the version with the latest ``updated``.

Scale: one ``groupBy("id")`` with ``max_by`` runs as a partial aggregate on the
map side, so repeated downloads of a hot event collapse before the shuffle and
no task ever holds all copies of one id.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismic_spark.functions.columns import nan_to_null
from seismic_spark.schema import CSV_HEADER_COLUMNS


def _ordered_unique(columns: Iterable[str]) -> list[str]:
    seen: list[str] = []
    for c in columns:
        if c not in seen:
            seen.append(c)
    return seen


def version_order(feed_columns: Iterable[str]) -> Column:
    """Order of rows within an id: later ``updated`` first, then earlier ``fetched_at``.

    Copies of one version should agree, but when a download carries a copy
    that differs (a value lost in transfer), the copy seen first is kept, as
    a stream that only replaces a row by a strictly newer version would.
    """
    if "fetched_at" in feed_columns:
        return F.struct(F.col("updated"), (-F.unix_micros("fetched_at")).alias("_first"))
    return F.struct(F.col("updated"))


def current_catalog(feed: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Latest version of each event, with NaN magnitudes as null.

    ``columns`` names the event columns the caller needs; ``id`` and
    ``updated`` are always kept. Passing only what is needed keeps the scan and
    the shuffle narrow. ``fetched_at`` only breaks ties between copies of the
    latest version and is dropped.
    """
    wanted = _ordered_unique(
        ["id", "updated", *(columns if columns is not None else CSV_HEADER_COLUMNS)]
    )
    wanted = [c for c in wanted if c != "fetched_at"]
    payload = [c for c in wanted if c not in ("id", "updated")]
    order = version_order(feed.columns)
    agg = [F.max("updated").alias("updated")]
    if payload:
        agg.append(F.max_by(F.struct(*payload), order).alias("_v"))
    out = feed.groupBy("id").agg(*agg)
    out = out.select("id", "updated", *[F.col(f"_v.{c}").alias(c) for c in payload])
    if "mag" in payload:
        out = out.withColumn("mag", nan_to_null("mag"))
    return out.select(*wanted)


def merge_state(feed: DataFrame) -> DataFrame:
    """Mergeable per-id state of a feed: latest version, first sighting, versions.

    The state has one row per id with the catalog columns of the latest
    version (its first-fetched copy), ``version_seen`` (when that copy was
    fetched), ``first_seen`` (earliest ``fetched_at`` of the id) and
    ``updates``, the sorted distinct ``updated`` values. One aggregate per id:
    the distinct-version set is combined on the map side, so repeated copies
    of a version never travel through the shuffle.
    """
    payload = [c for c in CSV_HEADER_COLUMNS if c not in ("id", "updated")]
    order = F.struct(F.col("updated"), (-F.unix_micros("fetched_at")).alias("_first"))
    latest = F.struct("updated", *payload, F.col("fetched_at").alias("version_seen"))
    return (
        feed.groupBy("id")
        .agg(
            F.max_by(latest, order).alias("_v"),
            F.min("fetched_at").alias("first_seen"),
            F.array_sort(F.collect_set("updated")).alias("updates"),
        )
        .select("id", "_v.*", "first_seen", "updates")
    )


def merge_states(*states: DataFrame) -> DataFrame:
    """Combine states; the result does not depend on order, batching or repeats."""
    payload = [c for c in CSV_HEADER_COLUMNS if c not in ("id", "updated")]
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    order = F.struct(F.col("updated"), (-F.unix_micros("version_seen")).alias("_first"))
    return (
        union.groupBy("id")
        .agg(
            F.max_by(F.struct("updated", *payload, "version_seen"), order).alias("_v"),
            F.min("first_seen").alias("first_seen"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("updates")))).alias("updates"),
        )
        .select("id", "_v.*", "first_seen", "updates")
    )


def current_from_state(state: DataFrame) -> DataFrame:
    """Public columns of a merge state: catalog columns, ``first_seen``, ``versions``."""
    return state.select(
        *[F.col(c) if c != "mag" else nan_to_null("mag").alias("mag") for c in CSV_HEADER_COLUMNS],
        "first_seen",
        F.size("updates").cast("int").alias("versions"),
    )


# ------------------------------------------------------- stored current catalog
#
# The stored table is a folder of merge states, one subfolder per merge. States
# combine in any order and any number of times, so merges may run at once or be
# repeated after a failure, and readers combine whatever is there. Reading costs
# as much as all that was merged; ``combine_catalog`` starts a new table from an old one.


def read_catalog_state(spark: SparkSession, path: str) -> DataFrame:
    """The stored catalog as of now, one row per id."""
    return merge_states(spark.read.parquet(path).drop("merge"))


def merge_feed_into_catalog(feed: DataFrame, path: str) -> None:
    """Upsert feed rows into the stored current catalog at ``path``.

    An older version never replaces a newer one, and merging the same rows in
    any order, batching or number of times, also at once, gives the same table.
    A merge writes as much as arrived.
    """
    merge_state(feed).write.parquet(f"{path.rstrip('/')}/merge=m{uuid.uuid4().hex}")


def combine_catalog(spark: SparkSession, path: str, new_path: str) -> None:
    """Write the catalog stored at ``path`` as a new one with one row per id, to merge into from then on."""
    read_catalog_state(spark, path).write.parquet(f"{new_path.rstrip('/')}/merge=m{uuid.uuid4().hex}")
