"""Map tiles: counts and strongest events for drawing catalogs too large to send to a browser.

Tiles are the square Web Mercator tiles that web maps use. Events are counted on the finest zoom
only; a coarser tile is the sum of its four finer ones, so the other zooms are made from tiles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ZOOM = 12
SCHEMA = "zoom INT, x INT, y INT, count BIGINT, top_id STRING, max_mag DOUBLE"


def _tile(share: Column, zoom: int) -> Column:
    """Tile number of a place ``share`` of the way across the map; places on or beyond its edge count as inside."""
    n = 2**zoom
    return F.greatest(F.lit(0.0), F.least(F.lit(n - 1.0), F.floor(F.lit(float(n)) * share).cast("double"))).cast("int")


def _from_north(latitude: Column) -> Column:
    """How far down the map a latitude lies, from 0 to 1; the poles lie far outside."""
    # Taken of the absolute latitude, as the logarithm in asinh loses digits for large negative values.
    stretched = F.signum(latitude) * F.asinh(F.tan(F.radians(F.abs(latitude))))
    return (F.lit(1.0) - stretched / F.lit(math.pi)) / F.lit(2.0)


def map_tiles(events: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """``zoom, x, y, count, top_id, max_mag`` for every tile with events, from zoom 0 to ``max_zoom``.

    The top event has the largest magnitude (unknown ones last), then the latest time, then the smallest
    id. Events without coordinates are left out.
    """
    rank = F.struct(
        F.col("mag").isNull().alias("unknown"), (-F.col("mag")).alias("size"), (-F.unix_micros("time")).alias("age"), "id", "mag"
    )
    finest = (
        events.filter("latitude IS NOT NULL AND longitude IS NOT NULL")
        .groupBy(
            _tile((F.col("longitude") + 180) / 360, max_zoom).alias("x"), _tile(_from_north(F.col("latitude")), max_zoom).alias("y")
        )
        .agg(F.count(F.lit(1)).alias("count"), F.min(rank).alias("top"))
    )
    coarser = lambda axis: F.expr(f"shiftright({axis}, {max_zoom} - zoom)").alias(axis)
    zooms = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    tiles = zooms.select("zoom", coarser("x"), coarser("y"), "count", "top").groupBy("zoom", "x", "y")
    return tiles.agg(F.sum("count").alias("count"), F.min("top").alias("top")).select(
        "zoom", "x", "y", "count", F.col("top.id").alias("top_id"), F.col("top.mag").alias("max_mag")
    )


def write_tiles(tiles: DataFrame, path: str) -> DataFrame:
    """Write tiles with a folder per zoom, near ones together, and return the written table.

    A filter on ``zoom`` then reads that zoom's files only, and one on ``x`` few of their row groups.
    """
    tiles.repartitionByRange("zoom", "x", "y").sortWithinPartitions("zoom", "x", "y").write.partitionBy("zoom").parquet(path)
    return tiles.sparkSession.read.schema(SCHEMA).parquet(path).select(*tiles.columns)
