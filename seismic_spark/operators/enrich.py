"""Table enrichments: each adds derived columns in one projection.

All are ``withColumns`` passes of built-in expressions, so a chain of them
fuses into a single whole-stage-codegen projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismic_spark.functions import columns as C


def calendar_columns(time: str = "time") -> dict:
    """UTC calendar expressions of ``time`` keyed by output column name."""
    t = F.col(time)
    return {
        "date": F.to_date(t),
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "hour": F.hour(t),
        # Spark's weekday() is Monday = 0; dayofweek() would give Sunday = 1.
        "dayofweek": F.weekday(t),
        "weekday": F.date_format(t, "EEEE"),
    }


def with_calendar(df: DataFrame, time: str = "time") -> DataFrame:
    """UTC date, year, month, day, hour, Monday-based weekday and its name."""
    return df.withColumns(calendar_columns(time))


def with_rounded_coords(df: DataFrame) -> DataFrame:
    """Snap both coordinates to 0.1°, halves to even."""
    return df.withColumns(
        {
            "lat_rounded": C.round_half_even("latitude", 1),
            "lon_rounded": C.round_half_even("longitude", 1),
        }
    )


def with_magnitude_category(df: DataFrame, mag: str = "mag") -> DataFrame:
    """Add ``magnitude_category`` (six left-closed bands)."""
    return df.withColumn("magnitude_category", C.magnitude_category(mag))


def with_energy(df: DataFrame, mag: str = "mag") -> DataFrame:
    """``energy_joules`` and ``energy_tnt`` (tons of TNT) from magnitude."""
    return df.withColumns({"energy_joules": C.energy_joules(mag), "energy_tnt": C.energy_tnt(mag)})


def with_tsunami_flag(df: DataFrame) -> DataFrame:
    """Add ``tsunami_potential`` (strong and shallow events)."""
    return df.withColumn("tsunami_potential", C.tsunami_flag("mag", "depth"))


def with_depth_category(df: DataFrame) -> DataFrame:
    """Add ``depth_category`` (right-closed bands; null outside them)."""
    return df.withColumn("depth_category", C.depth_category("depth"))


def with_description(df: DataFrame) -> DataFrame:
    """Add the readable ``description`` label of each event."""
    return df.withColumn("description", C.description("place", "mag", "time"))


def with_damage_level(df: DataFrame, mag: str = "mag") -> DataFrame:
    """Add ``damage_level``, the potential-impact band of a magnitude."""
    return df.withColumn("damage_level", C.damage_level(mag))


def enrich(df: DataFrame) -> DataFrame:
    """All standard derived columns of a catalog in one projection."""
    return df.withColumns(
        {
            **calendar_columns("time"),
            "lat_rounded": C.round_half_even("latitude", 1),
            "lon_rounded": C.round_half_even("longitude", 1),
            "magnitude_category": C.magnitude_category("mag"),
            "energy_joules": C.energy_joules("mag"),
            "energy_tnt": C.energy_tnt("mag"),
            "tsunami_potential": C.tsunami_flag("mag", "depth"),
        }
    )
