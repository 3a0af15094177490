"""Selections: dates, magnitudes, region boxes, explorer ranges and search."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Box:
    """Inclusive latitude/longitude box; west > east wraps across ±180°."""

    south: float
    north: float
    west: float
    east: float

    def contains(self, lat: Column | str = "latitude", lon: Column | str = "longitude") -> Column:
        lat = F.col(lat) if isinstance(lat, str) else lat
        lon = F.col(lon) if isinstance(lon, str) else lon
        in_lat = lat.between(self.south, self.north)
        if self.west <= self.east:
            in_lon = lon.between(self.west, self.east)
        else:
            in_lon = (lon >= self.west) | (lon <= self.east)
        # A null coordinate never lies in a box.
        return F.coalesce(in_lat & in_lon, F.lit(False))


# Region presets of the catalog selection (south, north, west, east).
REGIONS: dict[str, Box] = {
    "Worldwide": Box(-90, 90, -180, 180),
    "North America": Box(15, 72, -170, -50),
    "South America": Box(-60, 15, -90, -30),
    "Europe": Box(35, 75, -10, 40),
    "Asia": Box(0, 60, 60, 150),
    "Africa": Box(-40, 40, -20, 55),
    "Australia & Oceania": Box(-50, 0, 110, 180),
    "Japan & East Asia": Box(20, 50, 120, 150),
    "Mediterranean": Box(30, 45, -5, 40),
    "Pacific Ring of Fire": Box(-40, 60, 120, -120),
    "California": Box(32, 42, -125, -114),
}


def _as_date(d: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def filter_dates(df: DataFrame, start: dt.date | str, end: dt.date | str, time: str = "time") -> DataFrame:
    """Keep ``start`` 00:00 UTC up to, not including, the midnight after ``end``.

    Adjacent ranges never share an event. The bounds are timestamp literals,
    so Parquet row groups outside them are skipped at the scan, and on a table
    partitioned by ``year`` and ``month`` (such as the enriched catalog) the
    months outside the range are pruned.
    """
    first, last = _as_date(start), _as_date(end)
    lo = dt.datetime.combine(first, dt.time(0), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc)
    cond = (F.col(time) >= F.lit(lo)) & (F.col(time) < F.lit(hi))
    if {"year", "month"} <= set(df.columns):
        # A table partitioned by calendar month: bound the partition columns
        # too, so whole month folders outside the range are never listed.
        ym = F.col("year") * 100 + F.col("month")
        cond = cond & ym.between(first.year * 100 + first.month, last.year * 100 + last.month)
    return df.filter(cond)


def filter_magnitude(df: DataFrame, lo: float = 4.0, hi: float = 9.0) -> DataFrame:
    """Inclusive magnitude range; null magnitudes drop."""
    return df.filter(F.col("mag").between(lo, hi))


def filter_region(df: DataFrame, region: str | Box = "Worldwide") -> DataFrame:
    """Keep events inside a preset or given box; null coordinates drop."""
    box = REGIONS[region] if isinstance(region, str) else region
    return df.filter(box.contains())


@dataclass(frozen=True)
class Selection:
    """The dates, magnitudes and region that an analysis covers; a part left out restricts nothing.

    It applies to the current catalog, after each event's latest version is
    chosen, so a revision that moves an event out of the selection removes it.
    """

    dates: tuple[dt.date | str, dt.date | str] | None = None
    mag: tuple[float, float] | None = None
    region: str | Box | None = None

    def columns(self) -> list[str]:
        """The columns that the restrictions read."""
        needs = ((self.dates, ["time"]), (self.mag, ["mag"]), (self.region, ["latitude", "longitude"]))
        return [column for part, columns in needs if part is not None for column in columns]

    def apply(self, df: DataFrame) -> DataFrame:
        """The selected events of ``df``."""
        if self.dates is not None:
            df = filter_dates(df, *self.dates)
        if self.mag is not None:
            df = filter_magnitude(df, *self.mag)
        return df if self.region is None else filter_region(df, self.region)


EVERYTHING = Selection()


def filter_ranges(
    df: DataFrame,
    mag: tuple[float, float] | None = None,
    depth: tuple[float, float] | None = None,
) -> DataFrame:
    """Explorer ranges, inclusive; an omitted range still drops nulls."""
    cond = F.lit(True)
    for name, rng in (("mag", mag), ("depth", depth)):
        c = F.col(name)
        cond = cond & (c.between(*rng) if rng is not None else c.isNotNull())
    return df.filter(cond)


def place_matches(pattern: str, place: str = "place") -> Column:
    """Case-insensitive, unanchored Java regex; Unicode-aware case folding."""
    if not pattern:
        return F.lit(True)
    return F.coalesce(F.col(place).rlike("(?iu)" + pattern), F.lit(False))


def search_place(df: DataFrame, pattern: str) -> DataFrame:
    """Events whose place contains a match; a null place never matches."""
    return df.filter(place_matches(pattern))


def significant_events(df: DataFrame, threshold: float = 5.0, fallback: int = 5) -> DataFrame:
    """Events with ``mag >= threshold``; if none, the ``fallback`` largest.

    Both branches are planned together: the fallback rows are a top-k
    (``TakeOrderedAndProject``) kept only when the largest magnitude of the
    whole table is below the threshold, so no action runs here.
    """
    strong = df.filter(F.col("mag") >= threshold)
    ranked = df.filter(F.col("mag").isNotNull()).orderBy(
        F.col("mag").desc(), F.col("time").desc(), F.col("id").asc()
    ).limit(fallback)
    top = ranked.agg(F.max("mag").alias("_top"))
    fallback_rows = ranked.crossJoin(F.broadcast(top)).filter(F.col("_top") < threshold).drop("_top")
    return strong.unionByName(fallback_rows)


def latest_per_label(df: DataFrame, label: str = "description") -> DataFrame:
    """Per distinct label: the newest event carrying it and how many carry it.

    One aggregate per label: ``min_by`` over (negated time, id) picks the
    newest row, ties going to the smaller id, with map-side partial
    aggregation, so a label shared by many events is never gathered in one task.
    """
    newest_first = F.struct((-F.unix_micros("time")).alias("t"), F.col("id").alias("i"))
    return df.groupBy(label).agg(
        F.min_by("id", newest_first).alias("id"),
        F.count(F.lit(1)).alias("events"),
    )
