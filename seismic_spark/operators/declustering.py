"""Independent earthquakes and the foreshocks and aftershocks that depend on them.

A large earthquake is surrounded by smaller ones in space and time. How far it reaches grows
with its magnitude. Every earthquake hangs on the largest one that reaches it, and those that none
reaches are independent; rates and hazard figures count these only.

Scale: distance and time limits become an equi-join on cells of latitude, longitude and time. Each
magnitude class has cells twice as wide as its reach, so an earthquake touches at most two per
axis, while those looking for it visit one cell for each class from their own up. Two steps keep
partners from multiplying with the catalog's density. In a dense swarm most earthquakes reach nothing that
a slightly larger neighbour doesn't reach too; they are dropped as possible parents beforehand. And an
earthquake that shares a small cell with a large one is surely reached by it, so it looks for
its parent among those at least as large only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismic_spark.functions import columns as C

LARGEST_CLASS = 9
_SLACK = 1e-9
_SUBCELLS = 16
#: Earthquakes from these magnitudes up are looked for in cells so small that they reach all of their cell.
_SURE_MAGNITUDES = (3, 5, 6, 7)
_MICROS_PER_DAY = 86_400e6


def reach_km(mag: Column) -> Column:
    """How many km around it an earthquake of this magnitude influences."""
    return F.pow(F.lit(10.0), 0.1238 * mag + 0.983)


def reach_days(mag: Column) -> Column:
    """How many days before and after it an earthquake of this magnitude influences."""
    return F.pow(F.lit(10.0), F.when(mag >= 6.5, 0.032 * mag + 2.7389).otherwise(0.5409 * mag - 0.547))


def _class_widths(number: int) -> tuple[float, float]:
    """Cell widths of a magnitude class, in degrees of latitude and in days: twice the reach at its upper end."""
    top = number + 1
    days = max(0.5409 * min(top, 6.5) - 0.547, 0.032 * top + 2.7389 if top > 6.5 else 0)
    return 2 * 10 ** (0.1238 * top + 0.983) / C.KM_PER_DEGREE, 2 * 10**days


_WIDTHS = [_class_widths(number) for number in range(LARGEST_CLASS + 1)]


def _class(mag: Column) -> Column:
    """Whole magnitudes; everything below 1 is one class, everything from ``LARGEST_CLASS`` up another."""
    return F.greatest(F.lit(0), F.least(F.lit(LARGEST_CLASS), F.floor(mag))).cast("int")


def _width(number: Column, axis: int) -> Column:
    return F.element_at(F.array(*(F.lit(w[axis]) for w in _WIDTHS)), number + 1)


def _narrowest(band: Column, width: Column) -> Column:
    """Cosine of the latitude where a band of latitudes is closest to a pole, never quite 0."""
    edge = F.least(F.lit(90.0), F.greatest(F.abs(band * width), F.abs((band + 1) * width)))
    return F.greatest(F.cos(F.radians(edge)), F.lit(1e-6))


def _around(band: Column, width: Column) -> Column:
    """How many cells of a band of latitudes go round the globe, each at least ``width`` of latitude wide."""
    return F.greatest(F.lit(1), F.floor(360 * _narrowest(band, width) / width))


def _within_sure_reach(mag: float) -> Column:
    """A cell so small that an event of at least this magnitude reaches all of it from any place in it."""
    km, days = 10 ** (0.1238 * mag + 0.983), 10 ** (0.032 * mag + 2.7389 if mag >= 6.5 else 0.5409 * mag - 0.547)
    degrees = (1 - 1e-3) * km / C.KM_PER_DEGREE / math.sqrt(2)
    band = F.floor((F.col("latitude") + 90) / degrees)
    nearest_equator = F.greatest(F.lit(0.0), F.least(F.abs(band * degrees - 90), F.abs((band + 1) * degrees - 90)) - degrees)
    around = F.ceil(360 * F.cos(F.radians(nearest_equator)) / degrees)
    return F.struct(
        band.alias("band"),
        F.floor(F.pmod(F.col("longitude") + 180, F.lit(360.0)) * around / 360).alias("place"),
        F.floor(F.col("day") / ((1 - 1e-3) * days)).alias("period"),
    )


def _with_least_parent(events: DataFrame) -> DataFrame:
    """Events with ``least``, a magnitude that their parent has at least: their own or that of one that surely reaches them."""
    rows = events.withColumn("least", F.col("mag"))
    for mag in _SURE_MAGNITUDES:
        cell = _within_sure_reach(mag).alias("_cell")
        largest = events.filter(F.col("mag") >= mag).groupBy(cell).agg(F.max("mag").alias("_largest"))
        rows = rows.withColumn("_cell", cell).join(largest, "_cell", "left")
        rows = rows.withColumn("least", F.greatest("least", "_largest")).drop("_cell", "_largest")
    return rows


def _cells_visited(events: DataFrame) -> DataFrame:
    """A row per event and magnitude class from that of ``least`` up, with the one cell it lies in."""
    rows = events.withColumn("class", F.explode(F.sequence(_class(F.col("least")), F.lit(LARGEST_CLASS))))
    band = F.floor(F.col("latitude") / _width(F.col("class"), 0))
    rows = rows.withColumn("cy", band)
    around = _around(F.col("cy"), _width(F.col("class"), 0))
    return rows.withColumn("cx", F.pmod(F.floor(F.col("longitude") * around / 360), around)).withColumn(
        "ct", F.floor(F.col("day") / _width(F.col("class"), 1))
    )


def _cells_reached(events: DataFrame) -> DataFrame:
    """A row per event and cell of its own class that holds a place and time it reaches."""
    rows = events.withColumn("class", _class(F.col("mag")))
    width = _width(F.col("class"), 0)
    degrees = F.col("km") / C.KM_PER_DEGREE + _SLACK
    south, north = F.greatest(F.lit(-90.0), F.col("latitude") - degrees), F.least(F.lit(90.0), F.col("latitude") + degrees)
    rows = rows.withColumn("cy", F.explode(F.sequence(F.floor(south / width), F.floor(north / width))))
    around = _around(F.col("cy"), width)
    # No further round than the whole globe, however near the pole.
    sideways = F.least(F.lit(180.0), degrees / _narrowest(F.col("cy"), width))
    west, east = (F.floor((F.col("longitude") + side * sideways) * around / 360) for side in (-1, 1))
    round_the_globe = F.array_distinct(F.transform(F.sequence(west, east), lambda x: F.pmod(x, around)))
    rows = rows.withColumn("cx", F.explode(round_the_globe))
    days, length = F.col("days") + _SLACK, _width(F.col("class"), 1)
    return rows.withColumn(
        "ct", F.explode(F.sequence(F.floor((F.col("day") - days) / length), F.floor((F.col("day") + days) / length)))
    )


def _possible_parents(events: DataFrame) -> DataFrame:
    """Events without those that reach nothing beyond the reach of a larger one close by.

    Every event is compared with the largest one in a small cell around it: what it reaches lies within
    its own reach plus the cell's diagonal, of which longitudes count in full. Cells are sized by class,
    and larger events also count in the cells of the class below theirs.
    """
    number = F.col("_class")
    degrees, days = _width(number, 0) / _SUBCELLS, _width(number, 1) / _SUBCELLS
    in_cell = F.struct(number, F.floor(F.col("latitude") / degrees), F.floor(F.col("longitude") / degrees), F.floor(F.col("day") / days))
    own = _class(F.col("mag"))
    largest = (
        events.withColumn("_class", F.explode(F.sequence(F.greatest(F.lit(0), own - 1), own)))
        .groupBy(in_cell.alias("_cell"))
        .agg(F.max(F.struct("mag", "km", "days")).alias("_largest"))
    )
    rows = events.withColumn("_class", own).withColumns(
        {
            "_cell": in_cell,
            "_km": F.col("km") + degrees * (C.KM_PER_DEGREE * math.sqrt(2)) + _SLACK,
            "_days": F.col("days") + days + _SLACK,
        }
    )
    outdone = (
        (F.col("mag") < F.col("_largest.mag")) & (F.col("_km") <= F.col("_largest.km")) & (F.col("_days") <= F.col("_largest.days"))
    )
    return rows.join(largest, "_cell").filter(~outdone).select(*events.columns)


def earthquake_parents(events: DataFrame) -> DataFrame:
    """``id``, ``parent_id`` and ``role`` of each earthquake.

    ``events`` has unique ``id`` and no nulls in ``time``, ``mag``, ``latitude`` and ``longitude``. Events rank by
    falling magnitude, then by time, then by id. The parent is the highest-ranked of all that rank
    higher and reach the event, whether they have parents themselves or not; distances are flat, with
    longitudes scaled at the event's latitude. ``role`` is ``independent`` without a parent, ``foreshock``
    before it in time, else ``aftershock``.
    """
    placed = events.select(
        "id",
        "mag",
        "latitude",
        "longitude",
        (F.unix_micros("time") / _MICROS_PER_DAY).alias("day"),
        F.unix_micros("time").alias("micros"),
        F.struct((-F.col("mag")).alias("size"), F.unix_micros("time").alias("micros"), F.col("id").alias("id")).alias("rank"),
        reach_km(F.col("mag")).alias("km"),
        reach_days(F.col("mag")).alias("days"),
    )
    # Cells are told apart by a hash: two that share one only meet in vain.
    cell = F.xxhash64("class", "cy", "cx", "ct").alias("cell")
    places = placed.select("id", "mag", "latitude", "longitude", "day", "micros")
    children = _cells_visited(_with_least_parent(places)).select(cell, "id", "latitude", "longitude", "micros", "least").alias("child")
    parents = _cells_reached(_possible_parents(placed)).select(cell, "latitude", "longitude", "micros", "rank", "km", "days").alias("parent")
    apart = C.flat_km(
        F.col("child.latitude") - F.col("parent.latitude"),
        C.wrap_longitude_delta(F.col("child.longitude") - F.col("parent.longitude")),
        F.col("child.latitude"),
    )
    reached = (
        (-F.col("parent.rank.size") >= F.col("child.least"))
        & (F.abs(F.col("child.micros") - F.col("parent.micros")) <= F.col("parent.days") * _MICROS_PER_DAY)
        & (apart <= F.col("parent.km"))
    )
    found = children.join(parents, "cell").filter(reached).groupBy("child.id").agg(F.min("parent.rank").alias("parent"))
    # Events reach themselves and others of equal size, so the first of all may rank no higher.
    found = placed.join(found, "id", "left").withColumn("parent", F.when(F.col("parent") < F.col("rank"), F.col("parent")))
    role = (
        F.when(F.col("parent").isNull(), "independent").when(F.col("micros") < F.col("parent.micros"), "foreshock").otherwise("aftershock")
    )
    return found.select("id", F.col("parent.id").alias("parent_id"), role.alias("role"))
