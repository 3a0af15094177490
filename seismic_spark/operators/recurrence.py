"""How often earthquakes of a magnitude are to be expected near a site.

Numbers of earthquakes fall by a constant factor per magnitude, the b-value. It is estimated by
maximum likelihood from the magnitudes at and above the smallest one that is reported
completely. Exploratory only, not for safety decisions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismic_spark.operators.alerts import site_alert_pairs

BINS_PER_MAGNITUDE = 10


def magnitude_bin(mag: Column) -> Column:
    """Number of the left-closed bin of 0.1 magnitudes, worked out on whole millionths."""
    return F.floor(F.rint(mag * 1e6).cast("bigint") / F.lit(1_000_000 // BINS_PER_MAGNITUDE))


def site_recurrence(events: DataFrame, sites: DataFrame, max_km: float = 500.0, least: int = 20) -> DataFrame:
    """Expected numbers of earthquakes around each site.

    ``events`` are earthquakes with ``id``, ``time``, ``mag``, ``latitude`` and ``longitude``. Returns one row per site:
    ``events`` within ``max_km``; ``completeness_mag``, the start of their fullest magnitude bin (of equals the
    highest); ``b_value``; ``yearly_m5``, the expected number of magnitude 5 or more a year; and ``prob_m7``, the
    probability of a magnitude 7 or more within a year. Sites with ``least`` or fewer events from the
    completeness magnitude up have null for the last three, as do all if the events span no time.

    Pairs of sites and events are counted per site and magnitude bin where they arise, so one row per bin
    and task is shuffled, however active the area.
    """
    per_bin = (
        site_alert_pairs(events, sites, max_km)
        .groupBy("site_id", magnitude_bin(F.col("mag")).alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    fullest = per_bin.groupBy("site_id").agg(
        F.sum("n").alias("events"), F.max(F.struct("n", "bin"))["bin"].alias("complete"), F.collect_list(F.struct("bin", "n")).alias("bins")
    )
    complete = F.filter("bins", lambda b: b["bin"] >= F.col("complete"))
    add = lambda value: F.aggregate(complete, F.lit(0).cast("bigint"), lambda total, b: total + value(b))
    span = events.agg(((F.unix_micros(F.max("time")) - F.unix_micros(F.min("time"))) / (365.25 * 86_400e6)).alias("years"))
    counted = fullest.select(
        "site_id", "events", "complete", add(lambda b: b["n"]).alias("used"), add(lambda b: b["n"] * b["bin"]).alias("steps")
    ).crossJoin(F.broadcast(span))
    completeness = F.col("complete") / BINS_PER_MAGNITUDE
    above = F.col("steps") / F.col("used") / BINS_PER_MAGNITUDE - completeness
    b_value = math.log10(math.e) / (above + 0.5 / BINS_PER_MAGNITUDE)
    rate = lambda mag: F.try_divide("used", "years") * F.pow(F.lit(10.0), -F.col("b_value") * (mag - F.col("completeness_mag")))
    enough = F.col("used") > least
    found = counted.select("site_id", "events", "used", "years", completeness.alias("completeness_mag"), F.when(enough, b_value).alias("b_value"))
    found = found.withColumns({"yearly_m5": rate(5.0), "prob_m7": 1 - F.exp(-rate(7.0))})
    return sites.select("site_id").join(found, "site_id", "left").select(
        "site_id", F.coalesce("events", F.lit(0)).alias("events"), "completeness_mag", "b_value", "yearly_m5", "prob_m7"
    )
