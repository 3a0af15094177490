"""Areas and days on which earthquake activity rises far above its recent level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def activity_surges(events: DataFrame, baseline_days: int = 30, least: int = 10, deviations: float = 3.0) -> DataFrame:
    """Days on which a one-degree cell has far more events than on the ``baseline_days`` calendar days before.

    A surge day has more than ``least`` events, and more than the baseline's mean plus ``deviations``
    times its population standard deviation. Days without events count as 0 in the baseline; earlier
    surges stay in it. The first ``baseline_days`` days of the input are never surges.
    Returns ``lat_cell``, ``lon_cell``, ``date``, ``count`` and ``baseline_mean``. Longitude 180 is the same
    line as -180; events without coordinates take no part.

    Events are counted per cell and day before any window; the window then sees at most one row per
    day of a cell, and as many rows as days lie in the baseline.
    """
    known = events.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    daily = known.groupBy(
        F.floor("latitude").cast("int").alias("lat_cell"),
        F.when(F.col("longitude") == 180, -180).otherwise(F.floor("longitude")).cast("int").alias("lon_cell"),
        F.to_date("time").alias("date"),
    ).agg(F.count(F.lit(1)).alias("count"))
    days = F.unix_date("date")
    before = Window.partitionBy("lat_cell", "lon_cell").orderBy(days).rangeBetween(-baseline_days, -1)
    total = F.coalesce(F.sum("count").over(before), F.lit(0))
    squares = F.coalesce(F.sum(F.col("count") * F.col("count")).over(before), F.lit(0))
    start = daily.agg(F.min("date").alias("_start"))
    counted = daily.withColumns({"_total": total, "_squares": squares}).crossJoin(F.broadcast(start))
    # Whole numbers up to the root, so that equal counts have no deviation at all.
    spread = F.sqrt(baseline_days * F.col("_squares") - F.col("_total") * F.col("_total"))
    surge = (F.col("count") > least) & (baseline_days * F.col("count") > F.col("_total") + deviations * spread)
    return counted.filter(surge & (F.date_diff("date", "_start") >= baseline_days)).select(
        "lat_cell", "lon_cell", "date", "count", (F.col("_total") / baseline_days).alias("baseline_mean")
    )
