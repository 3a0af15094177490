"""Seismic event-catalog analytics as PySpark DataFrame operators.

The library turns raw catalog feeds (typed rows or downloaded CSV text) into a
deduplicated current catalog and derives the analyses an earthquake
monitoring team looks at: calendar, energy and severity columns, activity
summaries over time and space, hazard grids, proximity joins to monitored sites with warning times,
k-means clustering, magnitude regression with Spark ML, and streaming upkeep of
daily statistics, site alerts and the current catalog.

Every operator is a plain function over DataFrames that composes with
``DataFrame.transform``. Operators stay lazy apart from small row counts that
guard broadcasts and the checkpoints and fits their docstrings name.
Scores, predictions and warning times are exploratory and not meant for
safety decisions.
"""

from seismic_spark.session import ensure_utc, work_dir

__all__ = ["ensure_utc", "work_dir"]
