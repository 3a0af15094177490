"""How networks report: completeness, revisions and delays of the feed, the catalog's history, and how alerts did."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismic_spark.functions.columns import nan_to_null
from seismic_spark.operators import alerts, history
from seismic_spark.plans.common import current, table
from seismic_spark.session import fresh_dir

_BIN = 100_000  # a tenth of a magnitude in millionths


def _seconds(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def network_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per network, the smallest magnitude it reports reliably: the start of its fullest 0.1 bin.

    Below that magnitude the network misses events, so rates and averages should leave
    them out. Of equally full bins the highest counts.
    """
    millionths = F.rint(F.col("mag") * 1e6).cast("bigint")
    events = current(spark, base_dir, ["net", "mag"]).select("net", F.floor(millionths / F.lit(_BIN)).alias("bin"))
    bins = events.groupBy("net", "bin").agg(F.count(F.lit(1)).alias("n"))
    known = F.when(F.col("bin").isNotNull(), F.struct("n", "bin"))
    per_net = bins.groupBy("net").agg(
        F.sum("n").alias("events"), F.max(known)["bin"].alias("least"), F.collect_list(known).alias("bins")
    )
    complete = F.aggregate(
        F.filter("bins", lambda b: b["bin"] >= F.col("least")), F.lit(0).cast("bigint"), lambda total, b: total + b["n"]
    )
    return per_net.select(
        "net", "events", (F.col("least") / 10).alias("completeness_mag"), complete.alias("complete_events")
    )


NETWORK_COMPLETENESS_SQL = """WITH c AS (
  SELECT net, floor(CASE WHEN isnan(mag) THEN NULL ELSE mag END::DECIMAL(18,6) * 10)::BIGINT AS bin
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated DESC, fetched_at) AS rn FROM quake_feed)
  WHERE rn = 1),
b AS (SELECT net, bin, count(*) AS n FROM c WHERE bin IS NOT NULL GROUP BY ALL),
m AS (SELECT net, bin FROM b QUALIFY row_number() OVER (PARTITION BY net ORDER BY n DESC, bin DESC) = 1)
SELECT c.net, count(*) AS events, any_value(m.bin) / 10e0 AS completeness_mag,
       count(*) FILTER (c.bin >= m.bin) AS complete_events
FROM c LEFT JOIN m USING (net) GROUP BY c.net"""


def catalog_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event revised after its first download, how magnitude and depth changed and how long it took.

    Large or late revisions show how far early values can be trusted.
    """
    feed = table(spark, base_dir, "quake_feed", ["id", "updated", "fetched_at", "mag", "depth"])
    values = F.struct(nan_to_null("mag").alias("mag"), "depth")
    versions = feed.groupBy("id", "updated").agg(
        F.min("fetched_at").alias("fetched_at"), F.min_by(values, "fetched_at").alias("values")
    )
    events = versions.groupBy("id").agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.min("fetched_at").alias("fetched"),
        F.min(F.struct("updated", "values")).alias("first"),
        F.max(F.struct("updated", "values")).alias("last"),
    )
    change = lambda name: (F.col(f"last.values.{name}") - F.col(f"first.values.{name}")).alias(f"{name}_change")
    return events.filter("versions > 1 AND last.updated > fetched").select(
        "id",
        "versions",
        change("mag"),
        change("depth"),
        _seconds(F.col("last.updated"), F.col("first.updated")).alias("revision_delay_s"),
    )


CATALOG_REVISIONS_SQL = """WITH v AS (
  SELECT id, updated, fetched_at, CASE WHEN isnan(mag) THEN NULL ELSE mag END AS mag, depth
  FROM quake_feed QUALIFY row_number() OVER (PARTITION BY id, updated ORDER BY fetched_at) = 1),
w AS (
  SELECT *, count(*) OVER i AS versions, min(fetched_at) OVER i AS fetched,
         row_number() OVER (PARTITION BY id ORDER BY updated) AS k FROM v WINDOW i AS (PARTITION BY id))
SELECT a.id, a.versions::INT AS versions, b.mag - a.mag AS mag_change, b.depth - a.depth AS depth_change,
       (epoch_us(b.updated) - epoch_us(a.updated)) / 1e6 AS revision_delay_s
FROM w a JOIN w b ON a.id = b.id AND a.k = 1 AND b.k = b.versions
WHERE a.versions > 1 AND b.updated > a.fetched"""


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long after their origin the events of each network and day were first downloaded.

    The percentiles tell how late the streaming jobs must still accept events; they are
    actual delays, without interpolation.
    """
    feed = table(spark, base_dir, "quake_feed", ["id", "updated", "fetched_at", "time", "net"])
    first = feed.groupBy("id").agg(F.min(F.struct("fetched_at", "updated", "time", "net")).alias("e"))
    delays = first.select(
        "e.net", F.to_date("e.time").alias("date"), _seconds(F.col("e.fetched_at"), F.col("e.time")).alias("delay")
    )
    share = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY delay)").alias(f"p{round(100 * p)}_s")
    return delays.groupBy("net", "date").agg(
        F.count(F.lit(1)).alias("events"),
        share(0.5),
        share(0.9),
        share(0.99),
        F.max("delay").alias("max_s"),
        F.count_if(F.col("delay") > 86_400).alias("over_1_day"),
    )


LATE_ARRIVAL_PROFILE_SQL = """WITH e AS (
  SELECT net, (time AT TIME ZONE 'UTC')::DATE AS date, (epoch_us(fetched_at) - epoch_us(time)) / 1e6 AS delay
  FROM quake_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, updated) = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY net, date ORDER BY delay) AS k, count(*) OVER (PARTITION BY net, date) AS n FROM e)
SELECT net, date, count(*) AS events, min(delay) FILTER (100 * k >= 50 * n) AS p50_s,
       min(delay) FILTER (100 * k >= 90 * n) AS p90_s, min(delay) FILTER (100 * k >= 99 * n) AS p99_s,
       max(delay) AS max_s, count(*) FILTER (delay > 86400) AS over_1_day
FROM r GROUP BY net, date"""


def catalog_history(spark: SparkSession, base_dir: str, first_load_until: str = "2025-07-01") -> DataFrame:
    """Every version of an event with the period in which it was current, from a stored history table.

    Downloads taken before ``first_load_until`` start the table, the later ones are merged into it;
    ``history.catalog_as_of`` reads the catalog of any moment from the result.
    """
    feed = table(spark, base_dir, "quake_feed", ["id", "updated", "fetched_at", *history.VALUES])
    folder = fresh_dir(spark, "catalog_history")
    early = F.col("fetched_at") < F.lit(first_load_until).cast("timestamp")
    for downloads in (feed.filter(early), feed.filter(~early)):
        history.merge_into_history(downloads, folder)
    return history.read_history(spark, folder)


CATALOG_HISTORY_SQL = """WITH v AS (
  SELECT * FROM quake_feed QUALIFY row_number() OVER (PARTITION BY id, updated ORDER BY fetched_at) = 1),
m AS (SELECT a.id, a.fetched_at AS moment, max(b.updated) AS updated
      FROM v a JOIN v b ON a.id = b.id AND b.fetched_at <= a.fetched_at GROUP BY ALL),
p AS (SELECT id, updated, min(moment) AS valid_from FROM m GROUP BY ALL)
SELECT id, updated, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       time, latitude, longitude, depth, CASE WHEN isnan(mag) THEN NULL ELSE mag END AS mag, place, status
FROM p JOIN v USING (id, updated)"""


def alert_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per monitored site, how many alerts were sent, proved false, were missing, or came before the strong shaking."""
    feed = table(spark, base_dir, "quake_feed", ["id", "updated", "fetched_at", "time", "mag", "latitude", "longitude"])
    return alerts.alert_performance(feed, table(spark, base_dir, "watch_sites", ["site_id", "lat", "lon"]))


ALERT_PERFORMANCE_SQL = """WITH f AS (
  SELECT *, epoch_us(time) AS t FROM quake_feed WHERE mag >= 5 AND NOT isnan(mag) AND latitude IS NOT NULL AND longitude IS NOT NULL),
a AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, updated) = 1),
c AS (SELECT * FROM (SELECT * FROM quake_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC, fetched_at) = 1)
      WHERE mag >= 5 AND NOT isnan(mag)),
r AS (SELECT id, latitude, longitude, t, epoch_us(fetched_at) AS fetched, true AS sent FROM a
      UNION ALL SELECT id, latitude, longitude, NULL, NULL, false FROM c),
d AS (SELECT *, sqrt((CASE WHEN abs(lon - longitude) > 180 THEN 360 - abs(lon - longitude) ELSE lon - longitude END
                      * 111 * cos(radians(lat))) ** 2 + ((lat - latitude) * 111) ** 2) AS km FROM watch_sites, r),
p AS (SELECT site_id, id, bool_or(sent) AS sent, bool_or(NOT sent) AS needed, coalesce(bool_or(fetched < t + km / 3.5 * 1e6), false) AS early
      FROM d WHERE km <= 500 GROUP BY ALL)
SELECT site_id, count(*) FILTER (sent) AS sent, count(*) FILTER (sent AND NOT needed) AS false_alerts,
       count(*) FILTER (needed AND NOT sent) AS missed, count(*) FILTER (sent AND needed AND early) AS in_time
FROM watch_sites LEFT JOIN p USING (site_id) GROUP BY site_id"""
