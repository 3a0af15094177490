"""Spatial queries: hazard grid, nearby history, site alerts, fixed-centre clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismic_spark.operators import alerts as AL
from seismic_spark.operators import spatial as SP
from seismic_spark.operators import tiles as T
from seismic_spark.operators.filters import EVERYTHING, Selection
from seismic_spark.plans.common import CURRENT_CATALOG_CTE, current, table
from seismic_spark.session import fresh_dir


def grid_cell_assignment(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Each event's cell on the 19 x 19 grid over the catalog's own extent."""
    cur = current(spark, base_dir, ["latitude", "longitude"], selection)
    return SP.with_grid_cell(cur).select("id", "lat_idx", "lon_idx", "lat_bin", "lon_bin")


# Interval join against the explicit edges: e_i = lo + i * s for i < 19, e_19 = hi.
_GRID_CTE = """ext AS (SELECT min(latitude) AS la, max(latitude) AS lb, min(longitude) AS oa, max(longitude) AS ob FROM cur),
edges AS (SELECT i,
   la + i * ((lb - la) / 19) AS lat_lo, CASE WHEN i = 18 THEN lb ELSE la + (i + 1) * ((lb - la) / 19) END AS lat_hi,
   oa + i * ((ob - oa) / 19) AS lon_lo, CASE WHEN i = 18 THEN ob ELSE oa + (i + 1) * ((ob - oa) / 19) END AS lon_hi,
   lb > la AS lat_ok, ob > oa AS lon_ok
 FROM ext, range(0, 19) t(i)),
cells AS (
 SELECT c.id, c.mag, c.depth,
   (SELECT CAST(i AS INT) FROM edges WHERE lat_ok AND c.latitude > lat_lo AND c.latitude <= lat_hi) AS lat_idx,
   (SELECT CAST(i AS INT) FROM edges WHERE lon_ok AND c.longitude > lon_lo AND c.longitude <= lon_hi) AS lon_idx,
   (SELECT lat_lo FROM edges WHERE lat_ok AND c.latitude > lat_lo AND c.latitude <= lat_hi) AS lat_bin,
   (SELECT lon_lo FROM edges WHERE lon_ok AND c.longitude > lon_lo AND c.longitude <= lon_hi) AS lon_bin
 FROM cur c)"""

GRID_CELL_ASSIGNMENT_SQL = f"""WITH {CURRENT_CATALOG_CTE},
{_GRID_CTE}
SELECT id, lat_idx, lon_idx, lat_bin, lon_bin FROM cells"""


def hazard_grid_scores(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Occupied grid cells scored by count and mean magnitude against the busiest cell."""
    cur = current(spark, base_dir, ["latitude", "longitude", "mag", "depth"], selection)
    return SP.hazard_score(SP.grid_stats(cur)).select(
        "lat_idx", "lon_idx", "lat_bin", "lon_bin", "count", "avg_mag", "max_mag", "avg_depth", "hazard_score"
    )


HAZARD_GRID_SCORES_SQL = f"""WITH {CURRENT_CATALOG_CTE},
{_GRID_CTE},
g AS (SELECT lat_idx, lon_idx, lat_bin, lon_bin, count(mag) AS count, avg(mag) AS avg_mag,
             max(mag) AS max_mag, avg(depth) AS avg_depth
      FROM cells WHERE lat_idx IS NOT NULL AND lon_idx IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT *, CASE WHEN max(count) OVER () > 0 THEN count * avg_mag / max(count) OVER () END AS hazard_score FROM g"""


def nearby_event_pairs(spark: SparkSession, base_dir: str, radius: float = 5.0, selection: Selection = EVERYTHING) -> DataFrame:
    """Every monitored site paired with every event within ``radius`` flat degrees."""
    cur = current(spark, base_dir, ["latitude", "longitude", "mag"], selection)
    sites = table(spark, base_dir, "watch_sites", ["site_id", "lat", "lon"])
    return SP.nearby_pairs(cur, sites, radius).select("site_id", "id", "dist_to_point")


NEARBY_EVENT_PAIRS_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT s.site_id, c.id, sqrt((c.latitude - s.lat) ** 2 + (c.longitude - s.lon) ** 2) AS dist_to_point
FROM watch_sites s, cur c
WHERE sqrt((c.latitude - s.lat) ** 2 + (c.longitude - s.lon) ** 2) < 5"""


def site_activity_report(spark: SparkSession, base_dir: str, radius: float = 5.0, selection: Selection = EVERYTHING) -> DataFrame:
    """Per monitored site: events within ``radius`` degrees, magnitudes and an activity label."""
    cur = current(spark, base_dir, ["latitude", "longitude", "mag"], selection)
    sites = table(spark, base_dir, "watch_sites", ["site_id", "lat", "lon"])
    return SP.with_activity(SP.nearby_summary(cur, sites, radius)).select(
        "site_id", "count", "avg_mag", "max_mag", "activity"
    )


_ACTIVITY_SQL = """CASE WHEN count > 10 THEN 'highly active' WHEN count > 3 THEN 'moderately active'
     WHEN count >= 1 THEN 'less active' ELSE 'no recorded events' END"""

SITE_ACTIVITY_REPORT_SQL = f"""WITH {CURRENT_CATALOG_CTE},
a AS (SELECT s.site_id, count(c.id) AS count, avg(c.mag) AS avg_mag, max(c.mag) AS max_mag
      FROM watch_sites s LEFT JOIN cur c
        ON sqrt((c.latitude - s.lat) ** 2 + (c.longitude - s.lon) ** 2) < 5
      GROUP BY s.site_id)
SELECT site_id, count, avg_mag, max_mag, {_ACTIVITY_SQL} AS activity FROM a"""


def scenario_nearby_history(spark: SparkSession, base_dir: str, radius: float = 5.0, selection: Selection = EVERYTHING) -> DataFrame:
    """Per hypothetical scenario: recorded events within ``radius`` degrees and an activity label."""
    cur = current(spark, base_dir, ["latitude", "longitude", "mag"], selection)
    scen = table(spark, base_dir, "scenarios", ["scenario_id", "latitude", "longitude"]).dropDuplicates(
        ["scenario_id"]
    )
    points = scen.select("scenario_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    summary = SP.nearby_summary(cur, points, radius, point_key="scenario_id")
    return SP.with_activity(summary).select("scenario_id", "count", "avg_mag", "max_mag", "activity")


SCENARIO_NEARBY_HISTORY_SQL = f"""WITH {CURRENT_CATALOG_CTE},
sc AS (SELECT DISTINCT scenario_id, latitude AS lat, longitude AS lon FROM scenarios),
a AS (SELECT s.scenario_id, count(c.id) AS count, avg(c.mag) AS avg_mag, max(c.mag) AS max_mag
      FROM sc s LEFT JOIN cur c
        ON sqrt((c.latitude - s.lat) ** 2 + (c.longitude - s.lon) ** 2) < 5
      GROUP BY s.scenario_id)
SELECT scenario_id, count, avg_mag, max_mag, {_ACTIVITY_SQL} AS activity FROM a"""


def _significant_with_coords(spark: SparkSession, base_dir: str, selection: Selection, threshold: float = 5.0) -> DataFrame:
    cur = current(spark, base_dir, ["latitude", "longitude", "mag"], selection)
    return cur.filter(F.col("mag") >= threshold)


def site_alert_table(spark: SparkSession, base_dir: str, max_km: float = 500.0, selection: Selection = EVERYTHING) -> DataFrame:
    """For each significant event and site within ``max_km``: distance, warning time, status."""
    events = _significant_with_coords(spark, base_dir, selection)
    sites = table(spark, base_dir, "watch_sites", ["site_id", "lat", "lon"])
    return AL.site_alert_pairs(events, sites, max_km).select(
        "id", "site_id", "distance_km", "warning_s", "status"
    )


_PAIR_KM_SQL = """sqrt(((CASE WHEN s.lon - c.longitude > 180 THEN s.lon - c.longitude - 360
                WHEN s.lon - c.longitude < -180 THEN s.lon - c.longitude + 360
                ELSE s.lon - c.longitude END) * 111 * cos(radians(s.lat))) ** 2
     + ((s.lat - c.latitude) * 111) ** 2)"""

_STATUS_SQL = """CASE WHEN warning_s > 3 THEN 'Alert Delivered' WHEN warning_s > 0 THEN 'Minimal Warning'
     ELSE 'No Warning Possible' END"""

SITE_ALERT_TABLE_SQL = f"""WITH {CURRENT_CATALOG_CTE},
p AS (SELECT c.id, s.site_id, {_PAIR_KM_SQL} AS km
      FROM cur c, watch_sites s
      WHERE c.mag >= 5.0 AND c.latitude IS NOT NULL AND c.longitude IS NOT NULL
        AND s.lat IS NOT NULL AND s.lon IS NOT NULL),
k AS (SELECT id, site_id, round_even(km * 10, 0) / 10 + 0.0 AS distance_km,
             round_even((km / 3.5 - km / 6.0) * 10, 0) / 10 + 0.0 AS warning_s
      FROM p WHERE km <= 500)
SELECT id, site_id, distance_km, warning_s, {_STATUS_SQL} AS status FROM k"""


def site_significant_exposure(spark: SparkSession, base_dir: str, max_km: float = 500.0, selection: Selection = EVERYTHING) -> DataFrame:
    """Per monitored site: significant events in range, delivered alerts, largest magnitude, nearest km."""
    events = _significant_with_coords(spark, base_dir, selection)
    sites = table(spark, base_dir, "watch_sites", ["site_id", "lat", "lon"])
    return AL.site_exposure(AL.site_alert_pairs(events, sites, max_km), sites)


SITE_SIGNIFICANT_EXPOSURE_SQL = f"""WITH {CURRENT_CATALOG_CTE},
p AS (SELECT c.id, c.mag, s.site_id, {_PAIR_KM_SQL} AS km
      FROM cur c, watch_sites s
      WHERE c.mag >= 5.0 AND c.latitude IS NOT NULL AND c.longitude IS NOT NULL
        AND s.lat IS NOT NULL AND s.lon IS NOT NULL),
k AS (SELECT *, round_even((km / 3.5 - km / 6.0) * 10, 0) / 10 AS warning_s FROM p WHERE km <= 500)
SELECT s.site_id, count(k.id) AS events, count(k.id) FILTER (WHERE k.warning_s > 3) AS delivered,
       max(k.mag) AS max_mag, round_even(min(k.km) * 10, 0) / 10 + 0.0 AS nearest_km
FROM watch_sites s LEFT JOIN k ON k.site_id = s.site_id GROUP BY s.site_id"""


def offset_warning_times(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """For every event: distance and warning time at each virtual offset site."""
    cur = current(spark, base_dir, ["latitude", "longitude"], selection)
    offsets = table(spark, base_dir, "site_offsets", ["name", "dlat", "dlon"])
    return AL.offset_warning_times(cur, offsets)


OFFSET_WARNING_TIMES_SQL = f"""WITH {CURRENT_CATALOG_CTE},
p AS (SELECT c.id, o.name,
             sqrt((o.dlon * 111 * cos(radians(c.latitude + o.dlat))) ** 2 + (o.dlat * 111) ** 2) AS km
      FROM cur c, site_offsets o WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL),
k AS (SELECT id, name, round_even(km * 10, 0) / 10 + 0.0 AS distance_km,
             round_even((km / 3.5 - km / 6.0) * 10, 0) / 10 + 0.0 AS warning_s FROM p)
SELECT id, name, distance_km, warning_s, {_STATUS_SQL} AS status FROM k"""


def cluster_profile_fixed_centres(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Events assigned to the nearest given centre, profiled per centre."""
    cur = current(spark, base_dir, ["latitude", "longitude", "mag"], selection)
    centres = table(spark, base_dir, "cluster_centres", ["cluster", "latitude", "longitude"])
    return SP.cluster_profile(SP.nearest_centre(cur, centres), centres)


CLUSTER_PROFILE_FIXED_CENTRES_SQL = f"""WITH {CURRENT_CATALOG_CTE},
a AS (SELECT c.id, c.mag, arg_min(k.cluster, ((c.latitude - k.latitude) ** 2 + (c.longitude - k.longitude) ** 2, k.cluster)) AS cluster
      FROM cur c, cluster_centres k WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL
      GROUP BY c.id, c.mag)
SELECT k.cluster, k.latitude, k.longitude, count(*) AS count, avg(a.mag) AS avg_magnitude
FROM a JOIN cluster_centres k USING (cluster) GROUP BY k.cluster, k.latitude, k.longitude"""


def map_tiles(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Events per map tile and zoom with the strongest one to draw; written with a folder per zoom."""
    events = current(spark, base_dir, ["time", "mag", "latitude", "longitude"], selection)
    return T.write_tiles(T.map_tiles(events), fresh_dir(spark, "map_tiles"))


MAP_TILES_SQL = f"""WITH {CURRENT_CATALOG_CTE},
t AS (SELECT CAST(zoom AS INT) AS zoom, id, time, mag,
             floor(pow(2, zoom) * (longitude + 180) / 360) AS x,
             floor(pow(2, zoom) * (1 - CASE WHEN abs(latitude) = 90 THEN sign(latitude) * 9 ELSE asinh(tan(radians(latitude))) END / pi()) / 2) AS y
      FROM cur, range(0, 13) z(zoom) WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
i AS (SELECT * REPLACE (CAST(greatest(0, least(pow(2, zoom) - 1, x)) AS INT) AS x, CAST(greatest(0, least(pow(2, zoom) - 1, y)) AS INT) AS y) FROM t)
SELECT zoom, x, y, count(*) OVER tile AS count, id AS top_id, mag AS max_mag FROM i WINDOW tile AS (PARTITION BY zoom, x, y)
QUALIFY row_number() OVER (PARTITION BY zoom, x, y ORDER BY mag DESC NULLS LAST, time DESC, id) = 1"""
