"""Declared schemas of the catalog feed and the tables the jobs read."""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of the event service's CSV catalog format; downloaded files
# carry exactly this header line.
CSV_HEADER_COLUMNS = [
    "time", "latitude", "longitude", "depth", "mag", "magType", "nst", "gap",
    "dmin", "rms", "net", "id", "updated", "place", "type", "horizontalError",
    "depthError", "magError", "magNst", "status", "locationSource", "magSource",
]
CSV_HEADER = ",".join(CSV_HEADER_COLUMNS)

_TYPES = {
    "time": T.TimestampType(),
    "updated": T.TimestampType(),
    "nst": T.IntegerType(),
    "magNst": T.IntegerType(),
    "magType": T.StringType(),
    "net": T.StringType(),
    "id": T.StringType(),
    "place": T.StringType(),
    "type": T.StringType(),
    "status": T.StringType(),
    "locationSource": T.StringType(),
    "magSource": T.StringType(),
}

CATALOG_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.DoubleType()), True) for c in CSV_HEADER_COLUMNS]
)

TIMESTAMP_COLUMNS = [c for c in CSV_HEADER_COLUMNS if isinstance(CATALOG_SCHEMA[c].dataType, T.TimestampType)]
INTEGER_COLUMNS = [c for c in CSV_HEADER_COLUMNS if isinstance(CATALOG_SCHEMA[c].dataType, T.IntegerType)]
DOUBLE_COLUMNS = [c for c in CSV_HEADER_COLUMNS if isinstance(CATALOG_SCHEMA[c].dataType, T.DoubleType)]

FEED_SCHEMA = T.StructType(
    CATALOG_SCHEMA.fields + [T.StructField("fetched_at", T.TimestampType(), True)]
)

SITES_SCHEMA = "site_id BIGINT, name STRING, lat DOUBLE, lon DOUBLE"
OFFSETS_SCHEMA = "name STRING, dlat DOUBLE, dlon DOUBLE"
CENTRES_SCHEMA = "cluster INT, latitude DOUBLE, longitude DOUBLE"
SCENARIOS_SCHEMA = (
    "scenario_id BIGINT, latitude DOUBLE, longitude DOUBLE, depth DOUBLE, date DATE, hour INT"
)
