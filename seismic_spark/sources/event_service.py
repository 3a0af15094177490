"""Reading an FDSN-style event service in time slices, on executors.

``spark.read.format("event_service")`` splits the requested period into
half-open time slices, one input partition each, so the requests run in
parallel on executors. Every request carries all bounds (time, magnitude,
box) as query parameters and asks for CSV, newest events first. When an answer
reaches the row cap, the next request goes on from its oldest event, so no slice
is silently truncated and each event is asked for about once. Rows are
kept only inside their own slice and box, so adjacent slices never share an
event even though services treat the end time as inclusive.

The transport is pluggable because data source options are strings: by
default an HTTP GET with a timeout; ``transport="package.module:function"``
names any importable callable taking the query parameters (a dict) and
returning the CSV text; it is called as ``function(url, params)`` and is
travels with the reader to the executors. A callable can also be bound to
the source with ``register(spark, transport=...)``. Any transport error fails
the task, and Spark retries it.

Options: ``url``, ``start``, ``end`` (ISO dates or instants; end exclusive),
``slice_hours`` (24), ``min_magnitude``, ``max_magnitude``,
``min_latitude``, ``max_latitude``, ``min_longitude``, ``max_longitude``
(west greater than east wraps across 180 degrees), ``row_cap`` (20000),
``timeout_s`` (60), ``transport``.
"""

from __future__ import annotations

import datetime as dt
import functools
import importlib
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Column order and types of the service's CSV catalog format.
SERVICE_COLUMNS = [
    ("time", "ts"), ("latitude", "f"), ("longitude", "f"), ("depth", "f"), ("mag", "f"),
    ("magType", "s"), ("nst", "i"), ("gap", "f"), ("dmin", "f"), ("rms", "f"), ("net", "s"),
    ("id", "s"), ("updated", "ts"), ("place", "s"), ("type", "s"), ("horizontalError", "f"),
    ("depthError", "f"), ("magError", "f"), ("magNst", "i"), ("status", "s"),
    ("locationSource", "s"), ("magSource", "s"),
]
_SQL_TYPES = {"ts": "TIMESTAMP", "f": "DOUBLE", "i": "INT", "s": "STRING"}
SERVICE_SCHEMA = ", ".join(f"`{name}` {_SQL_TYPES[kind]}" for name, kind in SERVICE_COLUMNS)
_ARROW_TYPES = {"ts": pa.timestamp("us", "UTC"), "f": pa.float64(), "i": pa.int32(), "s": pa.string()}
_ARROW_SCHEMA = pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in SERVICE_COLUMNS])
_MILLISECOND = dt.timedelta(milliseconds=1)


def _instant(text: str) -> dt.datetime:
    value = dt.datetime.fromisoformat(text.strip().replace("Z", "+00:00"))
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def _iso(t: dt.datetime) -> str:
    return t.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3]


Transport = Callable[[str, dict], str]


def http_transport(url: str, params: dict, timeout_s: float = 60.0) -> str:
    """GET ``url`` with the query parameters; an empty answer (HTTP 204) is no rows."""
    query = urllib.parse.urlencode({k: v for k, v in params.items() if v is not None})
    with urllib.request.urlopen(f"{url}?{query}", timeout=timeout_s) as response:
        if response.status == 204:
            return ""
        return response.read().decode("utf-8")


def _named_transport(spec: str) -> Transport:
    module, _, attr = spec.partition(":")
    return getattr(importlib.import_module(module), attr)


def parse_service_csv(text: str) -> pa.Table:
    """Typed rows of a CSV answer, matched to columns by its header; empty fields are null."""
    body = text.lstrip("\ufeff")
    if not body.strip():
        return _ARROW_SCHEMA.empty_table()
    data = body.encode("utf-8")
    times = [name for name, kind in SERVICE_COLUMNS if kind == "ts"]
    rows = pa.csv.read_csv(
        pa.BufferReader(data),
        read_options=pa.csv.ReadOptions(use_threads=False, block_size=len(data) + 1),
        parse_options=pa.csv.ParseOptions(newlines_in_values=True),
        convert_options=pa.csv.ConvertOptions(
            column_types={**dict(zip(_ARROW_SCHEMA.names, _ARROW_SCHEMA.types)), **dict.fromkeys(times, pa.string())},
            include_columns=_ARROW_SCHEMA.names,
            include_missing_columns=True,
            null_values=[""],
            strings_can_be_null=True,
        ),
    )
    for name in times:  # those without an offset are in UTC
        zoned = pc.match_substring_regex(rows[name], r":.*(Z|[+-][0-9:]+)$")
        text = pc.if_else(zoned, rows[name], pc.binary_join_element_wise(rows[name], "Z", ""))
        rows = rows.set_column(rows.column_names.index(name), name, text.cast(_ARROW_TYPES["ts"]))
    return rows


class TimeSlice(InputPartition):
    """One half-open time slice; one input partition of the read."""
    def __init__(self, start: str, end: str):
        super().__init__((start, end))
        self.start = start
        self.end = end


class EventServiceReader(DataSourceReader):
    """Plans time slices on the driver and fetches them on executors."""
    def __init__(self, options: dict, transport: Transport | None = None):
        self.options = options
        self.transport = transport

    def partitions(self) -> list[TimeSlice]:
        start = _instant(self.options["start"])
        end = _instant(self.options["end"])
        step = dt.timedelta(hours=float(self.options.get("slice_hours", "24")))
        slices = []
        t = start
        while t < end:
            nxt = min(t + step, end)
            slices.append(TimeSlice(t.isoformat(), nxt.isoformat()))
            t = nxt
        return slices

    def _boxes(self) -> list[tuple[str | None, str | None]]:
        """Longitude bounds to ask for; a box across the antimeridian takes two requests."""
        west, east = self.options.get("min_longitude"), self.options.get("max_longitude")
        if west is not None and east is not None and float(west) > float(east):
            return [(west, "180"), ("-180", east)]
        return [(west, east)]

    def _params(
        self, t0: dt.datetime, t1: dt.datetime, box: tuple[str | None, str | None], cap: int, offset: int
    ) -> dict:
        o = self.options
        return {
            "format": "csv",
            "starttime": _iso(t0),
            "endtime": _iso(t1),
            "minmagnitude": o.get("min_magnitude"),
            "maxmagnitude": o.get("max_magnitude"),
            "minlatitude": o.get("min_latitude"),
            "maxlatitude": o.get("max_latitude"),
            "minlongitude": box[0],
            "maxlongitude": box[1],
            "orderby": "time",
            "limit": cap,
            "offset": offset,
        }

    def _keep(self, rows: pa.Table, t0: dt.datetime, t1: dt.datetime) -> pa.Table:
        """The rows of a period inside all bounds; a row without a bounded value is left out."""
        bound = {name: float(value) for name, value in self.options.items() if name.startswith(("min_", "max_"))}
        first, end = (pa.scalar(t, _ARROW_TYPES["ts"]) for t in (t0, t1))
        inside = [pc.greater_equal(rows["time"], first), pc.less(rows["time"], end)]
        for column, least, most in (("mag", "min_magnitude", "max_magnitude"), ("latitude", "min_latitude", "max_latitude")):
            if least in bound:
                inside.append(pc.greater_equal(rows[column], bound[least]))
            if most in bound:
                inside.append(pc.less_equal(rows[column], bound[most]))
        if "min_longitude" in bound or "max_longitude" in bound:
            west, east = bound.get("min_longitude", -180.0), bound.get("max_longitude", 180.0)
            both = pc.and_ if west <= east else pc.or_
            inside.append(both(pc.greater_equal(rows["longitude"], west), pc.less_equal(rows["longitude"], east)))
        return rows.filter(functools.reduce(pc.and_kleene, inside))

    def read(self, partition: TimeSlice) -> Iterator[pa.RecordBatch]:
        o = self.options
        cap = int(o.get("row_cap", "20000"))
        timeout_s = float(o.get("timeout_s", "60"))

        def fetch(params: dict) -> str:
            if self.transport is not None:
                return self.transport(o.get("url", ""), params)
            return http_transport(o["url"], params, timeout_s)

        start = _instant(partition.start)
        for box in self._boxes():
            end, offset = _instant(partition.end), 1
            while start < end:
                answer = parse_service_csv(fetch(self._params(start, end, box, cap, offset)))
                oldest = pc.min(answer["time"]).as_py()
                if answer.num_rows < cap or oldest is None:
                    yield from self._keep(answer, start, end).to_batches()
                    break
                # The answer may be cut at the cap. Requests carry milliseconds, so the next one
                # takes the whole millisecond of the oldest event.
                rest = max(start, oldest.replace(microsecond=oldest.microsecond // 1000 * 1000) + _MILLISECOND)
                if rest < end:
                    yield from self._keep(answer, rest, end).to_batches()
                    end, offset = rest, 1
                else:  # more events in one millisecond than an answer holds: page through them
                    yield from self._keep(answer, start, end).to_batches()
                    offset += cap


class EventServiceSource(DataSource):
    """``spark.read.format("event_service")``: see the module documentation."""

    bound_transport: Transport | None = None

    @classmethod
    def name(cls) -> str:
        return "event_service"

    def schema(self) -> str:
        return SERVICE_SCHEMA

    def reader(self, schema) -> EventServiceReader:
        options = dict(self.options)
        transport = type(self).bound_transport
        if transport is None and options.get("transport"):
            transport = _named_transport(options["transport"])
        return EventServiceReader(options, transport)


def register(spark, transport: Transport | None = None, name: str = "event_service") -> str:
    """Make ``format(name)`` available in this session; returns the format name.

    ``transport`` binds a callable ``(url, params) -> csv text`` to the source
    itself, for transports that are not importable on the workers by name.
    """
    source = type(
        "BoundEventServiceSource",
        (EventServiceSource,),
        {"bound_transport": staticmethod(transport) if transport else None, "name": classmethod(lambda cls: name)},
    )
    spark.dataSource.register(source)
    return name
