"""Helpers for comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame


def duckdb_views(con, base_dir: str, names: Iterable[str]) -> None:
    """Register ``<base_dir>/<name>.parquet`` as DuckDB views named after the tables."""
    for name in names:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        # Compare by significant digits: energies reach 1e13 and pow() may
        # differ in the last bit between engines.
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag) if abs(v) >= 1e-300 else 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return _norm(float(v), digits)
    return v


def normalised_rows(rows: Iterable[tuple], digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duckdb_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if isinstance(x, float) or isinstance(y, float):
        try:
            return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return x == y


def diff(spark_df: DataFrame, con, sql: str, digits: int = 6, rel: float = 1e-9) -> str | None:
    """None when the rows agree; order is ignored and floats compare within ``rel``.

    Rows are paired after sorting on values rounded to ``digits`` significant
    digits, then compared exactly (floats relatively).
    """
    names, drows = duckdb_rows(con, sql)
    if names != spark_df.columns:
        return f"columns differ: spark {spark_df.columns} duckdb {names}"
    raw_a = [tuple(_norm(v, 17) for v in r) for r in spark_rows(spark_df)]
    raw_b = [tuple(_norm(v, 17) for v in r) for r in drows]
    if len(raw_a) != len(raw_b):
        return f"row counts differ: spark {len(raw_a)} duckdb {len(raw_b)}"

    def key(r):
        rounded = tuple(_norm(v, digits) if isinstance(v, float) else v for v in r)
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in rounded)

    for x, y in zip(sorted(raw_a, key=key), sorted(raw_b, key=key)):
        if len(x) != len(y) or not all(_close(a, b, rel) for a, b in zip(x, y)):
            return f"first difference: spark {x} duckdb {y}"
    return None
