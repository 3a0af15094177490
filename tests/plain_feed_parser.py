"""Plain-Python statement of feed typing, used to check the Spark ingest.

It reads the lines character by character and applies the typing
rules one record at a time, so it shares no code with the Spark plan.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

HEADER = (
    "time,latitude,longitude,depth,mag,magType,nst,gap,dmin,rms,net,id,updated,place,type,"
    "horizontalError,depthError,magError,magNst,status,locationSource,magSource"
)
COLUMNS = HEADER.split(",")
TIMES = {"time", "updated"}
INTS = {"nst", "magNst"}
TEXT = {"magType", "net", "id", "place", "type", "status", "locationSource", "magSource"}
INSTANT = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z")
INTEGER = re.compile(r"[+-]?\d+")
DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")


def _split(line: str) -> list[str] | None:
    """Fields of one record, cut at commas outside quotes, or None when a quote is left open."""
    fields, quoted = [""], False
    for character in line:
        if character == "," and not quoted:
            fields.append("")
            continue
        quoted ^= character == '"'
        fields[-1] += character
    return None if quoted else [_unquoted(f) for f in fields]


def _unquoted(field: str) -> str:
    inner = field[1:-1].replace('""', "")
    whole = len(field) >= 2 and field[0] == field[-1] == '"' and '"' not in inner
    return field[1:-1].replace('""', '"') if whole else field


def _instant(s: str):
    if not INSTANT.fullmatch(s):
        return None
    base, _, frac = s[:-1].partition(".")
    try:
        t = dt.datetime.strptime(base, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    micros = int((frac + "000000")[:6]) if frac else 0
    return t.replace(microsecond=micros)


def _typed(name: str, raw: str):
    """(ok, value)."""
    if name in TIMES:
        v = _instant(raw)
        return v is not None, v
    if raw == "":
        return True, None
    if name in INTS:
        if INTEGER.fullmatch(raw) and -(2**31) <= int(raw) < 2**31:
            return True, int(raw)
        return False, None
    if name in TEXT:
        return True, raw
    if raw == "NaN":
        return True, None
    if DECIMAL.fullmatch(raw):
        return True, float(raw)
    return False, None


def plain_ingest(rows):
    """(typed rows, quarantine rows) for ``(file_id, line_no, line)`` input rows."""
    files: dict[int, dict[int, str]] = defaultdict(dict)
    for file_id, line_no, line in rows:
        if line.endswith("\r"):
            line = line[:-1]
        if line_no == 1 and line.startswith("\ufeff"):
            line = line[1:]
        files[file_id][line_no] = line
    typed, rejected = [], []
    for file_id, lines in files.items():
        header = lines.get(1)
        if header == "":
            continue
        for line_no in sorted(k for k in lines if k > 1):
            line = lines[line_no]
            if line == "":
                continue
            if header != HEADER:
                rejected.append((file_id, line_no, "_header", line))
                continue
            fields = _split(line)
            if fields is None or len(fields) != len(COLUMNS):
                rejected.append((file_id, line_no, "_fields", line))
                continue
            values = []
            failed = None
            for name, raw in zip(COLUMNS, fields):
                ok, v = _typed(name, raw)
                if not ok:
                    failed = name
                    break
                values.append(v)
            if failed:
                rejected.append((file_id, line_no, failed, line))
            else:
                typed.append((file_id, line_no, *values))
    return typed, rejected


