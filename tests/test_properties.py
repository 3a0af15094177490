"""Properties of the column arithmetic against plain Python statements of it."""

from __future__ import annotations

import csv
import datetime as dt
import io

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from seismic_spark.functions.columns import round_half_even
from seismic_spark.schema import CSV_HEADER, CSV_HEADER_COLUMNS
from seismic_spark.sources import feed_csv as FC
from tests.compare import normalised_rows
from tests.plain_feed_parser import plain_ingest

finite = st.floats(min_value=-200, max_value=200, allow_nan=False, allow_infinity=False)


def _cell(v, lo, hi, bins=19):
    """Cell by the definition: e_i < v <= e_(i+1), e_i = lo + i*s, e_bins = hi."""
    if v is None or hi <= lo:
        return None
    step = (hi - lo) / bins
    edges = [lo + i * step for i in range(bins)] + [hi]
    for i in range(bins):
        if edges[i] < v <= edges[i + 1]:
            return i
    return None


@settings(max_examples=25, deadline=None)
@given(st.lists(finite, min_size=1, max_size=40))
def test_rounding_matches_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE")
    got = [r.r for r in df.select(round_half_even("v", 1).alias("r")).collect()]
    want = [float(np.rint(v * 10.0) / 10.0) + 0.0 for v in values]
    assert got == want


def _width(lo, hi, nbins=50):
    if hi <= lo:
        return 0.1
    raw = (hi - lo) / nbins
    candidates = [m * 10.0**e for e in range(-8, 8) for m in (1.0, 2.0, 5.0)]
    return min(c for c in candidates if c >= raw)


# Made-up field values for generated feed lines, including awkward text.
_text = st.text(alphabet=st.sampled_from(list('ab ,"\'ÅØǢ-.1')), max_size=12)
_number = st.one_of(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(repr),
    st.sampled_from(["", "NaN", "abc", "1e3", ".5", "-0", "1.2.3"]),
)
_integer = st.one_of(st.integers(min_value=-1000, max_value=10**6).map(str), st.sampled_from(["", "1.0", "x"]))
_instant = st.one_of(
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 1, 1)).map(
        lambda t: t.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
    ),
    st.sampled_from(["oops", "2025-02-30T00:00:00Z", "2025-01-01 00:00:00"]),
)


def _field(name):
    if name in ("time", "updated"):
        return _instant
    if name in ("nst", "magNst"):
        return _integer
    if name in ("magType", "net", "id", "place", "type", "status", "locationSource", "magSource"):
        return _text
    return _number


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(*[_field(c) for c in CSV_HEADER_COLUMNS]), min_size=1, max_size=12))
def test_feed_typing_matches_the_plain_parser_on_generated_lines(spark, records):
    lines = [(1, 1, CSV_HEADER)]
    for i, rec in enumerate(records):
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(rec)
        lines.append((1, i + 2, buf.getvalue()))
    typed, rejected = plain_ingest(lines)
    parsed = FC.parse_feed_lines(spark.createDataFrame(lines, "file_id BIGINT, line_no INT, line STRING"))
    assert normalised_rows([tuple(r) for r in FC.typed_records(parsed).collect()], 12) == normalised_rows(typed, 12)
    assert normalised_rows([tuple(r) for r in FC.rejected_records(parsed).collect()]) == normalised_rows(rejected)
