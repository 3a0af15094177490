"""Row-level expressions: rounding, bands, energy, labels and warning times.

Each function takes and returns ``Column`` objects made of built-in functions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Seismic energy: E = 10^(1.5 M + 4.8) joules; one ton of TNT is 4.184e9 J.
ENERGY_SLOPE = 1.5
ENERGY_OFFSET = 4.8
JOULES_PER_TON_TNT = 4.184e9

# Magnitude bands of the catalog summary (left-closed).
MAGNITUDE_BANDS = [
    (2.0, "Minor (< 2.0)"),
    (4.0, "Light (2.0-4.0)"),
    (5.0, "Moderate (4.0-5.0)"),
    (6.0, "Strong (5.0-6.0)"),
    (7.0, "Major (6.0-7.0)"),
]
MAGNITUDE_TOP_BAND = "Great (7.0+)"
MAGNITUDE_CATEGORY_ORDER = [label for _, label in MAGNITUDE_BANDS] + [MAGNITUDE_TOP_BAND]

# Potential-impact bands of a predicted magnitude (left-closed).
DAMAGE_BANDS = [
    (3.0, "Minimal to none"),
    (4.0, "Minor"),
    (5.0, "Light"),
    (6.0, "Moderate"),
    (7.0, "Strong"),
]
DAMAGE_TOP_BAND = "Major to Severe"

# Depth bands in kilometres (right-closed); outside (0, 700] is unlabelled.
DEPTH_BANDS = [
    (0.0, 70.0, "Shallow (<70km)"),
    (70.0, 300.0, "Intermediate (70-300km)"),
    (300.0, 700.0, "Deep (>300km)"),
]

# Tsunami heuristic: strong and shallow.
TSUNAMI_MIN_MAG = 6.5
TSUNAMI_MAX_DEPTH_KM = 100.0

# Warning time: S-minus-P travel time difference at these wave speeds (km/s),
# on a flat approximation with 111 km per degree.
KM_PER_DEGREE = 111.0
P_WAVE_KM_S = 6.0
S_WAVE_KM_S = 3.5
ALERT_DELIVERED_S = 3.0

# Activity labels of nearby history by number of nearby events.
ACTIVITY_HIGH_ABOVE = 10
ACTIVITY_MODERATE_ABOVE = 3


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes null; Spark orders NaN above every number, so it must go."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"
_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]X"


def instant(text: ColumnOrName) -> Column:
    """The time of a text such as ``2025-01-02T03:04:05.678Z``; null for any other text or a day that doesn't exist."""
    text = _col(text)
    return F.when(text.rlike(_INSTANT), F.try_to_timestamp(text, F.lit(_INSTANT_FORMAT)))


def round_half_even(c: ColumnOrName, digits: int = 1) -> Column:
    """Scale, round half to even, unscale; ``-0.0`` becomes ``0.0``.

    This is the array-library rounding the catalog conventions use; Spark's
    ``round`` rounds half up and ``bround`` rounds the decimal value, which
    both differ from scaling in double precision.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def magnitude_category(mag: ColumnOrName = "mag") -> Column:
    """Six left-closed magnitude bands cut at 2, 4, 5, 6 and 7; null for a null magnitude."""
    mag = _col(mag)
    expr = None
    for upper, label in MAGNITUDE_BANDS:
        expr = F.when(mag < upper, label) if expr is None else expr.when(mag < upper, label)
    return expr.when(mag.isNotNull(), MAGNITUDE_TOP_BAND)


def damage_level(mag: ColumnOrName = "mag") -> Column:
    """Six left-closed potential-impact bands cut at 3, 4, 5, 6 and 7; null for a null magnitude."""
    mag = _col(mag)
    expr = None
    for upper, label in DAMAGE_BANDS:
        expr = F.when(mag < upper, label) if expr is None else expr.when(mag < upper, label)
    return expr.when(mag.isNotNull(), DAMAGE_TOP_BAND)


def depth_category(depth: ColumnOrName = "depth") -> Column:
    """Right-closed depth bands (0, 70], (70, 300], (300, 700] km; null outside them."""
    depth = _col(depth)
    expr = None
    for lower, upper, label in DEPTH_BANDS:
        cond = (depth > lower) & (depth <= upper)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def energy_joules(mag: ColumnOrName = "mag") -> Column:
    """Seismic energy in joules, 10^(1.5 M + 4.8)."""
    return F.pow(F.lit(10.0), F.lit(ENERGY_SLOPE) * _col(mag) + F.lit(ENERGY_OFFSET))


def energy_tnt(mag: ColumnOrName = "mag") -> Column:
    """Energy in tons of TNT."""
    return energy_joules(mag) / F.lit(JOULES_PER_TON_TNT)


def tsunami_flag(mag: ColumnOrName = "mag", depth: ColumnOrName = "depth") -> Column:
    """1 when magnitude is at least 6.5 and depth at most 100 km, else 0 (also on nulls)."""
    cond = (_col(mag) >= TSUNAMI_MIN_MAG) & (_col(depth) <= TSUNAMI_MAX_DEPTH_KM)
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def description(
    place: ColumnOrName = "place", mag: ColumnOrName = "mag", time: ColumnOrName = "time"
) -> Column:
    """``<place> - M<mag> (<yyyy-MM-dd>)``; a null place reads ``unknown``.

    ``CAST(double AS STRING)`` prints the shortest text that reads back as the
    same double, with at least one fractional digit (``5.0``).
    """
    return F.concat(
        F.coalesce(_col(place), F.lit("unknown")),
        F.lit(" - M"),
        _col(mag).cast("string"),
        F.lit(" ("),
        F.date_format(_col(time), "yyyy-MM-dd"),
        F.lit(")"),
    )


def activity_label(count: ColumnOrName = "count") -> Column:
    """Activity of a place from the number of nearby recorded events."""
    n = _col(count)
    return (
        F.when(n > ACTIVITY_HIGH_ABOVE, "highly active")
        .when(n > ACTIVITY_MODERATE_ABOVE, "moderately active")
        .when(n >= 1, "less active")
        .otherwise("no recorded events")
    )


def flat_km(dlat: ColumnOrName, dlon: ColumnOrName, site_lat: ColumnOrName) -> Column:
    """Distance in km from degree offsets, scaling longitude by the site's latitude."""
    dx = _col(dlon) * F.lit(KM_PER_DEGREE) * F.cos(F.radians(_col(site_lat)))
    dy = _col(dlat) * F.lit(KM_PER_DEGREE)
    return F.sqrt(dx * dx + dy * dy)


def warning_seconds(km: ColumnOrName) -> Column:
    """S-minus-P warning time in seconds for a distance in km."""
    km = _col(km)
    return km / F.lit(S_WAVE_KM_S) - km / F.lit(P_WAVE_KM_S)


def alert_status(warning_s: ColumnOrName) -> Column:
    """Status from the warning time after rounding to 0.1 s."""
    w = _col(warning_s)
    return (
        F.when(w > ALERT_DELIVERED_S, "Alert Delivered")
        .when(w > 0, "Minimal Warning")
        .otherwise("No Warning Possible")
    )


def warning_columns(km: ColumnOrName) -> dict[str, Column]:
    """``distance_km``, ``warning_s`` (both rounded to 0.1) and ``status``."""
    warning_s = round_half_even(warning_seconds(km), 1)
    return {
        "distance_km": round_half_even(km, 1),
        "warning_s": warning_s,
        "status": alert_status(warning_s),
    }


def wrap_longitude_delta(delta: ColumnOrName) -> Column:
    """Wrap a longitude difference into [-180, 180]."""
    d = _col(delta)
    # Inputs are differences of two longitudes in [-180, 180], so one shift
    # suffices; values already in range pass through without rounding noise.
    return F.when(d > 180.0, d - F.lit(360.0)).when(d < -180.0, d + F.lit(360.0)).otherwise(d)
