"""Column expressions shared by the operators.

Everything here returns a pyspark ``Column`` built from Spark built-ins, so
it stays inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Severity weight of a normalised violation label; every other label weighs 1.0.
SEVERITY_WEIGHTS = {
    "PARKING NEAR ROAD CROSSING": 2.0,
    "PARKING AT CORNER": 1.8,
    "FOOTPATH PARKING": 1.5,
    "DOUBLE PARKING": 1.5,
    "WRONG PARKING": 1.2,
    "NO PARKING": 1.0,
}
DEFAULT_SEVERITY = 1.0

# Road capacity lost to an illegally parked vehicle, by road class; other classes 0.5.
CAPACITY_LOSS = {
    "local": 0.9,
    "collector": 0.6,
    "sub_arterial": 0.45,
    "arterial": 0.3,
}
DEFAULT_CAPACITY_LOSS = 0.5

# Hours of day counted as traffic peaks.
PEAK_HOURS = (8, 9, 10, 17, 18, 19, 20)

# The characters Python's str.strip() removes: ASCII white space, the separators
# 0x1c-0x1f, and the Unicode space characters.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_WS = r"[\s\x1c-\x1f]"

# A Python string literal in either quote style, with backslash escapes.
_STR_LIT = r"""(?:"(?:[^"\\\r\n]|\\.)*"|'(?:[^'\\\r\n]|\\.)*')"""
_LIST_RE = rf"^{_WS}*\[{_WS}*(?:{_STR_LIT}{_WS}*(?:,{_WS}*{_STR_LIT}{_WS}*)*,?{_WS}*)?\]{_WS}*$"
_SCALAR_RE = rf"^{_WS}*{_STR_LIT}{_WS}*$"

# Parts of a literal's text: an escape, or text without any.
_PART_RE = r"\\x[0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|\\[0-7]{1,3}|\\.|[^\\]+"
# What a backslash and one character stand for; other characters keep their backslash.
ESCAPES = {"n": "\n", "t": "\t", "r": "\r", "a": "\a", "b": "\b", "f": "\f", "v": "\v", "\\": "\\", "'": "'", '"': '"'}

# Creation and action times: 'YYYY-MM-DD HH:MM:SS', optional fraction, zone +HH or +HH:MM.
_TS_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?[+-]\d{2}(:\d{2})?$"


def col_or_null(df_columns: list[str], name: str, dtype: str) -> Column:
    """The named column when present, else a typed null (optional inputs)."""
    if name in df_columns:
        return F.col(name).cast(dtype)
    return F.lit(None).cast(dtype)


def round_half_even(c: Column | str, decimals: int) -> Column:
    """NumPy-style rounding: scale, round half to even, unscale."""
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10**decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_ratio(num: Column, den: Column, decimals: int) -> Column:
    """num / den rounded half-even to ``decimals``, exactly, for integer num >= 0 and den > 0.

    Integer quotient and remainder decide the rounding, so a result that is
    exactly half-way (12.25 -> 12.2) is never misjudged by binary floating
    point.  Null when den is not positive.
    """
    scaled = num.cast("long") * F.lit(10**decimals)
    d = den.cast("long")
    r = F.pmod(scaled, d)
    q = ((scaled - r) / d).cast("long")
    up = (F.lit(2) * r > d) | ((F.lit(2) * r == d) & (F.pmod(q, F.lit(2)) == 1))
    value = (q + F.when(up, 1).otherwise(0)).cast("double") / F.lit(float(10**decimals))
    return F.when(d > 0, value)


def exact(c: Column, decimals: int) -> Column:
    """A value known to carry at most ``decimals`` decimals, as an exact DECIMAL."""
    return c.cast(f"decimal(24,{decimals})")


def decimal_round(c: Column, decimals: int) -> Column:
    """Half-even rounding of a DECIMAL expression, exact, returned as double."""
    return F.bround(c, decimals).cast("double")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space the way Python's strip() does."""
    return F.trim(c, F.lit(PY_WHITESPACE))


def parse_utc_timestamp(c: Column | str) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS[.f]±HH[:MM]' to a UTC instant; anything else is null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_TS_RE), c.try_cast("timestamp"))


def wall_clock(instant: Column, tz: str = "UTC") -> Column:
    """Date and time that clocks of the zone ``tz`` show, whatever the session's own zone."""
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return utc if tz == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def _resolve_escape(part: Column) -> Column:
    """One escape of a Python string literal as the text it stands for; other text as it is."""
    after = F.substring(part, 2, 1)
    number = F.when(after.isin("x", "u", "U"), F.substring(part, F.lit(3), F.length(part))).when(after.between("0", "7"), F.conv(F.substring(part, F.lit(2), F.length(part)), 8, 16))
    character = F.decode(F.unhex(F.lpad(number, 8, "0")), "UTF-32")
    plain = F.try_element_at(F.create_map(*(F.lit(x) for pair in ESCAPES.items() for x in pair)), after)
    return F.when(~part.startswith("\\") | (F.length(part) < 2), part).otherwise(F.coalesce(character, plain, part))


def parse_violation_list(c: Column | str) -> Column:
    """Read a Python list of string literals, or one string literal, as array<string>.

    Anything else (bare text, numbers, junk, null) gives an empty array.
    Elements are kept verbatim apart from resolving quote and backslash escapes.
    """
    c = F.col(c) if isinstance(c, str) else c
    tokens = F.regexp_extract_all(c, F.lit(_STR_LIT), 0)
    inner = lambda t: F.substring(t, F.lit(2), F.length(t) - 2)
    resolved = lambda t: F.array_join(F.transform(F.regexp_extract_all(inner(t), F.lit(_PART_RE), 0), _resolve_escape), "")
    elements = F.transform(tokens, lambda t: F.when(t.contains("\\"), resolved(t)).otherwise(inner(t)))
    empty = F.array().cast("array<string>")
    return (
        F.when(c.isNull(), empty)
        .when(c.rlike(_LIST_RE) | c.rlike(_SCALAR_RE), elements)
        .otherwise(empty)
    )


def normalise_label(c: Column) -> Column:
    """Upper-case a violation label and strip outer white space."""
    return F.upper(strip_ws(c))


def severity_weight(label: Column) -> Column:
    """Weight of one raw label (normalised before lookup)."""
    weights = F.create_map(*[x for k, v in SEVERITY_WEIGHTS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(weights, normalise_label(label)), F.lit(DEFAULT_SEVERITY))


def severity_score(labels: Column) -> Column:
    """Sum of label weights in list order; an empty list scores 1.0."""
    total = F.aggregate(labels, F.lit(0.0), lambda acc, x: acc + severity_weight(x))
    return F.when(F.size(labels) == 0, F.lit(DEFAULT_SEVERITY)).otherwise(total)


def capacity_loss(road_class: Column) -> Column:
    """Capacity loss factor of a road class."""
    m = F.create_map(*[x for k, v in CAPACITY_LOSS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, road_class), F.lit(DEFAULT_CAPACITY_LOSS))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def haversine_km_py(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """The same distance in plain Python, for small helpers and tests."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        (math.radians(lon2) - math.radians(lon1)) / 2
    ) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, a)))


def is_peak_hour(hour: Column) -> Column:
    return hour.isin(*PEAK_HOURS)


def time_bin(hour: Column) -> Column:
    """0 for hours 0-6, 1 for 7-12, 2 for 13-18, 3 for 19-23 (right-closed bins)."""
    return (
        F.when(hour <= 6, 0).when(hour <= 12, 1).when(hour <= 18, 2).when(hour <= 23, 3)
    ).cast("int")


def weekday_monday0(d: Column) -> Column:
    """Weekday number with Monday = 0."""
    return F.weekday(d).cast("int")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is not positive or either side is null (a vanished term)."""
    return F.when((den > 0) & num.isNotNull(), num / den).otherwise(F.lit(0.0))


def officers_for(count: Column, per: int, lo: int | None, hi: int) -> Column:
    """ceil(count / per) clamped to [lo, hi]; lo None means no lower clamp."""
    n = F.ceil(count / F.lit(float(per)))
    n = F.least(n, F.lit(hi))
    if lo is not None:
        n = F.greatest(n, F.lit(lo))
    return n.cast("int")
