"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation; nothing is evaluated in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp_unit(x: Column) -> Column:
    """Clamp to [-1, 1]; NULL stays NULL (``least``/``greatest`` would not keep it)."""
    return F.when(x > 1.0, F.lit(1.0)).when(x < -1.0, F.lit(-1.0)).otherwise(x)


def great_circle_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Spherical law of cosines. The cosine argument is clamped, so identical
    points give 0 rather than NaN; any NULL coordinate gives NULL."""
    la1, lo1, la2, lo2 = (F.radians(col_(c)) for c in (lat1, lon1, lat2, lon2))
    cosine = F.sin(la1) * F.sin(la2) + F.cos(la1) * F.cos(la2) * F.cos(lo2 - lo1)
    return F.acos(clamp_unit(cosine)) * F.lit(radius_km)


def squared_degrees(lat1, lon1, lat2, lon2) -> Column:
    """Squared difference in degrees, the ranking measure for nearest matches."""
    return F.pow(col_(lat1) - col_(lat2), 2) + F.pow(col_(lon1) - col_(lon2), 2)


def band_overlap(start, end, lo: int, hi: int) -> Column:
    """Length of the overlap of [start, end) with [lo, hi), never negative."""
    return F.greatest(F.lit(0), F.least(col_(end), F.lit(hi)) - F.greatest(col_(start), F.lit(lo)))


def iso_weekday(d) -> Column:
    """ISO day of week, Monday = 1 ... Sunday = 7."""
    return (F.weekday(col_(d)) + 1).cast("int")


def is_weekday(d) -> Column:
    return iso_weekday(d) <= 5


def hour_in(hour, lo: int, hi: int) -> Column:
    """Half-open hour range [lo, hi)."""
    h = col_(hour)
    return (h >= lo) & (h < hi)


def commute_hour(hour) -> Column:
    """Commute hours: [6, 9) and [17, 20)."""
    return hour_in(hour, 6, 9) | hour_in(hour, 17, 20)


def pad_left(c, width: int, fill: str = "0") -> Column:
    """Left-pad to ``width``; longer text is kept whole (``lpad`` alone would cut it)."""
    x = col_(c)
    return F.when(F.length(x) >= width, x).otherwise(F.lpad(x, width, fill))


def fixed_digits(c, width: int) -> Column:
    """Exactly ``width`` digits: zero-padded, or all zeros when the value is
    missing, not a number, or too wide to fit."""
    x = col_(c).cast("string")
    ok = x.rlike("^[0-9]+$") & (F.length(x) <= width)
    return F.when(ok, F.lpad(x, width, "0")).otherwise(F.lit("0" * width))


def parse_amount(c) -> Column:
    """Money as delivered (digits, thousands commas, empty, ``N/A``) to bigint;
    NULL unless only digits remain after removing commas."""
    digits = F.regexp_replace(col_(c), ",", "")
    return F.when(digits.rlike("^[0-9]+$"), digits.try_cast("bigint"))


_DATE_SHAPES = {"yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyyMMdd": r"^[0-9]{8}$",
                "yyyyMM": r"^[0-9]{6}$"}


def parse_day(c, fmt: str) -> Column:
    """Date text in one exact layout to a date; anything else is NULL."""
    x = col_(c)
    return F.when(x.rlike(_DATE_SHAPES[fmt]), F.try_to_date(x, fmt))


def leading_hour(c) -> Column:
    """Hour taken from the first two characters of ``HHmmss`` text."""
    return F.substring(col_(c), 1, 2).try_cast("int")


def word_list(c, sep: str = "|", none_word: str = "NA") -> Column:
    """Split a separated word list, dropping blanks and the 'no word' marker."""
    parts = F.split(col_(c), "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep)
    return F.filter(parts, lambda w: (w != "") & (w != none_word))


def sorted_set(c) -> Column:
    return F.array_sort(F.array_distinct(col_(c)))


def empty_to_null(c) -> Column:
    x = col_(c)
    return F.when(F.size(x) > 0, x)
