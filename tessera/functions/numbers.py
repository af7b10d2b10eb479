"""Numeric expressions: strict parsing, finiteness, safe ratios and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, and
# an optional exponent.  Java's parser would also take "1d", "0x1p3", "NaN"
# and "Infinity", which a price file never means as numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number, optionally written with a zero fraction such as "123456.0".
WHOLE_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
# A whole number written without any fraction.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a non-null value that is neither NaN nor infinite.

    In Spark NaN compares greater than every number, so ``abs(x) < inf`` is
    false for NaN as well as for both infinities.
    """
    c = _col(c)
    return c.isNotNull() & (F.abs(c) < F.lit(_INF))


def finite_or_null(c: Column | str) -> Column:
    """The value when it is finite, null otherwise (NaN and infinities become null)."""
    c = _col(c)
    return F.when(is_finite(c), c)


def parse_decimal(text: Column | str) -> Column:
    """Read trimmed text as a finite double; anything else gives null.

    Blank text, ``null``, ``n/a``, ``NaN``, ``inf`` and values that overflow to
    infinity are missing values, never 0.
    """
    t = _col(text)
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(_INF)), value)


def parse_whole(text: Column | str, allow_zero_fraction: bool = True) -> Column:
    """Read trimmed text as a 64-bit whole number; anything else gives null.

    With ``allow_zero_fraction`` a trailing ``.0`` (as written by tools that
    store volumes as floats) is accepted.
    """
    t = _col(text)
    pattern = WHOLE_PATTERN if allow_zero_fraction else INTEGER_PATTERN
    digits = F.regexp_replace(t, r"\.0*$", "")
    return F.when(t.rlike(pattern), digits.try_cast("bigint"))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den``, null when the divisor is 0 or either side is null."""
    return F.try_divide(_col(num), _col(den))


def plain_mean(c: Column | str) -> Column:
    """The mean as an aggregate; of equal values it is that value, without rounding.

    A price that never moves thus has equal means in months of any length.
    """
    return F.when(F.min(_col(c)) == F.max(_col(c)), F.min(_col(c))).otherwise(F.avg(_col(c)))


def relative_change(cur: Column | str, prev: Column | str) -> Column:
    """Fractional change ``(cur - prev) / prev``; null when ``prev`` is 0 or missing."""
    cur, prev = _col(cur), _col(prev)
    return F.try_divide(cur - prev, prev)


def fixed6(c: Column | str) -> Column:
    """Fixed-point text with exactly six decimals, rounded half away from zero.

    Java's formatter rounds the shortest decimal form of the double half up on
    its magnitude, so ``-0.0000004`` gives ``-0.000000``.  Null stays null.
    """
    return F.when(_col(c).isNotNull(), F.format_string("%.6f", _col(c)))
