"""Text expressions for raw comma-separated lines and file paths.

All helpers return Spark ``Column`` expressions, so they run inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters stripped from both ends of lines and fields: space,
# tab, line feed, carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"
# A byte-order mark at the very start of a header line.
_BOM = "^\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space (tabs and ``\\r`` included) from both ends.

    Spark's one-argument ``trim`` only removes spaces, which leaves the
    ``\\r`` of files written with Windows line ends in the last field; the
    character-set form strips every white-space character without a regex.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def strip_bom(c: Column | str) -> Column:
    """Remove a leading byte-order mark."""
    return F.regexp_replace(_col(c), _BOM, "")


def split_fields(line: Column | str) -> Column:
    """Split a line on commas, keeping empty and trailing empty fields."""
    return F.split(_col(line), ",", -1)


def trimmed_fields(line: Column | str) -> Column:
    """Split a line on commas and strip white space from every field."""
    return F.transform(split_fields(line), lambda f: strip_ws(f))


def quoted_fields(line: Column | str, count: int, quote: str) -> Column:
    """The first ``count`` fields of a line in which ``quote`` may enclose fields that hold commas.

    Inside an enclosed field, two quotes stand for one.
    """
    names = [f"f{pos}" for pos in range(count)]
    row = F.from_csv(_col(line), ", ".join(f"{name} string" for name in names), {"quote": quote, "escape": quote})
    return F.array(*[row[name] for name in names])


def field(fields: Column, pos: int | Column) -> Column:
    """Field ``pos`` (0-based) of a split line, null when the line is shorter."""
    return F.get(fields, pos if isinstance(pos, Column) else F.lit(pos))


def blank_to_null(c: Column | str) -> Column:
    """Null for an empty string, the value otherwise."""
    c = _col(c)
    return F.when(c != "", c)


def file_name(path: Column | str) -> Column:
    """Last ``/``-separated segment of a path or URI, percent-decoded.

    ``+`` is escaped before decoding so that it stays ``+`` instead of turning
    into a space; a malformed escape leaves the name undecoded.  Only names
    holding a ``%`` are decoded, so plain names cost one substring.
    """
    raw = F.substring_index(_col(path), "/", -1)
    decoded = F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))
    return F.when(raw.contains("%"), F.coalesce(decoded, raw)).otherwise(raw)


def series_stem(path: Column | str) -> Column:
    """Series id as the file name without a trailing ``.csv`` (``BRK.B.csv`` -> ``BRK.B``)."""
    return F.regexp_replace(file_name(path), r"\.csv$", "")


def series_first_dot(path: Column | str) -> Column:
    """Series id as the file name up to its first dot (``BRK.B.csv`` -> ``BRK``)."""
    return F.substring_index(file_name(path), ".", 1)


SERIES_RULES = ("stem", "first_dot", "path")


def series_id(path: Column | str, rule: str = "stem") -> Column:
    """Series id derived from a file path under one of :data:`SERIES_RULES`."""
    if rule == "stem":
        return series_stem(path)
    if rule == "first_dot":
        return series_first_dot(path)
    if rule == "path":
        return _col(path)
    raise ValueError(f"unknown series rule {rule!r}; expected one of {SERIES_RULES}")


def has_file_name(path: Column | str, name: str) -> Column:
    """True when the decoded file name of ``path`` equals ``name``."""
    return file_name(path) == F.lit(name)
