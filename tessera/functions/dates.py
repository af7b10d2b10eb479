"""Calendar expressions: dates written in text and month keys.

Months are handled internally as the first day of the month (``DateType``, a
4-byte integer that groups, joins and sorts cheaply) and rendered as
``yyyy-MM`` text only in outputs.  Timestamps are read as wall-clock times
(``timestamp_ntz``), so no session time zone can move a row to another month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that starts with an ISO calendar date.
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
MONTH_TEXT = "yyyy-MM"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_date(text: Column | str) -> Column:
    """The date a text starts with (``YYYY-MM-DD``), null when it does not start with a valid one.

    Anything after the date, such as a time and a UTC offset, is ignored, so
    ``2000-01-31 23:00:00-05:00`` is 31 January.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PREFIX), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def day_of(ts: Column | str) -> Column:
    """Calendar day of a wall-clock timestamp or date."""
    return F.to_date(_col(ts))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date or wall-clock timestamp."""
    return F.trunc(F.to_date(_col(d)), "MM")


def month_text(d: Column | str) -> Column:
    """``yyyy-MM`` text of a date or wall-clock timestamp."""
    return F.date_format(_col(d), MONTH_TEXT)


def month_from_text(text: Column | str) -> Column:
    """First day of the month written as ``yyyy-MM`` text; null when invalid."""
    return F.try_to_date(_col(text), MONTH_TEXT)


def midnight(d: Column | str) -> Column:
    """A date as a wall-clock timestamp at 00:00."""
    return F.to_timestamp_ntz(_col(d))
