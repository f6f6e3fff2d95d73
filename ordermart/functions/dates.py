"""Calendar helpers over timestamps without a zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: "Column | str") -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_day(col: "Column | str") -> Column:
    """Calendar date of a timestamp by truncation (23:59:59.9999 stays on its day)."""
    return _c(col).cast("date")


def month_start(col: "Column | str") -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_c(col).cast("date"), "month")


def week_start(col: "Column | str") -> Column:
    """The Monday on or before a date, as a date."""
    return F.date_trunc("week", _c(col).cast("date")).cast("date")
