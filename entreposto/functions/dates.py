"""Date parsing and calendar arithmetic."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, lit, regexp_replace, trunc, when

from entreposto.functions.strings import SPACE

# Sentinel used as the high-water mark of an empty warehouse and the start date of every history.
MIN_DATE = date(1900, 1, 1)

_YEAR = "((?!0000)[0-9]{4})"
_MONTH_OR_DAY = "([0-9]{1,2})"


def _parse_date_by_pattern(text: Column, pattern: str, replacement: str) -> Column:
    normalized = regexp_replace(text, pattern, replacement)
    return when(text.rlike(pattern), normalized.try_cast("date"))


def readable_date(text: Column) -> Column:
    """Parse a date formatted as ``2024-3-5``, ``5-3-2024`` or ``5/3/2024``; null if invalid.

    Ignores surrounding whitespace and any suffix that starts with a space or ``T``.
    """
    date_pattern = rf"(?:{_YEAR}-{_MONTH_OR_DAY}-{_MONTH_OR_DAY}|{_MONTH_OR_DAY}([-/]){_MONTH_OR_DAY}\5{_YEAR})"
    # Capture groups from the format that did not match are empty.
    return _parse_date_by_pattern(
        text, rf"(?s)\A{SPACE}*+{date_pattern}(?:[ T].*|{SPACE}*)\z", "$1$7-$2$6-$3$4"
    )


def contains_month_between(text: Column, start_date: date, end_date: date) -> Column:
    """Build a pushdown prefilter for date strings from ``start_date`` to ``end_date``, inclusive.

    May give false positives, but matches every value that :func:`readable_date` parses to a date in
    range. All supported formats put the month next to the year, so a substring predicate can be
    pushed down to Parquet (via dictionary filtering) and databases. For ranges over a year the
    predicate is not selective enough, so a literal true is returned.
    """
    months = range(
        12 * start_date.year + start_date.month - 1, 12 * end_date.year + end_date.month
    )
    if not 0 < len(months) <= 12:
        return lit(True)
    substrings = set()
    for year, month in ((f"{index // 12:04}", index % 12 + 1) for index in months):
        substrings |= {f"{year}-{month}-", f"{year}-{month:02}-"}
        substrings |= {f"{month}-{year}", f"{month}/{year}"}
    return reduce(or_, map(text.contains, sorted(substrings)))


def day_first_date(text: Column) -> Column:
    """Parse a date in strict day-month-year format, returning null if it is invalid."""
    return _parse_date_by_pattern(
        text, rf"\A{_MONTH_OR_DAY}-{_MONTH_OR_DAY}-{_YEAR}\z", "$3-$2-$1"
    )


def date_literal(day: date) -> Column:
    """Build a literal for a date from the data. Plain ``lit`` fails on years before 1000."""
    return lit(day.isoformat()).cast("date")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def age(birth_date: Column, as_of: Column) -> Column:
    """Return the age in whole years on ``as_of``. Leap-day birthdays are 1 March in non-leap years."""

    def month_day(date_col: Column) -> Column:
        return F.month(date_col) * 100 + dayofmonth(date_col)

    return (
        F.year(as_of)
        - F.year(birth_date)
        - (month_day(as_of) < month_day(birth_date)).cast("int")
    )
