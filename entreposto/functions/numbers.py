"""Numeric string parsing.

Only plain decimal notation is accepted. Spark's casts would also accept ``5d``, ``1e3`` and ``NaN``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract_all,
    try_divide,
    when,
)

from entreposto.functions.strings import SPACE

PLAIN_DECIMAL = r"[+-]?[0-9]++(?:\.[0-9]++)?"

PRICE_TYPE = "decimal(19,2)"
AMOUNT_TYPE = "decimal(38,2)"


def _extract_first_group(text: Column, pattern: str) -> Column:
    """Return the first capture group if ``pattern`` fully matches the trimmed text, otherwise null.

    Uses null rather than an empty string because failed casts are much slower than successful ones.
    """
    anchored_pattern = rf"\A{SPACE}*+{pattern}{SPACE}*+\z"
    return get(regexp_extract_all(text, lit(anchored_pattern), 1), 0)


def integer_part(text: Column) -> Column:
    """Parse a number and truncate it to an integer; null if it is invalid or overflows 64 bits."""
    return _extract_first_group(text, r"([+-]?[0-9]++)(?:\.[0-9]++)?").try_cast(
        "bigint"
    )


def price(text: Column) -> Column:
    """Parse a price in cent precision, rounding half to even; null if invalid or out of range."""
    truncated = _extract_first_group(text, r"([+-]?[0-9]++(?:\.[0-9]{1,3}+)?)[0-9]*+")
    # Digits past the third decimal place only break rounding ties, so record whether any is nonzero.
    sticky_digit = when(text.rlike(r"\.[0-9]{3}0*+[1-9]"), "1").otherwise("")
    unrounded = concat(truncated, sticky_digit).try_cast("decimal(22,4)")
    return bround(unrounded, 2).try_cast(PRICE_TYPE)


def total(amount: Column | str) -> Column:
    """Aggregate monetary amounts into an exact sum, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(AMOUNT_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
