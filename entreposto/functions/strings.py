"""String trimming, case folding and placeholder handling."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    substring,
    translate,
    when,
)

# Characters with the Unicode White_Space property, as a literal string and as a regex.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
SPACE = r"\p{IsWhite_Space}"

# Placeholders that the source systems use for missing values.
PLACEHOLDERS = ("", "nan", "none", "n/a")

# Width of the warehouse's descriptive text columns.
TEXT_WIDTH = 45

_BASE_LETTERS = {
    letter: decomposed[0]
    for letter in map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
    if (decomposed := unicodedata.normalize("NFD", letter)) != letter
}


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_text(text: Column) -> Column:
    """Trim and lowercase free text for comparison."""
    return lower(strip(text))


def null_if_in(text: Column, placeholders: Iterable[str] = PLACEHOLDERS) -> Column:
    """Replace values that exactly match one of ``placeholders`` with null."""
    return when(~text.isin(*placeholders), text)


def clip(text: Column, width: int = TEXT_WIDTH) -> Column:
    """Truncate text to ``width`` characters to fit a warehouse column."""
    return substring(text, 1, width)


def full_name(first_name: Column, last_name: Column) -> Column:
    """Join the first and last name with a space, returning null if both are missing."""
    return null_if_in(strip(concat_ws(" ", first_name, last_name)), [""])


def strip_accents(text: Column) -> Column:
    """Remove accents from Latin letters, handling both precomposed and combining forms."""
    unaccented = translate(
        text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return regexp_replace(unaccented, r"\p{M}", "")


def column_name(heading: Column) -> Column:
    """Normalize a file header to a column name: ``Último Nome`` becomes ``ultimo_nome``."""
    return translate(strip_accents(normalize_text(heading)), " -.", "__")
