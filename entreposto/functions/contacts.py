"""Normalization of tax numbers (NIF) and emails, the keys that match customers across sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, nullifzero

from entreposto.functions.numbers import integer_part
from entreposto.functions.strings import normalize_text, null_if_in

# Placeholders entered to skip an email field. They must not be used to match customers.
EMAIL_PLACEHOLDERS = ("", "nan", "none", "n/a", "sem email", "desconhecido")


def clean_nif(text: Column) -> Column:
    """Parse a tax number for storage in the warehouse, returning 0 if it is not numeric."""
    return coalesce(integer_part(text), lit(0))


def clean_email(text: Column) -> Column:
    """Normalize an email for storage in the warehouse, returning null if it is missing."""
    return null_if_in(normalize_text(text))


def usable_nif(text: Column) -> Column:
    """Return the tax number if it is a valid customer match key, otherwise null."""
    return nullifzero(greatest(integer_part(text), lit(0)))


def usable_email(text: Column) -> Column:
    """Return the normalized email if it is a valid customer match key, otherwise null."""
    return null_if_in(normalize_text(text), EMAIL_PLACEHOLDERS)
