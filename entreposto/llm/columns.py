"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host (first ``://`` up to ``/``, ``?`` or ``#``); empty if absent."""
    return ascii_lower(regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if there is no ``://``."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)
