"""Parsing of list literals such as ``[10, 20]`` or ``['a', "d'Ouro", None]``, and array helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from entreposto.functions.numbers import PLAIN_DECIMAL
from entreposto.functions.strings import SPACE

# Possessive quantifiers keep matching linear and avoid stack overflows on long lists.
_ELEMENT = rf"""(?s:{PLAIN_DECIMAL}|None|'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_OPTIONAL_SPACE = f"{SPACE}*+"
_LIST = rf"\A{_OPTIONAL_SPACE}\[{_OPTIONAL_SPACE}(?:{_ELEMENT}{_OPTIONAL_SPACE}(?:,{_OPTIONAL_SPACE}|(?=\])))*+\]{_OPTIONAL_SPACE}\z"


def parse_list_elements(text: Column) -> Column:
    """Extract raw list elements, including quotes. Null or malformed input gives an empty array."""
    elements = regexp_extract_all(text, lit(_ELEMENT), 0)
    return when(text.rlike(_LIST), elements).otherwise(array().cast("array<string>"))


def element_text(element: Column) -> Column:
    """Unquote and unescape an element from :func:`parse_list_elements`; ``None`` becomes null."""
    unquoted = substring(element, 2, length(element) - 2)
    return (
        when(element.contains("\\"), regexp_replace(unquoted, r"(?s)\\(.)", "$1"))
        .when(element.startswith("'") | element.startswith('"'), unquoted)
        .when(element != "None", element)
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if lambdas in ``func`` reference it."""
    return transform(array(value), func)[0]


def most_frequent(items: Column, top_n: int) -> Column:
    """Return the ``top_n`` most frequent distinct array items, breaking ties by first occurrence.

    Sorts the array and computes run lengths, which is O(n log n) per row and needs no shuffle.
    """

    def find_run_starts(sorted_entries: Column) -> Column:
        def index_if_run_start(entry: Column, index: Column) -> Column:
            return when(
                ~entry["item"].eqNullSafe(get(sorted_entries, index - 1)["item"]), index
            )

        return array_compact(transform(sorted_entries, index_if_run_start))

    def build_runs(sorted_entries: Column, starts: Column) -> Column:
        def build_run(start: Column, index: Column) -> Column:
            end = coalesce(get(starts, index + 1), size(sorted_entries))
            first_entry = get(sorted_entries, start)
            return struct(
                (start - end).alias("rarity"),
                first_entry["at"].alias("at"),
                first_entry["item"].alias("item"),
            )

        return transform(starts, build_run)

    entries = transform(
        items, lambda item, index: struct(item.alias("item"), index.alias("at"))
    )
    runs = bind(
        sort_array(entries),
        lambda sorted_entries: bind(
            find_run_starts(sorted_entries),
            lambda starts: build_runs(sorted_entries, starts),
        ),
    )
    return F.slice(sort_array(runs), 1, top_n)["item"]
