"""Review text tokenization and labels for the feedback dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    when,
)

from entreposto.functions.strings import SPACE

LABEL_SEPARATOR = ", "
NOT_AVAILABLE = "n/a"
# Labels for negative polarity, mildest first.
NEGATIVE_EMOTIONS = ("Tristeza", "Raiva, Deceção")

_ALLOWED_CHARS = rf"\p{{L}}\p{{Nl}}\p{{No}}_{SPACE}"
# Fast path: these make up nearly all text, and skipping them is cheaper than a Unicode class lookup.
_COMMON_CHARS = " abcdefghijklmnopqrstuvwxyzàáâãçéêíóôõú"


def clean_text(text: Column) -> Column:
    """Lowercase and remove digits and punctuation without adding spaces: ``Pós-venda`` is one word."""
    lowercased = lower(coalesce(text, lit("")))
    return regexp_replace(lowercased, f"(?![{_COMMON_CHARS}])[^{_ALLOWED_CHARS}]", "")


def words(text: Column) -> Column:
    """Tokenize the cleaned text on whitespace, preserving order and duplicates."""
    return regexp_extract_all(clean_text(text), lit(f"[^{SPACE}]+"), 0)


def join_labels(labels: Column) -> Column:
    """Join an array of labels into one string, returning ``n/a`` if it is empty."""
    joined = nullif(array_join(labels, LABEL_SEPARATOR), lit(""))
    return coalesce(joined, lit(NOT_AVAILABLE))


def emotion_label(polarity: Column) -> Column:
    """Map a polarity score to the warehouse's emotion label for its range."""
    return (
        when(polarity > 0.5, "Felicidade, Entusiasmo")
        .when(polarity > 0, "Satisfação")
        .when(polarity == 0, "Neutro")
        .when(polarity >= -0.5, NEGATIVE_EMOTIONS[0])
        .when(polarity < -0.5, NEGATIVE_EMOTIONS[1])
    )
