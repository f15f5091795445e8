"""Text analytics implemented as joins between tokenized text and lexicon tables.

Every operator takes a DataFrame with an array column ``words``, whose remaining columns uniquely
identify each row. A row's words are exploded, joined and re-aggregated within one task, so only one
small row per text is shuffled. Lexicons are broadcast when Spark measures them as small enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    greatest,
    inline,
    least,
    length,
    lit,
    posexplode_outer,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from entreposto.functions.lists import most_frequent
from entreposto.operators.joins import lookup, with_match_flag

WORDS = "words"
TERMS = "terms"

MIN_TERM_LENGTH = 3
MAX_INLINE_STOP_WORDS = 5_000

# A negator inverts and halves the next word's polarity (De Smedt and Daelemans, 2012).
NEGATION = -0.5
# Normalization constant for the sum of valences (Hutto and Gilbert, 2014).
COMPOUND_DAMPING = 15

# Scores use fixed-point integers so that sums are exact and independent of order.
_POLARITY_SCALE = 100
_FACTOR_SCALE = 1_000


def _get_passthrough_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != WORDS]


def _to_fixed_point(value: Column, scale: int) -> Column:
    return F.round(value * scale).cast("bigint")


def with_terms(
    df: DataFrame, stop_words: DataFrame, max_inline: int = MAX_INLINE_STOP_WORDS
) -> DataFrame:
    """Add ``terms``: the words of three or more characters that are not stop words.

    Up to ``max_inline`` stop words are inlined in the expression, which avoids a shuffle.
    Longer lists fall back to a join.
    """
    stop_list = [
        row["word"] for row in stop_words.select("word").dropna().take(max_inline + 1)
    ]
    if len(stop_list) > max_inline:
        return _with_terms_by_join(df, stop_words)

    def is_term(word: Column) -> Column:
        return (length(word) >= MIN_TERM_LENGTH) & ~word.isin(stop_list)

    return df.withColumn(TERMS, F.filter(WORDS, is_term))


def _with_terms_by_join(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    passthrough_cols = _get_passthrough_columns(df)
    exploded = df.select(
        *passthrough_cols, posexplode_outer(WORDS).alias("position", "word")
    )
    flagged = with_match_flag(
        exploded, stop_words.select("word").distinct(), "word", "stop"
    )
    token = when(col("word").isNotNull(), struct("position", "word", "stop"))
    terms = F.filter(
        "text", lambda x: (length(x["word"]) >= MIN_TERM_LENGTH) & ~x["stop"]
    )
    return (
        flagged.groupBy(*passthrough_cols)
        .agg(sort_array(collect_list(token)).alias("text"))
        .select(
            *passthrough_cols, col("text.word").alias(WORDS), terms["word"].alias(TERMS)
        )
    )


def with_polarity(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Replace ``words`` with ``palavras_pontuadas`` and an exact decimal ``polaridade``.

    A word's score is its polarity times the previous word's intensity, and times ``NEGATION`` if
    that word is a negator. The text's polarity is the mean score clamped to [-1, 1], or 0 if no
    word is scored.
    """
    passthrough_cols = _get_passthrough_columns(df)
    polarities = lexicon.select(
        "word", _to_fixed_point(col("polarity"), _POLARITY_SCALE).alias("_polarity")
    )
    factor = coalesce("intensity", lit(1)) * when(
        col("is_negator"), NEGATION
    ).otherwise(1)
    factors = lexicon.select(
        col("word").alias("previous"),
        _to_fixed_point(factor, _FACTOR_SCALE).alias("_factor"),
    )
    # The shifted array is one longer. The last bigram has a null word and retains unscored texts.
    bigrams = arrays_zip(WORDS, array_prepend(WORDS, lit(None).cast("string")))
    scored = lookup(
        df.select(*passthrough_cols, inline(bigrams).alias("word", "previous")),
        polarities,
        "word",
    ).filter(col("_polarity").isNotNull() | col("word").isNull())
    totals = (
        lookup(scored, factors, "previous")
        .groupBy(*passthrough_cols)
        .agg(
            count("_polarity").alias("_count"),
            F.sum(col("_polarity") * coalesce("_factor", lit(_FACTOR_SCALE))).alias(
                "_sum"
            ),
        )
    )
    denominator = greatest("_count", lit(1)) * (_POLARITY_SCALE * _FACTOR_SCALE)
    clamped_sum = greatest(-denominator, least(denominator, coalesce("_sum", lit(0))))
    return totals.select(
        *passthrough_cols,
        col("_count").cast("int").alias("palavras_pontuadas"),
        (clamped_sum.cast("decimal(18,0)") / denominator.cast("decimal(18,0)")).alias(
            "polaridade"
        ),
    )


def with_compound_score(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Replace ``words`` with ``soma`` (total valence) and ``composto`` (normalized to (-1, 1))."""
    passthrough_cols = _get_passthrough_columns(df)
    valences = lexicon.select(
        "word", _to_fixed_point(col("valence"), 100).alias("_hundredths")
    )
    exploded = df.select(*passthrough_cols, explode_outer(WORDS).alias("word"))
    scaled_sum = coalesce(F.sum("_hundredths"), lit(0)).cast("decimal(19,0)")
    valence = col("soma").cast("double")
    return (
        lookup(exploded, valences, "word")
        .groupBy(*passthrough_cols)
        .agg((scaled_sum / 100).cast("decimal(19,2)").alias("soma"))
        .withColumn("composto", valence / sqrt(valence * valence + COMPOUND_DAMPING))
    )


def with_top_emotions(df: DataFrame, lexicon: DataFrame, n: int = 3) -> DataFrame:
    """Replace ``words`` with ``emocoes`` (top ``n``, ties broken by name) and total ``mencoes``."""
    passthrough_cols = _get_passthrough_columns(df)
    exploded = df.select(*passthrough_cols, explode_outer(WORDS).alias("word"))
    return (
        lookup(exploded, lexicon.select("word", "emotion").distinct(), "word")
        .groupBy(*passthrough_cols)
        .agg(sort_array(collect_list("emotion")).alias("_mentions"))
        .select(
            *passthrough_cols,
            most_frequent(col("_mentions"), n).alias("emocoes"),
            size("_mentions").cast("bigint").alias("mencoes"),
        )
    )
