"""Record linkage that proposes a NIF (tax number) for customers with no usable NIF or email.

Each record is matched to records that have a NIF using the strictest rule that yields a match.
Rule precision is estimated by leave-one-out evaluation on the records that have a NIF. This
distinguishes falling back to a rule because a field is missing from falling back because it
differs, which mostly matches other people with the same name. Counts are aggregated per match key
rather than per record pair, so a common name costs no more than a rare one.
"""

from __future__ import annotations

from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    count,
    dayofmonth,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    month,
    nullif,
    size,
    struct,
    try_element_at,
    when,
)

from entreposto.functions.dates import MIN_DATE
from entreposto.functions.strings import strip_accents
from entreposto.functions.text import words
from entreposto.operators.frames import with_parsed
from entreposto.operators.identity import EMAIL, NIF
from entreposto.operators.joins import lookup
from entreposto.scratch import materialize
from entreposto.warehouse.model import Table

MATCH_RULES = Table(
    "regras_correspondencia",
    "regra string, campos string, precisao double, cobertura double",
    key=("regra", "campos"),
)

# Fields that must all match, strictest rule first. Omitted fields may be missing or misspelt.
RULES = (
    ("nome", "nascimento"),
    ("proprio", "apelido", "nascimento"),
    ("apelido", "nascimento", "distrito"),
    ("proprio", "nascimento", "distrito"),
    ("nome", "aniversario"),
    ("nome", "distrito"),
    ("proprio", "apelido", "distrito"),
    ("nome",),
)

_RECORD_KEY = ["fonte_id", "origem_id"]


class Matcher:
    """Rule-based matcher for cleaned customer ``records``, keyed by ``(fonte_id, origem_id)``."""

    def __init__(self, records: DataFrame) -> None:
        records = materialize(
            _prepare_match_fields(records.filter(isnotnull(NIF) | isnull(EMAIL)))
        )
        # Exclude NIFs with multiple first names and birth dates: they are company or generic NIFs.
        has_multiple = (F.min(name) < F.max(name) for name in ("proprio", "nascimento"))
        shared_nifs = (
            records.groupBy(NIF)
            .agg(and_(*has_multiple).alias("_shared"))
            .filter("_shared")
        )
        self._matches = materialize(
            _find_strictest_matches(lookup(records, shared_nifs, NIF, "left_anti"))
        )

    def rules(self) -> DataFrame:
        """Return precision and coverage per rule and set of populated optional fields (``campos``).

        ``precisao`` is the probability that the matched record belongs to the same person, and
        ``cobertura`` is the rule's share of the matches for records with those ``campos``.
        """
        match_count = count("*")
        weighted_correct = F.sum(
            when(col("nif") == col(NIF), col("share")).otherwise(0)
        )
        return (
            self._matches.filter(isnotnull(NIF))
            .groupBy("regra", "campos")
            .agg(
                # Smooth with one extra miss so a rule with little evidence does not look certain.
                (weighted_correct / (match_count + 1)).alias("precisao"),
                (
                    match_count / F.sum(match_count).over(Window.partitionBy("campos"))
                ).alias("cobertura"),
            )
        )

    def propose(self, rules: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Return the most likely ``nif`` and its rule for each record with no NIF or email."""
        probability = F.round(col("precisao") * col("share"), 6).alias("probabilidade")
        return (
            lookup(self._matches.filter(isnull(NIF)), rules, MATCH_RULES.key, "inner")
            .select(*_RECORD_KEY, "nif", "regra", probability)
            .filter(col("probabilidade") > min_probability)
        )


def _prepare_match_fields(records: DataFrame) -> DataFrame:
    name_parts = col("_names")
    birth_date = nullif(col("data_nascimento"), lit(MIN_DATE))
    optional_fields = {"nascimento": birth_date, "distrito": col("distrito")}
    populated_fields = (
        when(value.isNotNull(), name) for name, value in optional_fields.items()
    )
    return with_parsed(records, _names=words(strip_accents(col("nome")))).select(
        *_RECORD_KEY,
        NIF,
        when(size(name_parts) > 1, array_join(name_parts, " ")).alias("nome"),
        get(name_parts, 0).alias("proprio"),
        when(size(name_parts) > 1, try_element_at(name_parts, lit(-1))).alias(
            "apelido"
        ),
        birth_date.alias("nascimento"),
        (month(birth_date) * 100 + dayofmonth(birth_date)).alias("aniversario"),
        "distrito",
        concat_ws("+", *populated_fields).alias("campos"),
    )


def _find_strictest_matches(records: DataFrame) -> DataFrame:
    """Return each record's strictest matching ``regra``, most common ``nif`` and vote ``share``."""

    def build_match_key(rank: int, fields: tuple[str, ...]) -> Column:
        values = concat(
            *(concat(col(name).cast("string"), lit("|")) for name in fields)
        )
        return struct(lit(rank).alias("rank"), values.alias("values"))

    match_keys = inline(array(*(build_match_key(*rule) for rule in enumerate(RULES))))
    keyed_records = records.select(*_RECORD_KEY, NIF, "campos", match_keys).dropna(
        subset=["values"]
    )
    match_groups = (
        keyed_records.dropna(subset=[NIF])
        .groupBy("rank", "values", col(NIF).alias("nif"))
        .count()
        .groupBy("rank", "values")
        .agg(
            F.sum("count").alias("size"), F.max(struct("count", "nif")).alias("leader")
        )
    )
    candidate_count = col("size") - isnotnull(NIF).cast("int")
    votes = col("leader.count") - col("leader.nif").eqNullSafe(col(NIF)).cast("int")
    return (
        lookup(keyed_records, match_groups, ["rank", "values"], "inner")
        .filter(candidate_count > 0)
        .groupBy(*_RECORD_KEY, NIF, "campos")
        .agg(
            get(lit(["+".join(fields) for fields in RULES]), F.min("rank")).alias(
                "regra"
            ),
            min_by("leader.nif", "rank").alias("nif"),
            min_by(votes / candidate_count, "rank").alias("share"),
        )
    )
