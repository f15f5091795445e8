"""Mix sources to target weights by Poisson resampling.

A source of size ``s`` with target share ``w`` in a mix of size ``B`` is sampled at the rate
``w * B / s``. Each document's copy count is drawn from a Poisson distribution with that mean. The
draw is derived from a hash of the document id, so it is deterministic across task retries and runs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    length,
    lit,
    ln,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from entreposto.llm.repetition import repeat_rows
from entreposto.operators.frames import create_literal_df, with_parsed
from entreposto.operators.joins import lookup
from entreposto.scratch import materialize

# Beyond this many standard deviations plus this many counts from the mean, the Poisson tail mass
# is negligible at double precision.
_POISSON_TAIL_WIDTH = 12
_UNIFORM_BITS = 53


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    copy_column: str | None = "copy",
) -> DataFrame:
    """Resample and shuffle ``docs`` so that each ``source`` has its target share in expectation.

    ``weights`` need not sum to one, and omitted sources are excluded. By default, a source's weight
    is its size to the power ``1 / temperature``. ``size`` is the document size expression, by
    default the character length of ``text``. The mix is ``epochs`` times the size of the corpus.

    Returns one row per copy, in random order, with all columns of ``docs``. ``copy_column``, if
    given, holds the zero-based copy index and replaces any column of that name. A null source is
    treated as its own source, and rows with a null ``doc_id`` are hashed by content. Null texts and
    sizes count as 0, and sources of size 0 are excluded. Duplicate rows get the same copy count,
    and texts are never split or truncated. Empty input produces empty output.
    """
    if (
        epochs <= 0
        or temperature <= 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "Epochs and temperature must be positive, and no weight negative."
        )
    # Wrap the source in a struct to make the join key null-safe.
    source = struct("source").alias("source")
    doc_size = length("text") if size is None else size
    sizes = materialize(
        docs.groupBy(source).agg(F.sum(doc_size).alias("size")).filter("size > 0")
    )
    cdfs = materialize(
        _poisson_tables(_repetition_rates(sizes, weights, temperature, epochs))
    )

    # Rename input columns by position to avoid collisions with internal column names.
    original_names = {f"_{index}": name for index, name in enumerate(docs.columns)}
    content = when(isnull("doc_id"), to_json(struct("*")))
    hashed = docs.select("*", source, xxhash64(lit(seed), "doc_id", content))
    hashed = hashed.toDF(*original_names, "source", "hash")
    uniform_draw = shiftrightunsigned("hash", 64 - _UNIFORM_BITS) / 2**_UNIFORM_BITS
    copy_count = col("fewest") + F.size(
        F.filter("cumulative", lambda prob: prob <= uniform_draw)
    )
    with_copy_counts = with_parsed(
        lookup(hashed, cdfs, "source", "inner"), copies=copy_count
    )
    max_copies = cdfs.agg(F.max(col("fewest") + F.size("cumulative"))).first()[0] or 0

    shuffle_key = xxhash64("hash", "copy")
    mixed = (
        repeat_rows(
            with_copy_counts.select(*original_names, "hash", "copies"),
            "hash",
            max_copies,
        )
        .repartition(shuffle_key)
        .sortWithinPartitions(shuffle_key)
    )
    if copy_column:
        replaced = copy_column.lower()
        original_names = {
            key: name
            for key, name in original_names.items()
            if name.lower() != replaced
        }
        original_names["copy"] = copy_column
    return mixed.select(*original_names).toDF(*original_names.values())


def _repetition_rates(
    sizes: DataFrame,
    weights: Mapping[str, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weights_df = create_literal_df(
            sizes.sparkSession, "source string, weight double", weights.items()
        )
        positive_weights = weights_df.filter("weight > 0").withColumn(
            "source", struct("source")
        )
        weighted = sizes.join(positive_weights, "source")
    corpus_size = sizes.agg(F.sum("size")).first()[0] or 0
    total_weight = weighted.agg(F.sum("weight")).first()[0] or 1
    rate = col("weight") * (epochs * corpus_size / total_weight) / col("size")
    return weighted.select("source", rate.alias("rate"))


def _poisson_tables(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF (``cumulative``) for ``fewest``, ``fewest + 1``, ... copies.

    Each probability is the previous one times ``rate / count``. Accumulating these factors in log
    space and normalising at the end avoids ``exp(-rate)``, which underflows for large rates.
    """
    rate = col("rate")
    half_width = _POISSON_TAIL_WIDTH * (sqrt("rate") + 1)
    counts = sequence(
        greatest(floor(rate - half_width), lit(0)), ceil(rate + half_width)
    )
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("count")
    log_factor = ln(rate / greatest("count", lit(1)))
    return (
        rates.withColumn("count", explode(counts))
        .withColumn("log_mass", F.sum(log_factor).over(cumulative_window))
        .withColumn("mass", F.sum(exp("log_mass")).over(cumulative_window))
        .withColumn("mass", col("mass") / F.max("mass").over(source_window))
        .groupBy("source")
        .agg(
            F.min("count").alias("fewest"),
            sort_array(collect_list("mass")).alias("cumulative"),
        )
    )
