"""Repeat rows an arbitrary number of times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, when

COPIES_PER_RUN = 1024


def repeat_rows(df: DataFrame, partition_key: str, max_copies: int) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index.

    ``max_copies`` is the largest count for any row. If it exceeds ``COPIES_PER_RUN``, batches of
    copies are repartitioned by ``partition_key`` and start index to avoid skew.
    """
    last_index = col("copies") - 1
    batch_starts = when(
        last_index >= 0, sequence(lit(0), last_index, lit(COPIES_PER_RUN))
    )
    batches = df.withColumn("copy", explode(batch_starts))
    if max_copies > COPIES_PER_RUN:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        batches = batches.repartition(num_partitions, partition_key, "copy")
    batch_end = least(last_index, col("copy") + COPIES_PER_RUN - 1)
    return batches.withColumn("copy", explode(sequence("copy", batch_end)))
