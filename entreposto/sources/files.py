"""Read input text files into a DataFrame of numbered lines."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    rtrim,
    struct,
    url_decode,
)

from entreposto.filesystem import Folder
from entreposto.scratch import materialize

# Maps a file's path, relative to the input folder, to its logical name.
FileNamer = Callable[[Column], Column]

_SCHEME_AND_HOST = r"^[^:/]+:(?://[^/]*)?"


def scan_text(
    spark: SparkSession, path: str, name_of: FileNamer | None = None, **options: object
) -> DataFrame:
    """Read UTF-8 text from a file, or recursively from a folder. Raise if the path is missing.

    Each row has ``ficheiro``, ``texto`` and ``_split``, which identifies its input split.
    """
    depth = (
        re.sub(_SCHEME_AND_HOST, "", Folder(spark, path).path).rstrip("/").count("/")
    )
    pattern = rf"{_SCHEME_AND_HOST}(?:/[^/]+){{{depth}}}/(.*)"
    subpath = regexp_extract("_metadata.file_path", pattern, 1)
    encoded_path = coalesce(nullif(subpath, lit("")), col("_metadata.file_name"))
    relative_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return spark.read.text(path, recursiveFileLookup=True, **options).select(
        (name_of(relative_path) if name_of else relative_path).alias("ficheiro"),
        col("value").alias("texto"),
        struct("_metadata.file_path", "_metadata.file_block_start").alias("_split"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``linha``, the 1-based line number within each file, to the output of :func:`scan_text`.

    Large files are read in parallel. Each task numbers its own split, offset by the line count of
    the preceding splits. Files that share a logical name are numbered as one file, in path order.
    """
    indexed = materialize(lines.withColumn("_read", monotonically_increasing_id()))
    preceding_splits = (
        Window.partitionBy("ficheiro")
        .orderBy("_split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_count = coalesce(F.sum("_lines").over(preceding_splits), lit(0))
    offsets = (
        indexed.groupBy("ficheiro", "_split")
        .agg(F.min("_read").alias("_first"), count("*").alias("_lines"))
        .select("_split", (preceding_count + 1 - col("_first")).alias("_shift"))
    )
    line_number = (col("_read") + col("_shift")).alias("linha")
    return indexed.join(offsets, "_split").select("ficheiro", line_number, "texto")


def read_lines(
    spark: SparkSession, path: str, name_of: FileNamer | None = None
) -> DataFrame:
    """Read all lines under ``path`` as ``(ficheiro, linha, texto)``, stripping line endings."""
    lines = scan_text(spark, path, name_of, lineSep="\n")
    return number_lines(lines.withColumn("texto", rtrim("texto", lit("\r"))))
