"""Parse CSV exports whose delimiter, headers and column order vary between files.

Spark's CSV reader supports one layout per read. This module detects each file's layout from its
header and joins it to the data lines, so a single job can read any number of layouts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    concat,
    get,
    isnotnull,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    when,
)

from entreposto.functions.strings import column_name, null_if_in
from entreposto.operators.frames import with_parsed
from entreposto.operators.joins import lookup
from entreposto.operators.screening import ValidationResult, validate_rows
from entreposto.operators.survivorship import get_first_per_key
from entreposto.sources.columns import Field

WRONG_FIELD_COUNT = "CSV: Numero de campos errado"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def parse_csv(lines: DataFrame, fields: Sequence[Field]) -> ValidationResult:
    """Parse ``fields`` as strings from CSV lines given as ``(ficheiro, linha, texto)`` rows.

    The delimiter is a semicolon if the file's header contains one, otherwise a comma. Empty values
    become null and empty lines are skipped. Lines whose field count differs from the header's are
    rejected, and only rejected lines retain their ``texto``.
    """
    records = lookup(lines, _detect_layouts(lines, fields), "ficheiro", "inner")
    records = records.filter(
        (col("linha") > col("_header_line")) & (col("texto") != "")
    )
    records = with_parsed(
        records, _cells=_split_fields(col("texto"), col("_semicolons"))
    )

    def extract_value(index: int, field: Field) -> Column:
        position = col("_positions")[index]
        cell = null_if_in(_unquote(get("_cells", position - 1)), [""])
        return (
            when(position.isNull(), lit(field.if_absent))
            .otherwise(cell)
            .alias(field.name)
        )

    values = (extract_value(index, field) for index, field in enumerate(fields))
    malformed_text = when(size("_cells") != col("_width"), col("texto")).alias("texto")
    parsed = records.select("ficheiro", "linha", malformed_text, *values)
    return validate_rows(parsed, {WRONG_FIELD_COUNT: isnotnull("texto")}).materialized()


def _detect_layouts(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    header = ltrim("texto", lit(_BYTE_ORDER_MARK))
    uses_semicolons = header.contains(";")
    header_names = transform(
        _split_fields(header, uses_semicolons), lambda cell: column_name(_unquote(cell))
    )

    def find_position(field: Field) -> Column:
        positions = (array_position("_headings", name) for name in field.names)
        return get(array_remove(array(*positions), 0), 0).cast("int")

    header_lines = get_first_per_key(lines, ["ficheiro"], col("linha"))
    return with_parsed(header_lines, _headings=header_names).select(
        "ficheiro",
        col("linha").alias("_header_line"),
        uses_semicolons.alias("_semicolons"),
        size("_headings").alias("_width"),
        array(*map(find_position, fields)).alias("_positions"),
    )


def _split_fields(line: Column, uses_semicolons: Column) -> Column:
    def split_on(delimiter: str) -> Column:
        pattern = f'("(?:[^"]++|"")*+"|[^{delimiter}]*+){delimiter}'
        return regexp_extract_all(concat(line, lit(delimiter)), lit(pattern), 1)

    return when(uses_semicolons, split_on(";")).otherwise(split_on(","))


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), unquoted).otherwise(cell)
