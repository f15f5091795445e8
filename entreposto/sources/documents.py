"""Read review exports from a document store, as one JSON array per file or as JSON Lines."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode_outer,
    floor,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    octet_length,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    sort_array,
    struct,
    when,
)

from entreposto.operators.frames import with_parsed
from entreposto.operators.joins import lookup
from entreposto.operators.screening import Rejects, validate_rows
from entreposto.operators.sequences import BLOCK_ROWS, with_preceding_sum
from entreposto.scratch import materialize
from entreposto.sources.files import FileNamer, number_lines, read_lines, scan_text

UNREADABLE = "JSON: Ilegivel"

_ENTITY = "ficheiros_reviews"
_DOCUMENT_SCHEMA = (
    "struct<_id: string, `_id{}`: struct<`$oid`: string>, email: string, id_produto: variant, "
    "data: string, review: string, rating: string>"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# The sentinel is random so that it cannot collide with file contents.
_END_MARKER = uuid.uuid4().hex
_WHITESPACE = " \t\r\n"
_OBJECT_IN_ID_FIELD = r'"(_id|id_produto)"(?=\s*:\s*\{)'
_NUMBER_IN_TEXT_FIELD = (
    r'("(?:email|data|review|rating)"\s*:\s*)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
)


class ParsedDocuments(NamedTuple):
    """Parsed reviews in the source schema plus ``ficheiro``, and rejects for malformed input."""

    reviews: DataFrame
    rejects: Rejects


def read_review_arrays(
    spark: SparkSession, path: str, name_of: FileNamer | None = None
) -> ParsedDocuments:
    """Read files that each contain one JSON array of objects, rejecting any other file entirely.

    Every file, single-line or multiline, is split into its documents, so large files are read in
    parallel. A leading byte-order mark is ignored.
    """
    arrays = _split_into_document_arrays(
        number_lines(scan_text(spark, path, name_of, lineSep="{"))
    )
    parsed = materialize(
        _with_parsed_documents(arrays, col("texto"))
        .select("ficheiro", "_readable", explode_outer("_documents").alias("_document"))
        .select("ficheiro", "_readable", _to_review_struct(col("_document")))
    )
    corrupt_files = parsed.filter(~col("_readable")).select("ficheiro").distinct()
    reviews = lookup(
        parsed.filter(isnotnull("_review")), corrupt_files, "ficheiro", "left_anti"
    )
    return ParsedDocuments(
        reviews.select("ficheiro", "_review.*"),
        validate_rows(corrupt_files, {UNREADABLE: lit(True)}).rejects(
            _ENTITY, "ficheiro"
        ),
    )


def read_review_lines(spark: SparkSession, path: str) -> ParsedDocuments:
    """Read JSON Lines, rejecting only the lines that are not a JSON object."""
    lines = read_lines(spark, path).filter(btrim("texto", lit(_WHITESPACE)) != "")
    validated = validate_rows(
        _with_parsed_documents(lines, concat(lit("["), "texto", lit("]"))),
        {UNREADABLE: ~col("_readable") | (size("_documents") != 1)},
    )
    reviews = validated.accepted.select(
        "ficheiro", _to_review_struct(get("_documents", 0))
    )
    return ParsedDocuments(
        reviews.select("ficheiro", "_review.*"),
        validated.rejects(_ENTITY, "ficheiro", "linha"),
    )


def _with_parsed_documents(df: DataFrame, json_array: Column) -> DataFrame:
    """Parse ``json_array`` into ``_documents``; ``_readable`` flags a valid array of objects."""
    # Quote numbers in text fields to preserve their original formatting.
    text = regexp_replace(json_array, _NUMBER_IN_TEXT_FIELD, '$1"$2"')
    # Rename object-valued ID fields to distinguish them from strings that look like objects.
    text = regexp_replace(text, _OBJECT_IN_ID_FIELD, '"$1{}"')
    # The parser ignores trailing content, so require a sentinel immediately after the array.
    wrapped = concat(lit('{"arrays":['), text, lit(f',[{{"data":"{_END_MARKER}"}}]]}}'))
    schema = f"arrays array<array<{_DOCUMENT_SCHEMA}>>, corrupt string"
    documents, trailer = (get("_json.arrays", index) for index in (0, 1))
    is_valid = (
        isnull("_json.corrupt")
        & (get(trailer, 0)["data"] == _END_MARKER)
        & ~exists(documents, lambda document: document.isNull())
    ).eqNullSafe(True)
    return (
        with_parsed(df, _json=from_json(wrapped, schema, _STRICT_JSON_OPTIONS))
        .transform(with_parsed, _readable=is_valid, _documents=documents)
        .drop("_json")
    )


def _to_review_struct(document: Column) -> Column:
    product_id = document["id_produto"]
    review = struct(
        coalesce(document["_id{}"]["$oid"], document["_id"]).alias("review_id"),
        document["email"].alias("email"),
        when(
            schema_of_variant(product_id) == "BIGINT", product_id.try_cast("bigint")
        ).alias("id_produto"),
        *(document[name].alias(name) for name in ("data", "review", "rating")),
    )
    return when(document.isNotNull(), review).alias("_review")


def _split_into_document_arrays(chunks: DataFrame) -> DataFrame:
    """Reassemble a file's numbered ``{``-delimited chunks into single-document JSON arrays.

    Running totals identify the braces that start a document: those at depth 0 that follow an even
    number of quotes. A file is valid if and only if all of its arrays are valid.
    """

    def count_char(text: Column, char: str) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(char)))

    def with_prefix_sum(df: DataFrame, name: str, value: Column) -> DataFrame:
        block = floor(col("linha") / BLOCK_ROWS)
        return materialize(
            with_preceding_sum(df, "ficheiro", "linha", block, name, value)
        )

    without_escapes = regexp_replace("texto", r"(?s)\\.", "")
    chunks = with_prefix_sum(chunks, "_quotes", count_char(without_escapes, '"'))

    in_string = col("_quotes") % 2 == 1
    requoted = concat(when(in_string, '"').otherwise(""), without_escapes)
    without_strings = regexp_replace(requoted, '"[^"]*+"?', "")
    opens_object = (col("linha") > 1) & ~in_string
    chunks = with_prefix_sum(
        chunks, "_depth", opens_object.cast("int") - count_char(without_strings, "}")
    )

    starts_document = (opens_object & (col("_depth") == 0)).cast("int")
    chunks = with_prefix_sum(chunks, "_starts", starts_document).withColumn(
        "_number", col("_starts") + starts_document
    )

    # A missing quote or brace would cause the rest of the file to be treated as one huge document.
    is_balanced = max_by(
        (col("_depth") + opens_object.cast("int")) == count_char(without_strings, "}"),
        "linha",
    )
    files = chunks.groupBy("ficheiro").agg(
        F.max("_number").alias("_last"), is_balanced.alias("_closed")
    )
    documents = (
        lookup(chunks, files.filter("_closed"), "ficheiro", "inner")
        .groupBy("ficheiro", "_last", "_number")
        .agg(sort_array(collect_list(struct("linha", "texto"))).alias("_pieces"))
    )
    # Group 0 is the text before the first document. In other groups, "]" replaces a trailing comma.
    text = array_join("_pieces.texto", "{")
    is_preamble = col("_number") == 0
    is_last = col("_number") == col("_last")
    json_array = concat(
        when(is_preamble, "").otherwise("[{"),
        when(is_last, text)
        .when(is_preamble, concat(text, lit("]")))
        .when(
            text.rlike(rf",[{_WHITESPACE}]*+\z"),
            regexp_replace(text, rf",[{_WHITESPACE}]*+\z", "]"),
        ),
    )
    unbalanced_files = files.filter(~col("_closed")).select(
        "ficheiro", lit("").alias("texto")
    )
    return documents.select("ficheiro", json_array.alias("texto")).unionByName(
        unbalanced_files
    )
