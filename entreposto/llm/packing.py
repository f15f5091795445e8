"""Best-fit bin packing of documents into training sequences of several allowed lengths.

Only documents longer than the maximum sequence length are split. Pieces are sharded by hash, so
each shard has a representative length distribution regardless of source and is packed independently.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    substring,
    xxhash64,
)

from entreposto.llm.repetition import repeat_rows
from entreposto.llm.tokens import Tokenizer
from entreposto.operators.joins import lookup, prefilter_by_key
from entreposto.scratch import materialize

LENGTHS = (512, 1024, 2048, 4096, 8192)
SHARD_PIECES = 4096

_PIECE_COLUMNS = ["doc_id", "text_key", "copy", "token_start", "n_tokens"]
_CONTENT_KEY = ["text_key", "token_start"]
# A ``sequence_id`` has the shard in its high bits and the index within the shard in its low bits.
_SHARD_SHIFT = 32
_PLACEMENTS_SCHEMA = (
    "sequence_id long, capacity long, offset long, "
    "doc_id long, text_key long, copy long, token_start long, n_tokens long"
)


def sequence_costs(
    lengths: Sequence[int] = LENGTHS,
    overhead: float = 64,
    attention_span: float = 24_576,
) -> dict[int, float]:
    """Return the training cost of each sequence length, in tokens.

    The cost is a fixed ``overhead``, plus the length including padding, plus a quadratic attention
    term that equals the linear term at ``attention_span`` (about six times the model width).
    """
    return {
        length: overhead + length + length**2 / attention_span for length in lengths
    }


class Packing(NamedTuple):
    """The total ``cost``, each item's bin and offset in it, and each bin's capacity."""

    cost: float
    bins: list[int]
    offsets: list[int]
    capacities: list[int]


def best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> Packing:
    """Pack ``sizes``, given in descending order, into bins whose capacities are the keys of ``costs``.

    Each item goes into the tightest bin that fits it. If none does, a new bin is opened with the
    sufficient capacity that costs least per token. Finally, each bin shrinks to the cheapest capacity
    that fits its load. Larger bins pack more efficiently, so this runs once with each capacity as
    the minimum for new bins, and returns the cheapest result (Kang and Park, 2003).
    """
    candidates = (
        _best_fit(sizes, costs, min_capacity) for min_capacity in sorted(costs)
    )
    return min(candidates, key=lambda packing: packing.cost)


class TokenizedDocuments(NamedTuple):
    """One row per distinct document: ``doc_id``, ``text_key``, ``copies``, ``ids`` and ``tokens``."""

    rows: DataFrame


def tokenize(docs: DataFrame, tokenizer: Tokenizer) -> TokenizedDocuments:
    """Tokenize ``docs`` and materialize the result, so that packing and filling can both reuse it.

    Only candidate duplicates have their text shuffled, to deduplicate and count them.
    """
    texts = _with_text_key(docs).withColumn("copies", lit(1).cast("long"))
    duplicate_keys = materialize(texts.groupBy("text_key").count().filter("count > 1"))
    if not duplicate_keys.isEmpty():
        candidates, unique_texts = prefilter_by_key(texts, duplicate_keys, "text_key")
        deduplicated = candidates.groupBy("doc_id", "text_key").agg(
            any_value("text").alias("text"), count("*").alias("copies")
        )
        texts = unique_texts.unionByName(deduplicated)
    encoded = texts.withColumn("ids", tokenizer.id_bytes("text")).drop("text")
    return TokenizedDocuments(
        materialize(encoded.withColumn("tokens", _token_count(tokenizer)))
    )


def pack_documents(
    docs: DataFrame | TokenizedDocuments,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Assign every token of ``docs`` (``doc_id``, ``text``) to a sequence.

    ``costs`` maps the allowed lengths to their costs, and defaults to :func:`sequence_costs`.
    Returns one row per piece: its ``sequence_id``, the sequence's ``capacity``, its ``offset`` in
    the sequence, and its source span: ``doc_id``, ``text_key`` (a hash of id and text), ``copy``,
    ``token_start`` and ``n_tokens``.

    Duplicate rows are each packed, numbered by ``copy`` from 0. A null or empty text yields only the
    end-of-text token, and a null id is packed like any other. Ties in piece length are broken by
    hash. Other columns are ignored, and empty input gives empty output.
    """
    costs = dict(sequence_costs() if costs is None else costs)
    if min(costs, default=0) < 1:
        raise ValueError("Permit at least one sequence length, and only positive ones.")
    max_length = max(costs)
    token_count = col("tokens")
    if isinstance(docs, TokenizedDocuments):
        doc_stats = docs.rows.drop("ids")
    else:
        doc_stats = materialize(
            _with_text_key(docs)
            .withColumn("tokens", tokenizer.count("text"))
            .groupBy("doc_id", "text_key", "tokens")
            .agg(count("*").alias("copies"))
        )
    pieces_per_doc = ceil(token_count / max_length) * col("copies")
    n_pieces, max_copies = (
        value or 1
        for value in doc_stats.agg(F.sum(pieces_per_doc), F.max("copies")).first()
    )
    pieces = (
        _split_into_pieces(
            repeat_rows(doc_stats, "text_key", max_copies), token_count, max_length
        )
        .select(*_PIECE_COLUMNS, xxhash64(*_PIECE_COLUMNS).alias("draw"))
        .withColumn("shard", pmod("draw", math.ceil(n_pieces / shard_pieces)))
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("n_tokens", "descending"), ("draw", "ascending")])
        _, bins, offsets, capacities = best_fit(shard["n_tokens"].to_pylist(), costs)
        placement_columns = {
            "sequence_id": (shard["shard"].to_numpy() << _SHARD_SHIFT) + bins,
            "capacity": np.array(capacities)[bins],
            "offset": offsets,
        }
        return pa.table(
            placement_columns | {name: shard[name] for name in _PIECE_COLUMNS}
        )

    return pieces.groupBy("shard").applyInArrow(pack_shard, _PLACEMENTS_SCHEMA)


def token_sequences(
    docs: DataFrame | TokenizedDocuments,
    placements: DataFrame,
    tokenizer: Tokenizer,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the token sequences for ``docs`` from the placements of :func:`pack_documents`.

    Returns ``sequence_id``, the ``passthrough_columns`` of its first piece, ``tokens`` padded to
    capacity with the end-of-text token, and the ``piece_lengths`` used to build attention masks.
    """
    tokenized = (
        docs if isinstance(docs, TokenizedDocuments) else tokenize(docs, tokenizer)
    )
    sharded_placements = placements.withColumn(
        "shard", shiftright("sequence_id", _SHARD_SHIFT)
    )
    passthrough_schema = placements.select("sequence_id", *passthrough_columns).schema
    id_type = tokenizer.id_type
    end_of_text = tokenizer.end_of_text

    def fill_shard(pieces: pa.Table, contents: pa.Table) -> pa.Table:
        def get_content_keys(table: pa.Table) -> zip:
            return zip(*(table[name].to_pylist() for name in _CONTENT_KEY))

        ids_by_key = dict(zip(get_content_keys(contents), contents["ids"]))
        pieces = pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        _, first_rows, sequence_indices = np.unique(
            pieces["sequence_id"].to_numpy(), return_index=True, return_inverse=True
        )
        sequence_offsets = np.append(
            0, pieces["capacity"].to_numpy()[first_rows].cumsum()
        )
        tokens = np.full(sequence_offsets[-1], end_of_text, np.int32)
        starts = sequence_offsets[sequence_indices] + pieces["offset"].to_numpy()
        lengths = pieces["n_tokens"].to_numpy().astype(np.int32)
        for key, start, length in zip(get_content_keys(pieces), starts, lengths):
            tokens[start : start + length] = np.frombuffer(
                ids_by_key[key].as_py(), id_type
            )
        return (
            pieces.select(passthrough_schema.names)
            .take(first_rows)
            .append_column("tokens", pa.ListArray.from_arrays(sequence_offsets, tokens))
            .append_column(
                "piece_lengths",
                pa.ListArray.from_arrays(np.append(first_rows, len(pieces)), lengths),
            )
        )

    contents = _shard_contents(tokenized, sharded_placements, tokenizer)
    schema = (
        f"{passthrough_schema.toDDL()}, tokens array<int>, piece_lengths array<int>"
    )
    shards = sharded_placements.groupBy("shard").cogroup(contents.groupBy("shard"))
    return shards.applyInArrow(fill_shard, schema)


def pack_and_fill(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return the placements of :func:`pack_documents` with the sequences of :func:`token_sequences`.

    The piece at ``offset`` 0 has the ``tokens`` and ``piece_lengths`` of its whole sequence. In
    the other pieces both are null, so each sequence is stored once.
    """
    tokenized = tokenize(docs, tokenizer)
    placements = materialize(pack_documents(tokenized, tokenizer))
    first_pieces = token_sequences(
        tokenized, placements, tokenizer, placements.drop("sequence_id").columns
    )
    return first_pieces.unionByName(
        placements.filter("offset > 0"), allowMissingColumns=True
    )


def _with_text_key(docs: DataFrame) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.withColumn("text_key", xxhash64("doc_id", "text"))


def _token_count(tokenizer: Tokenizer) -> Column:
    return (F.length("ids") / tokenizer.id_type.itemsize).cast("long")


def _split_into_pieces(
    docs: DataFrame, token_count: Column, max_length: int
) -> DataFrame:
    starts = explode(sequence(lit(0), token_count - 1, lit(max_length)))
    length = least(token_count - col("token_start"), lit(max_length))
    return docs.withColumn("token_start", starts).withColumn("n_tokens", length)


def _shard_contents(
    tokenized: TokenizedDocuments, placements: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Return the token ``ids`` of every piece, once for each ``shard`` that needs them.

    The shard of a piece's first copy is recomputed from its hash, which avoids a join.
    Only pieces that are also placed in other shards need a lookup.
    """
    max_length, max_shard = placements.agg(F.max("n_tokens"), F.max("shard")).first()
    first_copy_columns = (
        lit(0).cast("long") if name == "copy" else name for name in _PIECE_COLUMNS
    )
    primary_shard = pmod(xxhash64(*first_copy_columns), (max_shard or 0) + 1)
    byte_start, byte_length = (
        (col(name) * tokenizer.id_type.itemsize).cast("int")
        for name in ("token_start", "n_tokens")
    )
    contents = _split_into_pieces(
        tokenized.rows, _token_count(tokenizer), max_length or 1
    ).select(
        *_CONTENT_KEY,
        primary_shard.alias("shard"),
        substring("ids", byte_start + 1, byte_length).alias("ids"),
    )
    replica_keys = materialize(
        placements.filter(col("shard") != primary_shard)
        .select(*_CONTENT_KEY, "shard")
        .distinct()
    )
    if replica_keys.isEmpty():
        return contents
    candidates = prefilter_by_key(contents, replica_keys, "text_key").candidates.drop(
        "shard"
    )
    return contents.unionByName(lookup(replica_keys, candidates, _CONTENT_KEY))


def _best_fit(
    sizes: Sequence[int], costs: Mapping[int, float], min_capacity: int
) -> Packing:
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    open_bins: list[tuple[int, int]] = []
    loads, bins, offsets = [], [], []
    for size in sizes:
        best_index = bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            free_space = next(
                capacity
                for capacity in by_unit_cost
                if capacity >= max(size, min_capacity)
            )
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        insort(open_bins, (free_space - size, bin_id))
    capacities = [
        next(capacity for capacity in by_cost if capacity >= load) for load in loads
    ]
    return Packing(sum(map(costs.get, capacities)), bins, offsets, capacities)
