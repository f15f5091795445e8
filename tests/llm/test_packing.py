import base64
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, posexplode

from entreposto.llm import jobs
from entreposto.llm.packing import (
    best_fit,
    pack_and_fill,
    pack_documents,
    sequence_costs,
    token_sequences,
)
from entreposto.llm.tokens import Tokenizer
from tests.llm.corpus import generate_random_text, texts
from tests.support import rows, measure_shuffle_bytes


@pytest.fixture
def byte_tokenizer(tmp_path):
    lines = (
        f"{base64.b64encode(bytes([byte])).decode()} {byte}\n" for byte in range(256)
    )
    (tmp_path / "bytes.tiktoken").write_text("".join(lines))
    return Tokenizer(tmp_path / "bytes.tiktoken")


def test_best_fit_picks_tightest_bin_and_shrinks_capacities():
    packing = best_fit([7, 6, 5, 3, 1], {4: 6, 6: 7, 10: 10})
    assert packing == (27, [0, 1, 2, 0, 1], [0, 0, 0, 7, 6], [10, 10, 6])


def test_best_fit_uses_larger_bins_when_total_cost_is_lower():
    costs = {4: 4, 9: 10}
    assert best_fit([3, 3, 3], costs).capacities == [9]
    assert best_fit([4, 4], costs).capacities == [4, 4]


@given(st.lists(st.integers(1, 32)))
def test_bins_use_smallest_sufficient_capacity(sizes):
    sizes.sort(reverse=True)
    _, bins, offsets, capacities = best_fit(sizes, sequence_costs([8, 16, 32], 2, 64))
    loads = Counter()
    for size, bin_id, offset in zip(sizes, bins, offsets, strict=True):
        assert offset == loads[bin_id]
        loads[bin_id] += size
    assert capacities == [
        max(8, 1 << (loads[i] - 1).bit_length()) for i in range(len(loads))
    ]


def test_edge_case_documents_round_trip_through_packed_sequences(spark, byte_tokenizer):
    rng = random.Random(0)
    values = [(i, generate_random_text(rng, rng.randrange(30))) for i in range(300)]
    values += [
        (300, None),
        (None, "é"),
        (301, "x" * 255),
        (302, generate_random_text(rng, 20_000)),
    ]
    values += [(303, "again")] * 150 + [(303, "another text")]
    docs = texts(spark, values, "tokens", "copy", "shard", "count")
    costs = sequence_costs([64, 128, 256])

    placements = pack_documents(docs, byte_tokenizer, costs, shard_pieces=200)
    sequences_df = token_sequences(docs, placements, byte_tokenizer)
    sequences = dict(rows(sequences_df, "sequence_id", "tokens"))

    rebuilt = defaultdict(list)
    for piece in placements.orderBy("token_start").collect():
        assert len(sequences[piece.sequence_id]) == piece.capacity in costs
        tokens = sequences[piece.sequence_id][piece.offset :][: piece.n_tokens]
        rebuilt[piece.doc_id, piece.text_key, piece.copy] += tokens
    assert Counter((key[0], *tokens) for key, tokens in rebuilt.items()) == Counter(
        (doc_id, *(text or "").encode(), byte_tokenizer.end_of_text)
        for doc_id, text in values
    )
    assert rows(
        pack_documents(docs.repartition(3), byte_tokenizer, costs, 200)
    ) == rows(placements)
    assert pack_documents(docs.limit(0), byte_tokenizer).count() == 0


def test_long_whitespace_runs_and_invalid_utf8_are_fully_tokenized(spark):
    # Synthetic, deliberately malformed texts.
    texts_sql = "array('a' || repeat(' \\n', 1200000) || 'b', string(x'61ff62'))"
    docs = spark.range(1).select(posexplode(expr(texts_sql)))
    tokenizer = Tokenizer()
    actual = rows(docs.select("pos", tokenizer.ids("col"), tokenizer.count("col")))

    decoded = [tokenizer.encoding().decode(ids[:-1]) for _, ids, _ in actual]
    assert decoded == ["a" + " \n" * 1_200_000 + "b", "a\ufffdb"]
    assert all(len(ids) == count for _, ids, count in actual)


def test_job_packs_all_tokens_with_low_padding(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    encoding = Tokenizer().encoding()
    token_counts, capacities = Counter(), {}
    for piece in jobs.packed_sequences(spark, dataset_dir).collect():
        token_counts[piece.doc_id] += piece.n_tokens
        capacities[piece.sequence_id] = piece.capacity
    docs = rows(jobs.read_table(spark, dataset_dir, "documents"), "doc_id", "text")
    assert token_counts == {
        doc_id: len(encoding.encode_ordinary(text)) + 1 for doc_id, text in docs
    }
    assert token_counts.total() > 0.97 * sum(capacities.values())
    assert len(set(capacities.values())) > 1


def test_job_fills_sequences_with_document_tokens(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.001")
    tokenizer = Tokenizer()
    pieces = jobs.packed_sequences(spark, dataset_dir).collect()
    sequences = {
        piece.sequence_id: piece.tokens for piece in pieces if piece.offset == 0
    }
    rebuilt = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.token_start):
        assert len(sequences[piece.sequence_id]) == piece.capacity
        rebuilt[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.n_tokens
        ]
    encode = tokenizer.encoding().encode_ordinary
    docs = rows(jobs.read_table(spark, dataset_dir, "documents"), "doc_id", "text")
    assert rebuilt == {
        doc_id: [*encode(text), tokenizer.end_of_text] for doc_id, text in docs
    }


def test_tokenizer_matches_reference_encoding_for_all_whitespace_characters(spark):
    # Synthetic texts assembled from random fragments.
    rng, tokenizer = random.Random(0), Tokenizer()
    whitespace = [
        chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()
    ]
    fragments = [
        *whitespace,
        *" \n" * 15,
        *["the", "'s", "1", "é", "?", "​", "<|endoftext|>"] * 4,
    ]
    values = [(i, "".join(rng.choices(fragments, k=i % 40))) for i in range(3000)]
    encode = tokenizer.encoding().encode_ordinary
    actual = rows(texts(spark, values).select("doc_id", tokenizer.ids("text")))
    assert actual == [
        (doc_id, [*encode(text), tokenizer.end_of_text]) for doc_id, text in values
    ]


def test_pack_and_fill_tokenizes_once_and_shuffles_tokens_once(spark):
    rng = random.Random(0)
    tokenized_count = spark.sparkContext.accumulator(0)

    class CountingTokenizer(Tokenizer):
        def _encode(self, batches):
            return super()._encode(
                tokenized_count.add(len(batch)) or batch for batch in batches
            )

    docs = texts(spark, [(i, generate_random_text(rng, 100 * i)) for i in range(60)])
    pieces = pack_and_fill(docs, CountingTokenizer())
    shuffle_bytes = measure_shuffle_bytes(pieces)
    assert tokenized_count.value == 60
    assert shuffle_bytes < 2.1 * sum(piece.n_tokens for piece in pieces.collect())
