"""DataFrame operators checked against brute-force results, with low thresholds to cover every path."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, rpad

from entreposto.operators import graph, joins, sequences, survivorship
from entreposto.operators.cooccurrence import find_frequent_pairs
from entreposto.operators.numbering import number_rows
from entreposto.operators.screening import REASON, validate_rows
from entreposto.operators.sentiment import with_terms
from entreposto.operators.similarity import find_similar_pairs
from tests.support import configured, create_df, sort_rows, rows, measure_shuffle_bytes


@pytest.fixture
def chance():
    return random.Random(7)


def test_row_numbers_have_no_gaps_across_partitions(spark, chance):
    values = chance.sample(range(-(2**40), 2**40), 2000)
    df = create_df(spark, "value bigint", zip(values)).repartition(7)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = number_rows(
            df, ["value"], "n", after=10, where=col("value") % 3 != 0
        )
    selected = sorted(value for value in values if value % 3)
    row_numbers = {value: number for number, value in enumerate(selected, 11)}
    assert rows(numbered.rows) == [
        (value, row_numbers.get(value)) for value in sorted(values)
    ]
    assert numbered.last == 10 + len(selected)


def test_numbering_empty_input_leaves_counter_unchanged(spark):
    assert (
        number_rows(create_df(spark, "value int", []), ["value"], "n", after=4).last
        == 4
    )


@pytest.mark.parametrize("rows_per_slice", [10_000, 150])
def test_find_roots_resolves_every_node_in_forest(spark, chance, rows_per_slice):
    parents = {node: node - 1 for node in range(1, 300)}
    parents |= {node: chance.randrange(node) for node in range(300, 700) if node % 9}
    roots = {}
    for node, parent in sorted(parents.items()):
        roots[node] = roots.get(parent, parent)
    edges_df = create_df(spark, "node bigint, parent bigint", parents.items())
    assert rows(graph.find_roots(edges_df, rows_per_slice), "node", "parent") == sorted(
        roots.items()
    )


@pytest.mark.parametrize("rows_per_slice", [10_000, 120])
def test_connected_components(spark, chance, rows_per_slice):
    path = chance.sample(range(1000), 200)
    edges = [*zip(path, path[1:]), (5, 5), (None, 3)]
    edges += [
        (chance.randrange(1000, 1400), chance.randrange(1000, 1400)) for _ in range(200)
    ]
    components = {}
    for endpoints in (edge for edge in edges if None not in edge):
        merged = set().union(*(components.get(node, {node}) for node in endpoints))
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    result_df = graph.connected_components(
        create_df(spark, "a bigint, b bigint", edges), rows_per_slice
    )
    assert rows(result_df, "node", "parent") == sorted(expected)


def test_preceding_values_and_sums_propagate_across_blocks(spark, chance):
    events = [
        (seq, chance.choice("aab"), chance.choice([None, None, seq]))
        for seq in range(-50, 200)
    ]
    expected, seen = [], defaultdict(list)
    for seq, key, value in events:
        expected.append((seq, seen[key][-1] if seen[key] else None, sum(seen[key])))
        seen[key] += [] if value is None else [value]
    df = create_df(spark, "at bigint, key string, value bigint", events)
    value = col("value")
    block = sequences.order_blocks(df, "at", block_rows=4)
    df = sequences.with_last_preceding_value(df, "key", "at", block, "latest", value)
    df = sequences.with_preceding_sum(df, "key", "at", block, "total", value)
    assert rows(df, "at", "latest", "total") == expected


def test_blocks_are_balanced_with_skewed_ids(spark, chance):
    ids = sorted([*range(1000), *(chance.getrandbits(64) - 2**63 for _ in range(1000))])
    df = create_df(spark, "at bigint", zip(ids))
    assignments = rows(
        df.select("at", sequences.order_blocks(df, "at", block_rows=100))
    )
    blocks = [block for _, block in assignments]
    assert blocks == sorted(blocks)
    assert len(set(blocks)) == 20 and max(Counter(blocks).values()) <= 150


def test_links_reach_first_and_last_row_per_key_in_two_hops(spark, chance):
    keys = {seq: chance.choice(["a", "a", "b", None]) for seq in range(-40, 200)}
    df = create_df(spark, "at bigint, key string", keys.items())
    block = sequences.order_blocks(df, "at", block_rows=16)
    linked = rows(sequences.link_rows(df, "key", "at", block), "at", "_back", "_ahead")
    backward, forward = (
        {row[0]: row[col_index] for row in linked} for col_index in (1, 2)
    )
    for seq, key in keys.items():
        group = [other for other in keys if keys[other] == key] if key else [seq]
        assert (backward[backward[seq]], forward[forward[seq]]) == (group[0], group[-1])


@pytest.mark.parametrize("tile_size", [4, 128])
def test_frequent_pairs_count_baskets_of_every_size(spark, chance, tile_size):
    sizes = [40, 40, 25, 12, 9, *chance.choices(range(1, 6), k=150)]
    baskets = [sorted(chance.sample(range(40), size)) for size in sizes]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    data = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        create_df(spark, "basket bigint, item bigint", data), 3, tile_size
    )
    assert rows(pairs_df) == sorted(
        (*pair, count) for pair, count in counts.items() if count >= 3
    )


def edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize("max_compared", [1000, 60, 1])
def test_finds_all_similar_pairs_at_any_comparison_limit(spark, chance, max_compared):
    texts = [
        "".join(chance.choices("abç🙂", k=length)) for length in (0, 3, 5, 9, 14, 22)
    ]
    for _ in range(150):
        text = chance.choice(texts)
        pos = chance.randrange(len(text) + 1)
        texts.append(
            text[:pos]
            + chance.choice(["", "a", "é"])
            + text[pos + chance.randrange(2) :]
        )
    distances = (
        (*pair, edit_distance(*pair)) for pair in combinations(sorted(set(texts)), 2)
    )
    expected = [(1, *pair) for pair in distances if pair[-1] <= 2]
    df = create_df(
        spark, "place int, name string", [*product([1], texts), (2, texts[-1])]
    )
    assert rows(find_similar_pairs(df, ["place"], "name", max_compared)) == expected


def test_as_of_join_matches_latest_event_on_or_before_day(spark):
    events_df = create_df(
        spark, "key int, day int, what string", [(1, 5, "a"), (1, 9, None), (2, 1, "c")]
    )
    lookups = [(1, 4), (1, 5), (1, 8), (1, 8), (1, 9), (3, 9), (None, 9), (2, None)]
    expected = [None, "a", "a", "a", None, None, None, None]
    joined_df = joins.as_of_join(
        create_df(spark, "key int, day int", lookups), events_df, "key", "day"
    )
    assert rows(joined_df) == sort_rows(
        (*row, value) for row, value in zip(lookups, expected)
    )


def test_get_new_rows_treats_null_keys_as_equal(spark):
    existing_df = create_df(spark, "a int, b int", [(1, None), (2, 2)])
    incoming_df = create_df(spark, "a int, b int", [(1, None), (2, 2), (2, None)])
    assert rows(joins.get_new_rows(incoming_df, existing_df, ["a", "b"])) == [(2, None)]


def test_field_level_and_row_level_survivorship(spark):
    df = create_df(
        spark, "k int, at int, a int, b int", [(1, 2, 20, 21), (1, 1, None, 11)]
    )
    agg_exprs = (survivorship.first_non_null(name, col("at")) for name in "ab")
    assert rows(df.groupBy("k").agg(*agg_exprs)) == [(1, 20, 11)]
    assert rows(survivorship.get_first_per_key(df, ["k"], col("at"))) == [
        (1, 1, None, 11)
    ]


def test_reject_reason_is_first_failed_rule(spark):
    df = create_df(spark, "n int", [(None,), (-3,), (3,), (4,)])
    n = col("n")
    first_pass = validate_rows(df, {"missing": n.isNull(), "negative": n < 0})
    second_pass = validate_rows(first_pass.rows, {"odd": n % 2 != 0})
    assert rows(second_pass.accepted) == [(4,)]
    assert rows(second_pass.rejected, "n", REASON) == [
        (None, "missing"),
        (-3, "negative"),
        (3, "odd"),
    ]


@pytest.mark.parametrize("max_inline", [100, 1])
def test_stop_words_are_removed_with_or_without_inlining(spark, max_inline):
    words = ["que", "bom", "é", "bom", "para", "mim"]
    texts_df = create_df(spark, "id int, words array<string>", [(1, words), (2, [])])
    stop_words_df = create_df(spark, "word string", [("que",), ("para",), ("para",)])
    actual = rows(
        with_terms(texts_df, stop_words_df, max_inline), "id", "words", "terms"
    )
    assert actual == [(1, words, ["bom", "bom", "mim"]), (2, [], [])]


@pytest.mark.parametrize("words", [1, 8, joins.BITMAP_WORDS])
def test_prefilter_has_no_false_negatives_at_any_bitmap_size(spark, chance, words):
    values = [*product([None, *range(300)], ["a", None])] * 2
    lookup_keys = {(None, None), *chance.sample(values, 100)}
    keys_df = create_df(spark, "number int, label string", lookup_keys)
    prefiltered = joins.prefilter_by_key(
        create_df(spark, "number bigint, label string", values),
        keys_df,
        ["number", "label"],
        words,
    )
    candidates, unmatched = map(rows, prefiltered)
    assert sort_rows(candidates + unmatched) == sort_rows(values)
    assert lookup_keys.isdisjoint(unmatched) and set(candidates).isdisjoint(unmatched)


def test_tracing_rejects_does_not_shuffle_accepted_rows(spark):
    source_df = spark.range(1000).select("id", rpad("id", 1000, "x").alias("text"))
    traced = validate_rows(
        source_df.select("id"), {"round": col("id") % 100 == 0}
    ).materialized()
    traced = traced.traced_to(source_df, "id").rows
    assert measure_shuffle_bytes(traced) < 50_000
    assert rows(traced) == [
        (i, str(i).ljust(1000, "x"), "round") for i in range(0, 1000, 100)
    ]
