"""Tests that compare the distributed identity resolvers with the sequential reference."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from entreposto.jobs import identity as jobs
from entreposto.operators import claims, graph, identity
from entreposto.operators.slices import map_slices
from entreposto.warehouse.keys import ACCOUNT, KeyStore
from tests.sequential import SequentialRegistry
from tests.support import create_df, sort_rows, rows, measure_shuffle_bytes

RECORD_SCHEMA = "id bigint, nif_key bigint, email_key string"


def generate_linked_records(seed, count=1500):
    """Generate records with hot keys, short cycles, nulls and a long chain over many ID blocks."""
    rng = random.Random(seed)

    def sample_key():
        return rng.choices([None, 1, rng.randrange(2, count // 3)], [1, 1, 4])[0]

    key_pairs = [(sample_key(), sample_key()) for _ in range(count)]
    key_pairs += [(2**60 + i // 2, -((i + 1) // 2)) for i in range(300)]
    ids = accumulate(
        rng.choices([1, 40_000], [12, 1], k=len(key_pairs)), initial=-200_000
    )
    return [
        (row_id, nif, None if email is None else f"e{email}")
        for row_id, (nif, email) in zip(ids, key_pairs)
    ]


def to_spark_registry(spark, reference):
    def get_entries(key_type):
        return [
            (value, sk)
            for (kind, value), sk in reference.entries.items()
            if kind == key_type
        ]

    return identity.Registry(
        create_df(spark, "nif_key bigint, sk bigint", get_entries("nif")),
        create_df(spark, "email_key string, sk bigint", get_entries("email")),
        reference.counter,
    )


def to_sequential_registry(registry):
    entries = [(("nif", value), sk) for value, sk in rows(registry.nifs)]
    entries += [(("email", value), sk) for value, sk in rows(registry.emails)]
    assert len(entries) == len(dict(entries))
    return SequentialRegistry(dict(entries), registry.counter)


@pytest.mark.parametrize(
    "resolve",
    [
        identity.resolve_learning,
        identity.resolve_lookup_first,
        identity.resolve_by_email,
    ],
)
@pytest.mark.parametrize("known", [0, 150])
def test_resolver_matches_sequential_reference(spark, resolve, known):
    reference = SequentialRegistry()
    for _, nif, email in generate_linked_records(seed=1)[:known]:
        reference.resolve(nif, email, always_learn=True)
    initial_registry = to_spark_registry(spark, reference)
    records = generate_linked_records(seed=2 + known)
    if resolve is identity.resolve_by_email:
        records = [(row_id, None, email) for row_id, _, email in records]
    always_learn = resolve is identity.resolve_learning
    expected = [
        (row_id, *reference.resolve(nif, email, always_learn))
        for row_id, nif, email in records
    ]

    resolution = resolve(
        create_df(spark, RECORD_SCHEMA, records).repartition(5), "id", initial_registry
    )

    assert rows(resolution.rows, "id", "sk", "via") == expected
    assert to_sequential_registry(initial_registry.after(resolution)) == reference


def test_greedy_matching_resolves_conflicts_across_slices(spark):
    records = generate_linked_records(seed=3, count=400)
    reference = SequentialRegistry()
    new_records = [
        row
        for row in records
        if reference.resolve(*row[1:], always_learn=False)[1] == "new"
    ]
    matched_df = claims.match_greedily(
        create_df(spark, RECORD_SCHEMA, records), identity.KEYS, "id", 130
    )
    assert rows(matched_df) == [row for row in new_records if row[1:] != (None, None)]


def test_chain_takes_logarithmic_passes_and_isolated_records_stay_in_jvm(
    spark, monkeypatch
):
    row_counts = []

    def map_slices_spy(df, *args):
        row_counts.append(df.count())
        return map_slices(df, *args)

    for module in (claims, graph):
        monkeypatch.setattr(module, "map_slices", map_slices_spy)
    chain = [(i, i // 2, f"e{(i + 1) // 2}") for i in range(640)]
    isolated = [(i, i, None) for i in range(1000, 1500)]

    matched_df = claims.match_greedily(
        create_df(spark, RECORD_SCHEMA, chain + isolated), identity.KEYS, "id", 20
    )

    assert rows(matched_df) == chain[::2] + isolated
    # Processing the 32 slices sequentially would take 32 passes.
    assert row_counts[0] == len(chain) and len(row_counts) <= 10


def test_keys_persist_across_batches_and_records_are_resolved_once(spark, warehouse):
    first_batch = [(1, 10, "a"), (2, 20, "b"), (3, None, None)]
    second_batch = [*first_batch, (4, 10, "b"), (5, None, None), (6, None, "b")]
    for records in (first_batch, second_batch, second_batch):
        assigned_df = KeyStore(warehouse).assign(
            ACCOUNT,
            create_df(spark, RECORD_SCHEMA, records),
            "id",
            identity.resolve_learning,
        )
    assert rows(assigned_df, "id", "sk") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 1),
        (5, 4),
        (6, 1),
    ]
    entries = {("nif", 10): 1, ("nif", 20): 2, ("email", "a"): 1, ("email", "b"): 1}
    assert to_sequential_registry(KeyStore(warehouse).registry()) == SequentialRegistry(
        entries, counter=4
    )


def test_registry_update_is_idempotent(spark, shop_dir, warehouse):
    expected = [
        (1, 2, 1, "unchanged", 1),
        (2, 1, 1, "unchanged", 1),
        (3, 6, 4, "unchanged", 4),
        (4, 6, 2, "nif", 4),
        (5, 6, 5, "new", 2),
    ]
    for _ in range(2):
        result_df = jobs.identity_registry_update(
            spark, shop_dir, warehouse.folder.path
        )
        assert rows(result_df) == sort_rows(expected)
    key_store = KeyStore(warehouse)
    assert key_store.counter == 5
    assert rows(key_store.assigned(ACCOUNT, "id").filter(col("id") == 6)) == [
        (6, 5, "new")
    ]
    assert ("eva@example.com", 2) in rows(key_store.registry().emails)


def test_incremental_batch_does_not_shuffle_full_registry(spark, warehouse):
    # The email addresses are synthetic.
    key_store, shuffle_bytes = KeyStore(warehouse), []
    initial_df = create_df(
        spark, RECORD_SCHEMA, [(i, None, f"{i}@example.com") for i in range(1, 2001)]
    )
    key_store.assign(ACCOUNT, initial_df, "id", identity.resolve_by_email)

    def resolver_spy(df, order_col, registry):
        shuffle_bytes.append(
            measure_shuffle_bytes(df.join(registry.emails, identity.EMAIL, "left"))
        )
        return identity.resolve_by_email(df, order_col, registry)

    incremental_df = create_df(
        spark,
        RECORD_SCHEMA,
        [(3000, None, "7@example.com"), (3001, None, "new@example.com")],
    )
    assigned = rows(
        key_store.assign(ACCOUNT, incremental_df, "id", resolver_spy), "id", "sk", "via"
    )
    assert assigned == [(3000, 7, "email"), (3001, 2001, "new")]
    assert max(shuffle_bytes) < 2000
