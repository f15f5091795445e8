"""Compare each streaming job's final result with its reference SQL.

Rows are assigned to batches at random, so many arrive late. The job is restarted after each
batch arrives, and fails once just before committing a batch, so that batch is replayed.
"""

import random
from contextlib import suppress
from datetime import datetime
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from entreposto.sources.schemas import SCHEMAS
from entreposto.streaming import customers, load, revenue, reviews, store
from entreposto.streaming.inbox import FileStreamSource
from entreposto.warehouse import model
from entreposto.warehouse.quarantine import QUARANTINE
from entreposto.warehouse.store import Warehouse
from tests.support import (
    assert_matches_reference_sql,
    create_df,
    rows,
    run_reference_sql,
)

NUM_BATCHES = 2


@pytest.fixture
def deliver(source_dir, tmp_path):
    def write_batch(table, batch_id):
        source = pq.read_table(f"{source_dir}/{table}.parquet")
        assignments = random.Random(table).choices(range(NUM_BATCHES), k=len(source))
        (tmp_path / table).mkdir(exist_ok=True)
        batch = source.filter([assigned_id == batch_id for assigned_id in assignments])
        pq.write_table(batch, tmp_path / table / f"{batch_id}.parquet")

    return write_batch


@pytest.fixture
def replay(spark, deliver, tmp_path, monkeypatch):
    original_commit = Warehouse._commit

    def fail_before_final_commit(warehouse, table, write):
        if table in (model.SALES, model.REVIEWS, reviews.SCORED_REVIEWS):
            raise BrokenPipeError("the power went off")
        original_commit(warehouse, table, write)

    def run_with_replay(job, *tables):
        def start_job():
            job(*(FileStreamSource(spark, str(tmp_path), table) for table in tables))

        for table in tables:
            deliver(table, 0)
        start_job()
        for table in tables:
            deliver(table, 1)
        with monkeypatch.context() as patch, suppress(BrokenPipeError):
            patch.setattr(Warehouse, "_commit", fail_before_final_commit)
            start_job()
        # Delete the second batch's commit log entry so Spark treats it as incomplete.
        commit_files = list(tmp_path.glob("warehouse/fluxos/*/checkpoint/commits/*1*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        start_job()

    return run_with_replay


def test_file_source_loads_each_batch_exactly_once(
    spark, warehouse, deliver, tmp_path, duck
):
    target = model.Table("numbers", "venda_id bigint")
    files = []

    def append_batch(batch_df, batch_name):
        files.extend(batch_df.inputFiles())
        warehouse.append(target, batch_df, batch_name)

    for batch_id in range(NUM_BATCHES):
        deliver("vendas", batch_id)
    for _ in range(2):
        FileStreamSource(spark, str(tmp_path), "vendas", files_per_batch=1).load_into(
            warehouse, target, append_batch
        )
    batch_names = warehouse.batches(target)
    assert len(batch_names) == NUM_BATCHES and batch_names == sorted(set(batch_names))
    assert sorted(files) == sorted(path.as_uri() for path in tmp_path.glob("vendas/*"))
    assert warehouse.read(target).count() == len(duck.table("vendas"))


def test_weekly_revenue(sources, warehouse, duck, replay):
    replay(
        partial(revenue.track_weekly_revenue, sources, warehouse),
        "vendas",
        "venda_produto",
    )
    assert_matches_reference_sql(
        revenue.WEEKLY_REVENUE.read(warehouse), duck, "weekly_online_revenue"
    )

    checkpoint = warehouse.folder / "fluxos/receita_libertada/checkpoint"
    state_df = sources.spark.read.format("statestore").load(checkpoint)
    buckets = (payload for (payload,) in rows(state_df, "value.groupState.rows"))
    buffered = pa.concat_tables(
        pa.ipc.open_stream(payload).read_all() for payload in buckets
    )
    priced_items_sql = "FROM venda_produto JOIN produtos USING (produto_id)"
    orphans_sql = f"{priced_items_sql} ANTI JOIN vendas USING (venda_id)"
    assert (
        sum(buffered["unidades"].drop_null().to_pylist())
        == len(duck.sql(orphans_sql))
        > 0
    )


def test_review_scoring(sources, warehouse, duck, replay):
    replay(partial(reviews.score_reviews, sources, warehouse), "reviews")
    valid_reviews = run_reference_sql(duck, "staged_reviews", "* EXCLUDE (email)")
    polarity = dict(run_reference_sql(duck, "review_scores", "review_id, stored"))
    labels = {row[1]: row[2:] for row in run_reference_sql(duck, "dim_feedback")}
    scored_df = warehouse.read(reviews.SCORED_REVIEWS)
    expected = [(*row, polarity[row[0]], *labels[row[0]]) for row in valid_reviews]
    assert rows(scored_df.drop("feedback_id")) == expected
    assert rows(scored_df, "feedback_id") == list(zip(range(1, len(valid_reviews) + 1)))
    assert warehouse.read(QUARANTINE).count() == len(polarity) - len(valid_reviews)


def test_negative_review_alerts(warehouse, duck, replay):
    replay(partial(reviews.watch_negative_reviews, warehouse), "reviews")
    assert_matches_reference_sql(
        reviews.alerts(warehouse), duck, "negative_review_periods"
    )


def test_positive_reviews_retract_alert(shop, warehouse, tmp_path):
    def add_reviews_and_get_alerts(count, rating):
        reviews_df = shop.spark.range(count).selectExpr(
            "uuid() AS review_id",
            "1L AS id_produto",
            "'2024-1-3' AS data",
            f"'{rating}' AS rating",
        )
        reviews_df.write.parquet(str(tmp_path / "reviews"), mode="append")
        reviews.watch_negative_reviews(
            warehouse, FileStreamSource(shop.spark, str(tmp_path), "reviews")
        )
        return rows(reviews.alerts(warehouse), "reviews", "negativas")

    assert add_reviews_and_get_alerts(2, rating=1) == [(2, 2)] * 4
    assert add_reviews_and_get_alerts(3, rating=5) == []


def test_account_upserts(sources, warehouse, duck, replay):
    replay(
        partial(customers.upsert_accounts, sources, warehouse), "clientes_alteracoes"
    )
    assert_matches_reference_sql(
        customers.current_accounts(warehouse), duck, "current_accounts"
    )
    invalid_edits = duck.table("clientes_alteracoes").filter(
        "cliente_id IS NULL OR alterado_em IS NULL"
    )
    assert customers.REJECTED_EDITS.read(warehouse).count() == len(
        invalid_edits.distinct()
    )


def test_extreme_values_round_trip_through_state_store(shop, warehouse, tmp_path):
    edits = [
        (2**62 + 1, 2**63 - 1, datetime(9999, 1, 1, 0, 0, 0, 1), None, "é", "", None),
        (7, 2**63 - 2, datetime(1600, 1, 1), "1", None, None, None),
    ]
    edits_df = create_df(shop.spark, SCHEMAS["clientes_alteracoes"], edits)
    edits_df.write.parquet(str(tmp_path / "clientes_alteracoes"))
    stream_source = FileStreamSource(shop.spark, str(tmp_path), "clientes_alteracoes")
    customers.upsert_accounts(shop, warehouse, stream_source)
    updated_df = customers.current_accounts(warehouse).dropna(subset=["alteracao_id"])
    assert rows(updated_df, *edits_df.columns) == sorted(edits)


def test_store_validation(sources, warehouse, duck, replay):
    replay(partial(store.validate_store_sales, sources, warehouse), "vendas_fisicas")
    assert_matches_reference_sql(
        store.STORE_COUNTS.read(warehouse), duck, "store_validation_counts"
    )
    counts_sql = "sum(distintas) FILTER (estado = 'accepted'), sum(distintas)"
    [(accepted_count, distinct_count)] = run_reference_sql(
        duck, "store_validation_counts", counts_sql
    )
    assert store.accepted_sales(warehouse).count() == accepted_count
    assert (
        store.REJECTED_STORE_SALES.read(warehouse).count()
        == distinct_count - accepted_count
    )


def test_deduplication_keeps_first_arrival_and_materializes_only_duplicates(
    spark, tmp_path
):
    unique_rows = [(key, 5, "only") for key in range(2, 500)]
    duplicates = [
        (key, *arrival)
        for key in (1, None)
        for arrival in [(7, "late"), (3, "first")] * 2
    ]
    create_df(
        spark, "id bigint, chegada int, note string", unique_rows + duplicates
    ).write.parquet(input_dir := str(tmp_path / "arrivals"))
    deduplicated_df = load._deduplicate_arrivals(spark.read.parquet(input_dir), "id")
    assert rows(deduplicated_df) == [(None, 3, "first"), (1, 3, "first"), *unique_rows]
    materialized_files = [
        path for path in deduplicated_df.inputFiles() if input_dir not in path
    ]
    assert spark.read.parquet(*materialized_files).count() <= len(duplicates)
