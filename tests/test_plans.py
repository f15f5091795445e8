"""Tests for query plan properties that matter at scale and for intermediate data storage."""

import re
import threading
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1, when

from entreposto import scratch
from entreposto.concurrency import shared_property, run_concurrently
from entreposto.jobs.listing import JOBS
from entreposto.operators.joins import lookup
from entreposto.operators.survivorship import get_top_n_per_group
from tests.support import configured, get_query_plan, rows


@pytest.mark.parametrize(
    "name",
    [
        "clean_customers",
        "staged_sales",
        "review_polarity",
        "frequent_terms",
        "calendar_rollup",
    ],
)
def test_reports_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, source_dir, name
):
    plan = get_query_plan(JOBS[name](spark, source_dir))
    for forbidden in ("Python", "Cartesian", "NestedLoop", "SinglePartition"):
        assert forbidden not in plan


def test_no_broadcast_when_auto_broadcast_is_disabled(spark, source_dir):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in get_query_plan(
            JOBS["sales_reviews_drill_across"](spark, source_dir)
        )


def test_unused_text_columns_are_pruned(spark, source_dir):
    assert "review:string" not in get_query_plan(
        JOBS["late_arrival_report"](spark, source_dir)
    )
    assert "produtos_nome" not in get_query_plan(
        JOBS["channel_comparison"](spark, source_dir)
    )


def test_skew_join_optimization_applies_between_two_aggregations(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    facts_df = spark.range(0, 60_000, 1, 8).select(
        key, sha1(col("id").cast("string")).alias("x")
    )
    joined_df = (
        lookup(facts_df, facts_df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("x").alias("x"), F.sum("count").alias("pairs"))
    )
    hot_key_df = joined_df.filter(col("pairs") > 1)
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, skew_conf):
        assert [row["pairs"] for row in hot_key_df.collect()] == [20_000**2]
    assert "skew=true" in get_query_plan(hot_key_df)


def test_top_n_limit_is_applied_before_shuffle(spark):
    df = spark.range(100).withColumn("parity", col("id") % 2)
    assert "3, Partial" in get_query_plan(
        get_top_n_per_group(df, ["parity"], [col("id")], 3, "place")
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_temporary_steps_cleanup_preserves_other_tables(spark, shop):
    existing_df = scratch.materialize(spark.range(3))
    sources = shop.replacing(produtos=lambda: scratch.materialize(shop["produtos"]))
    with scratch.temporary_steps(spark):
        temp_df, _ = run_concurrently(
            spark, lambda: scratch.materialize(existing_df), lambda: sources["produtos"]
        )
        files = [Path(urlparse(uri).path) for uri in temp_df.inputFiles()]
        assert files and all(map(Path.exists, files))
    assert not any(map(Path.exists, files))
    assert (existing_df.count(), sources["produtos"].count()) == (3, 2)


def test_cluster_without_checkpoint_dir_never_falls_back_to_local_dir():
    def resolve_scratch_dir(master, warehouse_dir):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        conf = {
            "spark.sql.warehouse.dir": warehouse_dir,
            "spark.local.dir": "/disk1,/disk2",
        }
        return scratch.get_shared_folder(
            SimpleNamespace(conf=conf, sparkContext=context)
        )

    assert resolve_scratch_dir("local[4]", "file:/tables") == "/disk1"
    assert resolve_scratch_dir("yarn", "hdfs://nodes/tables") == "hdfs://nodes/tables"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_scratch_dir("yarn", "file:/tables")


def test_shared_property_is_computed_once_across_threads(spark):
    barrier = threading.Barrier(4)

    class Model:
        @shared_property
        def part(self):
            return scratch.materialize(spark.range(1))

    def read_property():
        barrier.wait()
        return shared_model.part

    shared_model = Model()
    assert len(set(map(id, run_concurrently(spark, *[read_property] * 4)))) == 1
