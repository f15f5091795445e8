"""End-to-end load tests on a small shop dataset with hand-computed expected results."""

import re
from datetime import date
from decimal import Decimal

import pytest

from entreposto.jobs import facts, loads
from entreposto.sources.schemas import SCHEMAS
from entreposto.sources.tables import Sources
from tests.small_shop import ARRIVED_AT
from tests.support import create_df, rows

NEXT_WEEK = date(2024, 2, 8)


def append_source_rows(sources, **rows_by_table):
    tables = {
        name: sources[name].unionByName(
            create_df(sources.spark, SCHEMAS[name], new_rows)
        )
        for name, new_rows in rows_by_table.items()
    }
    return sources.replacing(**tables)


def test_slightly_negative_review_is_classified_as_negative(spark, shop_with):
    lexicon = [
        ("meh", Decimal("-0.01"), None, False, None),
        ("ok", Decimal(0), None, False, None),
    ]
    review = ("r5", "ana@example.com", 10, "2024-01-20", "meh ok ok", "3", ARRIVED_AT)
    input_dir = shop_with(polarity_lexicon=lexicon, reviews=[review])
    assert ("emocoes", "Tristeza", "reviews", 2) in rows(
        loads.warehouse_dashboards(spark, input_dir)
    )


def test_source_reader_handles_schema_drift(spark, tmp_path):
    drifted_df = create_df(
        spark, "ID int, `N.I.F. Cliente` bigint, `Extra` string", [(1, 505, "x")]
    )
    drifted_df.write.parquet(f"{tmp_path}/clientes.parquet")
    accounts_df = Sources.parquet(spark, str(tmp_path))["clientes"]
    assert rows(accounts_df, "cliente_id", "nif", "nome") == [(1, "505", "Sem Nome")]
