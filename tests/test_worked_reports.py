"""Compare sales reports and audits on the small shop dataset with hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from entreposto.jobs.listing import JOBS
from tests.small_shop import ARRIVED_AT
from tests.support import assert_same_rows, sort_rows, rows

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
EXPECTED_REVENUE = 3106.67
# Each product's hierarchy labels, revenue and units, across both channels.
EXPECTED_PRODUCT_SALES = [
    (("PC", "Portable", "Acme"), 2999.97, 3),
    (("Sem Categoria", "Sem Subcategoria", "Desconhecida"), 96.7, 5),
    (("IO", "USB", "Zed"), 10.0, 2),
]


def january(day):
    return date(2024, 1, day)


EXPECTED_REPORTS = {
    "sales_by_zone": [
        ("Braga", 1076.79, 5, 2, 1),
        ("Porto", 19.9, 1, 1, 1),
        ("Santarém", 5.0, 1, 1, 1),
        ("Setúbal", 999.99, 1, 1, 1),
    ],
    "sales_by_age_band": [("25-34", 1101.69, 7, 4, 2), ("35-44", 999.99, 1, 1, 1)],
    "channel_comparison": [
        (JANUARY, 2059.68, 47.0, 5, 4, 3, 3, 686.56, 47 / 3),
        (FEBRUARY, 999.99, 0.0, 1, 0, 1, 0, 999.99, None),
    ],
    "calendar_rollup": [
        ("date", "2024-01-13", 37.0, 2, 1),
        ("date", "2024-01-14", 10.0, 2, 2),
        ("date", "2024-01-15", 1039.79, 3, 1),
        ("date", "2024-01-16", 1019.89, 2, 2),
        ("date", "2024-02-01", 999.99, 1, 1),
        ("month", "2024-01", 2106.68, 9, 6),
        ("month", "2024-02", 999.99, 1, 1),
        ("quarter", "2024-Q1", EXPECTED_REVENUE, 10, 7),
        ("year", "2024", EXPECTED_REVENUE, 10, 7),
        ("total", "total", EXPECTED_REVENUE, 10, 7),
    ],
    "product_hierarchy_rollup": [
        (0, "*", "*", "*", EXPECTED_REVENUE, 10, 3, None),
        *(
            (1, path[0], "*", "*", revenue, units, 1, revenue / EXPECTED_REVENUE)
            for path, revenue, units in EXPECTED_PRODUCT_SALES
        ),
        *(
            (2, *path[:2], "*", revenue, units, 1, 1.0)
            for path, revenue, units in EXPECTED_PRODUCT_SALES
        ),
        *(
            (3, *path, revenue, units, 1, 1.0)
            for path, revenue, units in EXPECTED_PRODUCT_SALES
        ),
    ],
    "top_products_by_zone": [
        ("Braga", 2024, 1, 10, 999.99, 1, 999.99 / 1076.79),
        ("Braga", 2024, 2, 20, 76.8, 4, 76.8 / 1076.79),
        ("Porto", 2024, 1, 20, 19.9, 1, 19.9 / 24.9),
        ("Porto", 2024, 2, 30, 5.0, 1, 5 / 24.9),
        ("Santarém", 2024, 1, 30, 5.0, 1, 1.0),
        ("Setúbal", 2024, 1, 10, 999.99, 1, 1.0),
    ],
    "weekly_zone_trend": [
        ("Braga", january(8), 37.0, 37.0, None),
        ("Braga", january(15), 1039.79, 538.395, None),
        ("Desconhecido", january(15), 999.99, 999.99, None),
        ("Porto", january(8), 5.0, 5.0, None),
        ("Porto", january(15), 19.9, 12.45, None),
        ("Santarém", january(8), 5.0, 5.0, None),
        ("Setúbal", january(29), 999.99, 999.99, None),
    ],
    "sales_reviews_drill_across": [
        (10, 2024, 2999.97, 3, 2, 4.0, 0.35),
        (20, 2024, 96.7, 5, 0, None, None),
        (30, 2024, 10.0, 2, 1, 4.0, -0.35),
    ],
    "store_price_gaps": [(20, 19.9, 2, 18.5, 18.5, 18.5, 2, -2.8)],
    "customer_profile": [
        (1, "Braga", "both", 2, 1, 1096.69, january(16), 1, 0.7, 5.0),
        (2, "Setúbal", "online", 1, 0, 999.99, FEBRUARY, 0, None, None),
        (4, "Desconhecido", "none", 0, 0, 0.0, None, 0, None, None),
        (5, "Santarém", "store", 0, 1, 5.0, january(14), 1, -0.35, 4.0),
    ],
    "cohort_retention": [(JANUARY, 0, 2, 1.0, 2059.68), (FEBRUARY, 0, 1, 1.0, 999.99)],
}

# Synthetic rows: an account with oversized fields, a late-arriving sale with an unknown customer
# and product, and orphaned rows.
INVALID_ROWS = {
    "clientes": [
        (
            7,
            "Zé",
            "3000000000",
            "z" * 46,
            date(1970, 1, 1),
            "M",
            "Faro",
            None,
            ARRIVED_AT,
        )
    ],
    "vendas": [
        (104, date(2023, 12, 20), Decimal(5), 99, ARRIVED_AT),
        (105, january(16), Decimal(5), 1, ARRIVED_AT),
    ],
    "venda_produto": [(7, 104, 77), (8, 104, 77), (9, 999, 10)],
}
EXPECTED_AUDITS = {
    "load_reconciliation": [
        ("online_customers", 7, 0, 1, 6, 4),
        ("online_items", 9, 1, 3, 5, 4),
        ("store_rows", 4, 0, 1, 3, 4),
        ("store_items", 4, 0, 1, 3, 2),
        ("reviews", 4, 0, 2, 2, 2),
    ],
    "warehouse_constraint_audit": [
        ("dimcliente", "length", "email", "5", 1),
        ("dimcliente", "range", "nif", "5", 1),
    ],
    "source_constraint_audit": [
        ("clientes", "7", "too_long"),
        ("reviews", "r2", "unknown_product"),
        ("venda_produto", "7", "unknown_product"),
        ("venda_produto", "8", "unknown_product"),
        ("venda_produto", "9", "unknown_sale"),
        ("vendas", "104", "unknown_customer"),
        ("vendas", "105", "no_items"),
    ],
    "late_arrival_report": [
        ("reviews", JANUARY, 4, 0, 0, -19),
        ("vendas", JANUARY, 6, 1, 1, 12),
    ],
    "sale_item_collapse": [
        (100, january(15), 10, 3, 999.99, 1960.18),
        (101, january(16), 20, 1, 19.9, 0.0),
        (102, january(16), 10, 1, 999.99, 0.0),
        (103, FEBRUARY, 10, 1, 999.99, 0.0),
        (104, date(2023, 12, 20), 77, 2, None, None),
    ],
    "missing_product_sample": [(1, 77, 2, 1, 2)],
    "sale_total_reconciliation": [
        (date(2023, 12, 1), "unknown_product", 1, 5.0, 0.0),
        (JANUARY, "equal", 3, 2059.68, 2059.68),
        (JANUARY, "no_items", 1, 5.0, 0.0),
        (FEBRUARY, "equal", 1, 999.99, 999.99),
    ],
}


def assert_report_rows(df, expected):
    decimal_cols = (name for name, dtype in df.dtypes if dtype.startswith("decimal"))
    actual_df = df.withColumns(
        {name: col(name).cast("double") for name in decimal_cols}
    )
    assert_same_rows(rows(actual_df), sort_rows(expected))


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report(spark, shop_dir, name):
    assert_report_rows(JOBS[name](spark, shop_dir), EXPECTED_REPORTS[name])


@pytest.mark.parametrize("name", EXPECTED_AUDITS)
def test_audit(spark, shop_with, name):
    assert_report_rows(
        JOBS[name](spark, shop_with(**INVALID_ROWS)), EXPECTED_AUDITS[name]
    )


def test_basket_pairs(spark, shop_with):
    input_dir = shop_with(venda_produto=[(7, 101, 10), (8, 102, 20), (9, 104, 30)])
    assert_report_rows(
        JOBS["basket_pairs"](spark, input_dir), [(10, 20, 3, 4, 3, 3 * 5 / (4 * 3))]
    )
