"""Tests that compare approximate aggregates with exact results."""

from collections import Counter, defaultdict

import pytest

from entreposto.jobs import audits, review_reports, sales_reports
from entreposto.statements import build_statement
from tests.support import connect_duckdb, rows, run_reference_sql


def test_approx_distinct_buyers_within_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir / "sf0.1").execute(f"""
        SELECT categoria, periodo, count(*), count(DISTINCT cliente_id) FROM (
            SELECT coalesce(categoria, 'Sem Categoria') AS categoria, cliente_id, unnest(
                [strftime(data_venda, '%Y-%m'), strftime(data_venda, '%Y'), 'total']
            ) AS periodo
            FROM venda_produto JOIN vendas USING (venda_id)
            LEFT JOIN ({build_statement("catalogue_products")}) USING (produto_id)
        ) GROUP BY ALL ORDER BY ALL
    """)
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact.fetchall()
    ]
    assert (
        rows(sales_reports.approx_distinct_buyers(spark, str(data_dir / "sf0.1")))
        == expected
    )


@pytest.mark.parametrize("with_odd_rows", [True, False])
def test_approx_sale_value_quantiles_within_rank_error(
    spark, source_dir, data_dir, with_odd_rows
):
    input_dir = source_dir if with_odd_rows else str(data_dir / "sf0.01")
    sale_totals = defaultdict(Counter)
    units = run_reference_sql(
        connect_duckdb(input_dir),
        "staged_sales",
        "fonte_id, year(data), venda_id, preco",
    )
    for channel, year, sale_id, price in units:
        sale_totals[channel, year][sale_id] += price
    actual = rows(sales_reports.approx_sale_value_quantiles(spark, input_dir))
    assert [row[:2] for row in actual] == sorted(sale_totals)
    for channel, year, count, *estimates in actual:
        values = sorted(sale_totals[channel, year].values())
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.25, 0.5, 0.9, 0.99), estimates):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_approx_frequent_terms_within_support_bounds(spark, source_dir, duck):
    counts = Counter(
        word for (word,) in run_reference_sql(duck, "review_terms", "word")
    )
    total = counts.total()
    actual = rows(review_reports.approx_frequent_terms(spark, source_dir))
    assert actual == [(term, counts[term], total) for term, *_ in actual]
    required, allowed = (
        {t for t in counts if counts[t] >= s * total} for s in (0.005, 0.004)
    )
    assert required and required <= {term for term, *_ in actual} <= allowed


def test_approx_source_profile_within_tolerance(spark, source_dir, duck):
    expected = []
    for name in ("clientes", "produtos", "reviews", "vendas_fisicas"):
        table = duck.table(name)
        for column in sorted(table.select_types(["VARCHAR"]).columns):
            values = [v for (v,) in table.select(column).fetchall()]
            non_null = [v for v in values if v is not None]
            placeholders = sum(
                v.strip().lower() in ("", "nan", "none", "n/a") for v in non_null
            )
            distinct = pytest.approx(len(set(non_null)), rel=0.05, abs=2)
            stats = (
                len(values),
                values.count(None),
                placeholders,
                max(map(len, non_null)),
                distinct,
            )
            expected.append((name, column, *stats))
    assert rows(audits.approx_source_profile(spark, source_dir)) == expected
