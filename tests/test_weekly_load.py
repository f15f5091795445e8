"""Compare two weekly loads with the initial-load reference SQL, extended one record at a time."""

from collections import Counter
from datetime import date

from entreposto.jobs.loads import (
    incremental_load,
    run_reject_files,
    warehouse_gap_audit,
)
from entreposto.statements import build_statement
from entreposto.warehouse import model
from entreposto.warehouse.quarantine import QUARANTINE
from tests.support import rows, run_reference_sql

FIRST = date(2025, 12, 25)
SECOND = date(2026, 1, 1)

# Tables persisted by the first load and appended to by the second.
PERSISTED_TABLES = (
    "resolve_identity_online",
    "resolve_identity_reviews",
    "dim_customer",
    "dim_product",
    "dim_zone",
    "dim_calendar",
    "dim_feedback",
    "fact_sales_online",
    "fact_sales_store",
    "fact_reviews",
)


def extract_increment(
    duck, source_dir, as_of, sales_watermark, review_watermark, undated
):
    """Filter the source tables to the rows extracted by a load for ``as_of``."""
    for table in ("clientes", "vendas", "reviews"):
        arrived_sql = (
            f"FROM '{source_dir}/{table}.parquet' WHERE chegada < DATE '{as_of}'"
        )
        duck.execute(f"CREATE OR REPLACE TABLE {table} AS {arrived_sql}")
    duck.execute(
        "DELETE FROM vendas WHERE data_venda <= ? OR data_venda >= ?",
        [sales_watermark, as_of],
    )
    duck.execute(
        f"DELETE FROM reviews WHERE review_id NOT IN (SELECT review_id "
        f"FROM ({build_statement('typed_reviews')}) WHERE coalesce(data > ? AND data < ?, ?))",
        [review_watermark, as_of, undated],
    )


def run_reference_incremental_load(duck, resolver):
    def build_subquery(name):
        return f"({build_statement(name, given=PERSISTED_TABLES)})"

    new_accounts = duck.execute(
        f"SELECT origem_id, nif_key, email_key FROM {build_subquery('customer_records')} ANTI JOIN "
        "resolve_identity_online ON cliente_id = origem_id WHERE fonte_id = 0 ORDER BY 1"
    ).fetchall()
    for account_id, *match_keys in new_accounts:
        resolved_row = [account_id, *resolver.resolve(*match_keys, always_learn=True)]
        duck.execute(
            "INSERT INTO resolve_identity_online VALUES (?, ?, ?)", resolved_row
        )
    duck.execute("DELETE FROM resolve_identity_reviews")
    for review_id, email in run_reference_sql(
        duck, "typed_reviews", "review_id, email"
    ):
        resolved_row = [review_id, *resolver.resolve(None, email, always_learn=False)]
        duck.execute(
            "INSERT INTO resolve_identity_reviews VALUES (?, ?, ?, NULL)", resolved_row
        )
    duck.execute(f"""
        INSERT INTO dim_customer
        FROM {build_subquery("dim_customer_online")} ANTI JOIN dim_customer USING (cliente_id);
        INSERT INTO dim_calendar FROM {build_subquery("dim_calendar")} ANTI JOIN dim_calendar USING (data);
        INSERT INTO dim_zone SELECT * REPLACE (
            (SELECT max(zona_id) FROM dim_zone) + rank() OVER (ORDER BY zona_id) AS zona_id
        ) FROM {build_subquery("dim_zone")} ANTI JOIN dim_zone USING (distrito);
        INSERT INTO dim_feedback SELECT * REPLACE (
            (SELECT count(*) FROM dim_feedback) + rank() OVER (ORDER BY review_id) AS feedback_id
        ) FROM {build_subquery("dim_feedback")} ANTI JOIN dim_feedback USING (review_id);
        INSERT INTO fact_sales_online FROM {build_subquery("fact_sales_online")};
        INSERT INTO fact_reviews SELECT fact.* REPLACE (kept.feedback_id AS feedback_id)
        FROM {build_subquery("fact_reviews")} fact JOIN {build_subquery("dim_feedback")} USING (feedback_id)
        JOIN dim_feedback kept USING (review_id)
    """)


def test_reject_files_and_gap_audit_account_for_rows_not_loaded(
    spark, source_dir, duck, warehouse
):
    exported_df = run_reject_files(spark, source_dir, warehouse.folder.path)
    exported = rows(exported_df, "execucao", *QUARANTINE.key)
    quarantined = rows(warehouse.read(QUARANTINE), *QUARANTINE.key)
    assert len(set(exported)) == len(exported) and {row[1:] for row in exported} == set(
        quarantined
    )

    paths_before_audit = warehouse.folder.glob("*/*")
    gaps = Counter(
        rows(warehouse_gap_audit(spark, source_dir, warehouse.folder.path), "origem")
    )
    units = rows(warehouse.read(model.SALES).filter("fonte_id = 0"), "quantidade")
    items = duck.sql("FROM venda_produto SEMI JOIN vendas USING (venda_id)")
    assert gaps["vendas",] + sum(count for (count,) in units) == len(items)
    assert gaps["reviews",] + warehouse.read(model.REVIEWS).count() == len(
        duck.table("reviews")
    )
    assert warehouse.folder.glob("*/*") == paths_before_audit

    extract_increment(
        duck, source_dir, FIRST, date(1900, 1, 1), date(1900, 1, 1), undated=True
    )
    first_load_rejects = [row[1:] for row in exported if row[0] == 1]
    assert first_load_rejects == run_reference_sql(
        duck, "quarantine_export", ", ".join(QUARANTINE.key)
    )
