"""Reports on sales, products and customers, computed from the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entreposto.marts import customers, estimates, products, sales
from entreposto.plans import store_items
from entreposto.plans.accepted_sales import build_accepted_sales
from entreposto.plans.constellation import Constellation
from entreposto.plans.identities import Identities
from entreposto.plans.reviews import score_reviews
from entreposto.plans.sold_units import SoldUnits, get_online_items_with_category
from entreposto.sources.tables import Sources
from entreposto.warehouse.store import Warehouse


def sales_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate revenue, units, sales and resolved customers by district across both channels."""
    return sales.aggregate_measures(
        build_accepted_sales(Sources.parquet(spark, source_dir)), "distrito"
    )


def sales_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate revenue, units, sales and resolved customers by buyer age at the time of sale."""
    return sales.aggregate_measures_by_age(
        build_accepted_sales(Sources.parquet(spark, source_dir))
    )


def channel_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare store and online channels on monthly revenue, units, sales and average sale value."""
    return sales.aggregate_by_channel(
        SoldUnits(Sources.parquet(spark, source_dir)).per_sale()
    )


def calendar_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up revenue, units and sales by date, month, quarter and year, with a grand total."""
    sold_units = SoldUnits(Sources.parquet(spark, source_dir))
    return sales.rollup_by_calendar(
        sold_units.per_online_sale(), sold_units.per_store_sale()
    )


def product_hierarchy_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up sales by category, subcategory and brand, with subtotals and shares."""
    sources = Sources.parquet(spark, source_dir)
    product_dim = Constellation(sources).products
    return sales.rollup_by_product_hierarchy(SoldUnits(sources).per_unit(), product_dim)


def top_products_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top five products by revenue for each district and year."""
    sold_units = SoldUnits(Sources.parquet(spark, source_dir), located=True)
    return sales.get_top_products(sold_units.per_unit())


def weekly_zone_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute weekly revenue per district, with a four-week moving average and prior-year value."""
    sold_units = SoldUnits(Sources.parquet(spark, source_dir), located=True)
    return sales.compute_weekly_trend(sold_units.per_sale())


def sales_reviews_drill_across(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combine sales and review measures per product and year."""
    sources = Sources.parquet(spark, source_dir)
    scored = score_reviews(sources, "produto_id", "data", "estrelas")
    return products.aggregate_sales_and_reviews(SoldUnits(sources).per_unit(), scored)


def store_price_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare prices paid in stores with the online catalogue price for each product."""
    sources = Sources.parquet(spark, source_dir)
    validated = store_items.validate_lists(sources["vendas_fisicas"])
    return products.compute_price_differences(
        store_items.explode_items(validated, keep=[]).accepted, sources["produtos"]
    )


def basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find pairs of products bought together online, with their lift."""
    return products.find_co_purchased_products(
        Sources.parquet(spark, source_dir)["venda_produto"]
    )


def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a profile per resolved customer from both channels' purchases and review sentiment."""
    model = Constellation(Sources.parquet(spark, source_dir))
    review_facts = model.review_facts
    return customers.build_profiles(
        model.dimensions.customers, model.sales_facts, review_facts
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count resolved online customers who buy again in each month after their first purchase."""
    sources = Sources.parquet(spark, source_dir)
    customer_keys = Identities(sources).accounts.withColumnRenamed(
        "origem_id", "cliente_id"
    )
    return customers.cohort_retention(sources["vendas"], customer_keys)


def approx_distinct_buyers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate online buyers per category by month, year and overall, from stored sketches."""
    items = get_online_items_with_category(Sources.parquet(spark, source_dir))
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.upsert(estimates.BUYER_SUMMARIES, estimates.build_buyer_summaries(items))
    return estimates.estimate_distinct_buyers(warehouse.read(estimates.BUYER_SUMMARIES))


def approx_sale_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate sale value percentiles per channel and year."""
    sold_units = SoldUnits(Sources.parquet(spark, source_dir))
    return estimates.estimate_sale_value_quantiles(
        sold_units.per_online_sale(), sold_units.per_store_sale()
    )
