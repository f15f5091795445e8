"""The full dimensional model as DataFrames, built directly from the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame

from entreposto.concurrency import shared_property, run_concurrently
from entreposto.operators.frames import create_empty_df
from entreposto.operators.screening import Rejects, ValidationResult
from entreposto.plans import calendar, customers, products, reviews, sales, zones
from entreposto.plans.identities import Identities
from entreposto.scratch import materialize
from entreposto.sources.tables import Sources
from entreposto.warehouse import model
from entreposto.warehouse.store import Warehouse


class Constellation(Identities):
    """The dimensions and facts that a full load of ``sources`` would produce, with no date filter.

    Properties are built lazily and cached, so a job only computes what it uses. If given,
    ``warehouse`` provides and persists the surrogate keys for customers, zones and feedback;
    the caller is responsible for writing the tables themselves.
    """

    def __init__(self, sources: Sources, warehouse: Warehouse | None = None) -> None:
        super().__init__(sources, warehouse)
        self.warehouse = warehouse or Warehouse(sources.spark)

    @shared_property
    def account_records(self) -> DataFrame:
        return customers.clean_accounts(
            self.sources["clientes"], self.sources["geografia"]
        )

    @shared_property
    def buyer_records(self) -> DataFrame:
        return customers.clean_store_buyers(
            self.sources["vendas_fisicas"], self.sources["geografia"]
        )

    @shared_property
    def online_customers(self) -> ValidationResult:
        return customers.online_customers(self.accounts).materialized()

    @shared_property
    def store_customers(self) -> ValidationResult:
        return customers.store_customers(self.buyers).materialized()

    @shared_property
    def customers(self) -> DataFrame:
        spark = self.sources.spark
        inputs = run_concurrently(
            spark, lambda: self.online_customers, lambda: self.store_customers
        )
        return customers.build_customer_dimension(*inputs)

    @shared_property
    def cards(self) -> DataFrame:
        return customers.build_card_crosswalk(self.buyers, self.store_customers)

    @shared_property
    def store_catalogue(self) -> products.StoreCatalogue:
        return products.store_catalogue(self.sources["vendas_fisicas"])

    @shared_property
    def products(self) -> DataFrame:
        return products.build_product_dimension(
            self.sources["produtos"], self.store_catalogue.products
        )

    @shared_property
    def zones(self) -> DataFrame:
        zones.load_zones(self.warehouse, self.account_records, self.buyer_records)
        return self.warehouse.read(model.ZONES)

    @shared_property
    def dimensions(self) -> sales.Dimensions:
        tasks = lambda: self.customers, lambda: self.products, lambda: self.zones
        return sales.Dimensions(*run_concurrently(self.sources.spark, *tasks))

    @shared_property
    def calendar(self) -> DataFrame:
        return calendar.build_calendar_dimension(
            calendar.get_sale_dates(self.sources["vendas"]),
            calendar.parse_distinct_dates(self.sources["vendas_fisicas"]),
            calendar.parse_distinct_dates(self.sources["reviews"]),
        )

    @shared_property
    def feedback(self) -> DataFrame:
        """The feedback dimension, with each row's ``review_id`` and ``polaridade``."""
        features = reviews.extract_review_features(
            self.sources["reviews"], self.sources
        )
        return reviews.assign_feedback_keys(self.warehouse, features)

    @shared_property
    def review_scores(self) -> DataFrame:
        """The :attr:`feedback` columns that the facts need, avoiding the cost of ranking terms."""
        scored = reviews.compute_polarities(
            self.sources["reviews"], self.sources["polarity_lexicon"]
        )
        return reviews.assign_feedback_keys(self.warehouse, scored)

    @shared_property
    def online_sales(self) -> sales.OnlineSales:
        return sales.validate_online_sales(
            dimensions=self.dimensions,
            sales=self.sources["vendas"],
            items=self.sources["venda_produto"],
            accounts=self.accounts,
        )

    @shared_property
    def store_sales(self) -> sales.StoreSales:
        return sales.validate_store_sales(
            dimensions=self.dimensions,
            store_sales=self.sources["vendas_fisicas"],
            geography=self.sources["geografia"],
            cards=self.cards,
        )

    @shared_property
    def sales_facts(self) -> DataFrame:
        return self.online_sales.facts.unionByName(self.store_sales.facts)

    @shared_property
    def screened_reviews(self) -> ValidationResult:
        inputs = run_concurrently(
            self.sources.spark, lambda: self.authors, lambda: self.dimensions
        )
        return reviews.validate_review_facts(*inputs).materialized()

    @shared_property
    def review_facts(self) -> DataFrame:
        tasks = lambda: self.screened_reviews, lambda: self.review_scores
        return reviews.review_facts(*run_concurrently(self.sources.spark, *tasks))

    @property
    def review_rejects(self) -> Rejects:
        return reviews.get_fact_rejects(self.screened_reviews, self.sources["reviews"])

    @property
    def rejects(self) -> list[Rejects]:
        """The rejected records from all dimensions and facts."""
        product_rejects, online_rejects, store_rejects, review_rejects = (
            run_concurrently(
                self.sources.spark,
                lambda: self.store_catalogue.rejects,
                lambda: self.online_sales.rejects,
                lambda: self.store_sales.materialized().rejects,
                lambda: self.review_rejects,
            )
        )
        return [
            customers.get_online_rejects(self.online_customers),
            customers.get_store_rejects(self.store_customers),
            *product_rejects,
            online_rejects,
            *store_rejects,
            review_rejects,
        ]

    @shared_property
    def tables(self) -> dict[model.Table, DataFrame]:
        """Every table of the model, each computed once."""
        spark = self.sources.spark
        feedback, calendar_df, sales_facts, review_facts = run_concurrently(
            spark,
            lambda: self.feedback,
            lambda: materialize(self.calendar),
            lambda: materialize(self.sales_facts),
            lambda: materialize(
                reviews.review_facts(self.screened_reviews, self.feedback)
            ),
        )
        return {
            model.CUSTOMERS: self.customers,
            model.PRODUCTS: self.products,
            model.CALENDAR: calendar_df,
            model.ZONES: self.zones,
            model.FEEDBACK: feedback.select(*model.FEEDBACK.columns),
            model.SALES: sales_facts,
            model.REVIEWS: review_facts,
            model.CUSTOMER_HISTORY: create_empty_df(
                spark, model.CUSTOMER_HISTORY.schema
            ),
        }
