"""The six dashboards. They read from the loaded warehouse, so they only cover accepted rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, split

from entreposto.functions.text import LABEL_SEPARATOR, NEGATIVE_EMOTIONS, NOT_AVAILABLE
from entreposto.marts import reviews, sales
from entreposto.operators.frames import union_by_name
from entreposto.operators.joins import lookup
from entreposto.operators.sentiment import TERMS
from entreposto.warehouse import model
from entreposto.warehouse.model import ReadTable

# Represents amounts and counts exactly, and ratios and means to ten decimal places.
_METRIC_TYPE = "decimal(38,10)"


@dataclass(frozen=True)
class Dashboard:
    """A report over the warehouse tables, with one row per combination of the ``by`` columns."""

    by: tuple[str, ...]
    build: Callable[[ReadTable], DataFrame]


def _build_zone_dashboard(read: ReadTable) -> DataFrame:
    return sales.aggregate_by_zone(read(model.SALES), read(model.ZONES))


def _build_age_dashboard(read: ReadTable) -> DataFrame:
    return sales.aggregate_by_age_band(read(model.SALES), read(model.CUSTOMERS))


def _build_channel_dashboard(read: ReadTable) -> DataFrame:
    return sales.aggregate_by_channel(sales.with_totals(read(model.SALES)))


def _build_terms_dashboard(read: ReadTable) -> DataFrame:
    feedback_with_terms = read(model.FEEDBACK).filter(
        col("top3termos") != NOT_AVAILABLE
    )
    reviews_df = read(model.REVIEWS).join(feedback_with_terms, "feedback_id")
    reviews_df = lookup(reviews_df, read(model.PRODUCTS), "produto_id")
    return reviews.frequent_terms(
        reviews_df.withColumn(TERMS, split("top3termos", LABEL_SEPARATOR))
    )


def _build_emotion_dashboard(read: ReadTable) -> DataFrame:
    """Compute emotion shares for negative reviews.

    Filters on the label because a slightly negative polarity is stored as 0.00.
    """
    negative_feedback = read(model.FEEDBACK).filter(
        col("top3emocoes").isin(*NEGATIVE_EMOTIONS)
    )
    negative_reviews = read(model.REVIEWS).join(negative_feedback, "feedback_id")
    return reviews.compute_emotion_shares(negative_reviews, col("top3emocoes"))


def _build_sentiment_dashboard(read: ReadTable) -> DataFrame:
    return reviews.compute_polarity_trend(read(model.REVIEWS))


DASHBOARDS = {
    "zonas": Dashboard(("distrito",), _build_zone_dashboard),
    "idades": Dashboard(("faixa",), _build_age_dashboard),
    "canais": Dashboard(("mes",), _build_channel_dashboard),
    "termos": Dashboard(("categoria", "termo"), _build_terms_dashboard),
    "emocoes": Dashboard(("emocao",), _build_emotion_dashboard),
    "sentimento": Dashboard(("mes",), _build_sentiment_dashboard),
}


def compute_dashboard_metrics(read: ReadTable) -> DataFrame:
    """Return all dashboard metrics in long format: ``(painel, grupo, medida, valor)``."""

    def unpivot_dashboard(name: str, dashboard: Dashboard) -> DataFrame:
        df = dashboard.build(read)
        group_key = concat_ws(
            " / ", *(col(column).cast("string") for column in dashboard.by)
        )
        measures = (
            col(column).cast(_METRIC_TYPE) for column in df.drop(*dashboard.by).columns
        )
        wide_df = df.select(
            lit(name).alias("painel"), group_key.alias("grupo"), *measures
        )
        return wide_df.unpivot(["painel", "grupo"], None, "medida", "valor")

    return union_by_name(
        unpivot_dashboard(name, dashboard) for name, dashboard in DASHBOARDS.items()
    )
