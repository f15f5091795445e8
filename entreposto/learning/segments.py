"""RFM (recency, frequency, monetary value) customer segmentation with k-means."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from entreposto.functions.numbers import total
from entreposto.scratch import materialize
from entreposto.warehouse.model import Table

SEGMENTS = Table(
    "segmentos",
    "segmento int, clientes bigint, centro array<double>, recencia_media double, "
    "vendas_media double, valor_medio double",
    key=("segmento",),
)


def buyer_activity(sales: DataFrame, as_of: date) -> DataFrame:
    """Return each buyer's days since the last sale, number of sales and total sales value."""
    return sales.groupBy("cliente_id").agg(
        datediff(lit(as_of), F.max("data_venda")).alias("recencia"),
        count("*").alias("vendas"),
        total("valor_total").alias("valor"),
    )


def segment_buyers(
    activity: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add each buyer's standardised features (``ponto``) and zero-based cluster (``segmento``).

    Frequency and value are log-transformed so that a single reseller does not form its own cluster.
    """
    activity = materialize(activity)
    features = [
        F.col("recencia").cast("double"),
        log1p("vendas"),
        log1p(greatest(F.col("valor").cast("double"), lit(0.0))),
    ]
    feature_stats = activity.agg(
        *(
            struct(avg(col), stddev_pop(col), F.max(col) > F.min(col))
            for col in features
        )
    ).first()
    scaled_features = array(
        *(
            (col - mean) / stddev if has_variance else lit(0.0)
            for col, (mean, stddev, has_variance) in zip(features, feature_stats)
        )
    )
    scaled_activity = activity.withColumn("ponto", scaled_features)
    if not any(has_variance for _, _, has_variance in feature_stats):
        return scaled_activity.withColumn("segmento", lit(0))
    vectors = scaled_activity.withColumn("features", array_to_vector(F.col("ponto")))
    k_means = KMeans(
        k=num_segments, predictionCol="segmento", maxIter=40, tol=0.01, seed=seed
    )
    return k_means.fit(vectors).transform(vectors).drop("features")


def describe_segments(buyers: DataFrame) -> DataFrame:
    """Return each segment's size, centroid and mean RFM values in their original units."""
    return buyers.groupBy("segmento").agg(
        count("*").alias("clientes"),
        array(*(avg(F.col("ponto")[axis]) for axis in range(3))).alias("centro"),
        avg("recencia").alias("recencia_media"),
        avg("vendas").alias("vendas_media"),
        avg(F.col("valor").cast("double")).alias("valor_medio"),
    )
