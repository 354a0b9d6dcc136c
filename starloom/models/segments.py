"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from starloom.reports.customers import aggregate_customer_totals, with_recency
from starloom.star import Star
from starloom.storage.scratch import checkpoint

RFM_FEATURES = ("recency_days", "orders", "total_sales")


def segment_customers(star: Star, num_segments: int = 5) -> DataFrame:
    """Assign each customer a `segment` using k-means on standardised, log-transformed RFM features.

    The model is fitted to all distinct points, each weighted by its customer count. Every customer
    is then assigned to the nearest centroid.
    """
    customers = with_recency(aggregate_customer_totals(star)).select(
        "cliente_id", *RFM_FEATURES
    )
    log_features = {
        f"{name}_axis": log1p(greatest(name, lit(0))) for name in RFM_FEATURES
    }
    stats = customers.agg(
        *(struct(avg(column), stddev_pop(column)) for column in log_features.values())
    )
    scaled_features = {
        name: (column - mean) / stddev
        for (name, column), (mean, stddev) in zip(log_features.items(), stats.first())
        if stddev
    }
    if not scaled_features:
        return customers.withColumn("segment", lit(1))

    points = customers.withColumns(scaled_features)
    features = {"features": array_to_vector(array(*scaled_features))}
    weighted_points = points.groupBy(*scaled_features).agg(count("*").alias("weight"))
    k_means = KMeans(k=num_segments, weightCol="weight", maxIter=100, tol=0.005, seed=0)
    model = k_means.fit(checkpoint(weighted_points.withColumns(features)))
    return model.transform(points.withColumns(features)).select(
        *customers.columns, (col("prediction") + 1).alias("segment")
    )
