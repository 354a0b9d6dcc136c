"""Forecasting and prediction jobs that read a published star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.models import dealsize, forecast, order_risk, recommendations, segments
from starloom.sources.inputs import read_star


def forecast_productline_sales(spark: SparkSession, location: str) -> DataFrame:
    """Forecast 12 months of sales per product line, with a backtest on the last 12 months."""
    return forecast.forecast_by_productline(read_star(spark, location))


def impute_dealsize(spark: SparkSession, location: str) -> DataFrame:
    """Impute missing deal sizes with a model trained on order line measures."""
    return dealsize.predict_dealsize(read_star(spark, location))


def segment_customers(spark: SparkSession, location: str, count: int = 5) -> DataFrame:
    """Segment customers by purchasing behaviour."""
    return segments.segment_customers(read_star(spark, location), count)


def order_loss_risk(spark: SparkSession, location: str) -> DataFrame:
    """Score the latest year's orders by their risk of being cancelled or returned."""
    return order_risk.score_latest_orders(read_star(spark, location))


def recommend_products(spark: SparkSession, location: str, count: int = 5) -> DataFrame:
    """Recommend new products to each customer, evaluated against the latest year's purchases."""
    return recommendations.recommend(read_star(spark, location), count)
