"""Risk scoring for order cancellations and returns."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    log,
    when,
)

from starloom.functions.measures import zero_if_null
from starloom.operators.joins import broadcast_if_small
from starloom.schema import LOST_STATUSES
from starloom.star import Star
from starloom.storage.scratch import checkpoint

# Pseudo-count of orders that smooths each country's loss rate towards the overall rate.
PRIOR_ORDERS = 50
# A ratio of price to list price outside this range is treated as a typo, not a discount.
PLAUSIBLE_PRICE_RATIO_RANGE = (0.3, 1.5)


def score_latest_orders(star: Star) -> DataFrame:
    """Return the predicted `risk` and actual `lost` outcome of each order in the latest year.

    A logistic regression is trained on earlier years, using order size, discount and the country's
    historical loss rate. Features exclude the status and the sign of values to avoid target leakage.
    """
    orders = checkpoint(_build_order_features(star))
    latest_year = lit(orders.agg(F.max("anio")).first()[0])
    train_df = orders.filter(col("anio") < latest_year)
    scoring_df = orders.filter(col("anio") == latest_year)
    loss_rate = train_df.agg(zero_if_null(avg("label"))).first()[0]
    if loss_rate in (0, 1):
        return scoring_df.select(
            "ordernumber", "lost", lit(float(loss_rate)).alias("risk")
        )

    smoothed_rate = (F.sum("label") + PRIOR_ORDERS * loss_rate) / (
        count("*") + PRIOR_ORDERS
    )
    country_rates = broadcast_if_small(
        train_df.groupBy("pais_key").agg(smoothed_rate.alias("country_rate"))
    )
    log_country_rate = log(coalesce("country_rate", lit(loss_rate)))
    features = array_to_vector(array("lines", "quantity", "discount", log_country_rate))

    def with_features(df: DataFrame) -> DataFrame:
        return df.join(country_rates, "pais_key", "left").withColumn(
            "features", features
        )

    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(with_features(train_df))
    risk = vector_to_array(col("probability"))[1].alias("risk")
    return model.transform(with_features(scoring_df)).select(
        "ordernumber", "lost", risk
    )


def _build_order_features(star: Star) -> DataFrame:
    price_ratio = expr("try_divide(double(priceeach), double(msrp))")
    return (
        star.facts.join(star.dates, "fecha_key")
        .join(star.products, "producto_key", "left")
        .groupBy("ordernumber")
        .agg(
            F.min("anio").alias("anio"),
            F.min("pais_key").alias("pais_key"),
            (count_if(col("status").isin(*LOST_STATUSES)) > 0).alias("lost"),
            log(count("*")).alias("lines"),
            expr("log1p(nvl(avg(abs(double(quantityordered))), 0)) AS quantity"),
            zero_if_null(
                avg(
                    when(
                        price_ratio.between(*PLAUSIBLE_PRICE_RATIO_RANGE),
                        1 - price_ratio,
                    )
                )
            ).alias("discount"),
        )
        .withColumn("label", col("lost").cast("double"))
    )
