"""Deal size imputation for order lines where the source omitted it."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, expr, lit

from starloom.functions.measures import zero_if_null
from starloom.star import Star
from starloom.storage.scratch import checkpoint

DEAL_SIZES = ["Small", "Medium", "Large"]

# Measures go into log-scale bins 2% wide. The widest money type needs fewer than MAX_STEPS bins.
STEPS_PER_LOG = 50
MAX_STEPS = 2048


def predict_dealsize(star: Star) -> DataFrame:
    """Return the `predicted` deal size for unlabelled facts and, as a holdout, the latest year's.

    A decision tree is trained on the labelled facts of earlier years. Its input is their counts
    per feature bin, a few thousand rows regardless of the size of the star, so training needs no
    sampling and is deterministic.
    """
    label = zero_if_null(array_position(lit(DEAL_SIZES), col("dealsize"))) - 1
    facts = star.facts.join(star.dates, "fecha_key").select(
        "venta_key",
        "dealsize",
        "anio",
        _split_features().alias("steps"),
        label.alias("label"),
    )
    bin_counts = checkpoint(facts.groupBy("anio", "steps", "label").count())
    is_training = (col("anio") < bin_counts.agg(F.max("anio")).first()[0]) & (
        col("label") >= 0
    )
    features = {"features": array_to_vector(col("steps"))}
    train_df = bin_counts.filter(is_training)
    scoring_df = facts.filter(~is_training)
    if train_df.isEmpty():
        return scoring_df.select(
            "venta_key", "dealsize", lit("Medium").alias("predicted")
        )
    tree = DecisionTreeClassifier(
        weightCol="count", maxBins=MAX_STEPS, maxDepth=6, seed=0
    )
    model = tree.fit(train_df.withColumns(features))
    predicted = lit(DEAL_SIZES)[col("prediction").cast("int")].alias("predicted")
    return model.transform(scoring_df.withColumns(features)).select(
        "venta_key", "dealsize", predicted
    )


def _split_features() -> Column:
    """Build binned features from the line amount or, if it is unknown, the quantity or unit price.

    Returns have negative amounts and missing values appear as 0, so only nonzero absolute values
    are used.
    """
    amount = "coalesce(nullif(double(sales), 0), nullif(quantityordered * double(priceeach), 0))"
    fallbacks = (
        f"IF({amount} IS NULL, {name}, 0D)" for name in ("quantityordered", "priceeach")
    )
    bin_exprs = (
        f"least(rint(log1p(abs(nvl({measure}, 0))) * {STEPS_PER_LOG}), {MAX_STEPS - 1})"
        for measure in (amount, *fallbacks)
    )
    return array(*map(expr, bin_exprs))
