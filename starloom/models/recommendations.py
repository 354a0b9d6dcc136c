"""Product recommendations based on co-occurrence within orders.

The model is a set of association rules that link each product to all those appearing in enough of
its orders. A customer's candidates are the products associated with their purchases plus the best
sellers, so the cost scales with the number of purchases rather than customers times products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, rint

from starloom.operators.itemsets import find_frequent_itemsets
from starloom.operators.joins import broadcast_if_small
from starloom.operators.rows import estimate_partition_count, top_per_group, union_all
from starloom.operators.running import with_running_totals
from starloom.operators.skew import HotKeys
from starloom.reports.customers import get_customer_purchases
from starloom.star import Star
from starloom.storage.scratch import checkpoint

# Minimum support count and confidence of an association rule.
MIN_COOCCURRENCES = 3
MIN_CONFIDENCE = 0.03
# Smoothing term that shrinks the rule weights of rarely ordered products.
PRIOR_COOCCURRENCES = 30
# Overall popularity has the same weight as this many of the customer's own purchases.
POPULARITY_WEIGHT = 10

_CUSTOMER_PRODUCT_KEY = ["cliente_id", "producto_key"]
_RANKS_PER_ROW = 1024


def recommend(star: Star, count: int = 5) -> DataFrame:
    """Recommend `count` products per customer that they had not bought before the latest year.

    Training uses only earlier years, so `bought_later` is a valid holdout evaluation.
    """
    facts = get_customer_purchases(star)
    latest_year = lit(facts.agg(F.max("anio")).first()[0])
    history = facts.filter(col("anio") < latest_year)
    purchases = checkpoint(history.select(_CUSTOMER_PRODUCT_KEY).distinct())
    popularity = broadcast_if_small(_compute_popularity(purchases))
    rules = broadcast_if_small(
        _compute_cooccurrence_weights(history)
        .join(popularity, "producto_key")
        .drop("rank")
    )

    rule_candidates = purchases.toDF("cliente_id", "bought").join(rules, "bought")
    # For a customer with n purchased products, the top n + `count` include `count` new ones.
    best_sellers = (
        purchases.groupBy("cliente_id")
        .agg((F.count("*") + count).alias("last"))
        .selectExpr("*", f"explode(sequence(1L, last, {_RANKS_PER_ROW})) AS first")
        .selectExpr(
            "cliente_id",
            f"explode(sequence(first, least(first + {_RANKS_PER_ROW - 1}, last))) AS rank",
        )
        .join(popularity, "rank")
        .withColumn("weight", lit(0.0))
    )
    score = F.sum("weight") + F.max("popularity") * POPULARITY_WEIGHT
    score_inputs = union_all(
        [rule_candidates, best_sellers, purchases.withColumn("is_owned", lit(True))]
    )
    candidates = (
        _repartition_by_customer(score_inputs, purchases, rules, count)
        .groupBy(*_CUSTOMER_PRODUCT_KEY, "_salt")
        .agg(rint(score * 1e12).alias("score"), F.max("is_owned").alias("is_owned"))
        .filter("is_owned IS NULL")
    )
    recommendations = top_per_group(
        candidates, ["cliente_id"], ["score DESC", "producto_key"], count
    )
    holdout = (
        facts.filter(col("anio") == latest_year).groupBy(_CUSTOMER_PRODUCT_KEY).count()
    )
    return recommendations.join(holdout, _CUSTOMER_PRODUCT_KEY, "left").selectExpr(
        "cliente_id", "place", "producto_key", "count IS NOT NULL AS bought_later"
    )


def _repartition_by_customer(
    score_inputs: DataFrame, purchases: DataFrame, rules: DataFrame, count: int
) -> DataFrame:
    """Repartition `score_inputs` by customer, with a partition count based on its estimated size.

    Customers with too many rows for one partition are salted by product, using the `_salt` column.
    """
    rule_counts = rules.groupBy(col("bought").alias("producto_key")).agg(
        expr("count(*) AS n")
    )
    product_counts = (
        purchases.groupBy("producto_key")
        .count()
        .join(rule_counts, "producto_key", "left")
    )
    num_purchases, num_rule_candidates = product_counts.selectExpr(
        "nvl(sum(count), 0)", "nvl(sum(count * n), 0)"
    ).first()
    customer_counts = checkpoint(purchases.groupBy("cliente_id").count())
    estimated_rows = (
        num_rule_candidates + 2 * num_purchases + count * customer_counts.count()
    )
    hot_keys = HotKeys.from_counts(
        customer_counts, ["cliente_id"], weight=estimated_rows // max(num_purchases, 1)
    )
    num_partitions = estimate_partition_count(score_inputs.sparkSession, estimated_rows)
    return hot_keys.with_salt(score_inputs, ["producto_key"]).repartition(
        num_partitions, "cliente_id", "_salt"
    )


def _compute_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's `rank` by buyer count and its share of all purchases as `popularity`."""
    ranked = with_running_totals(
        purchases.groupBy("producto_key").count(),
        group=[],
        order=[desc("count"), "producto_key"],
        amounts={"rank": lit(1), "buyers": col("count")},
    )
    return ranked.selectExpr(
        "producto_key", "rank", "count / buyers_overall AS popularity"
    )


def _compute_cooccurrence_weights(history: DataFrame) -> DataFrame:
    """Return the products associated with each `bought` product, weighted by shared orders."""
    basket_items = history.selectExpr(
        "ordernumber AS basket", "producto_key AS item"
    ).distinct()
    itemsets = find_frequent_itemsets(
        checkpoint(basket_items), MIN_COOCCURRENCES, max_size=2
    )
    cooccurrences = itemsets[2].selectExpr(
        "stack(2, item_1, item_2, item_2, item_1) AS (bought, producto_key)",
        "baskets AS meetings",
    )
    rules = cooccurrences.join(itemsets[1].toDF("bought", "orders"), "bought")
    rules = rules.filter(f"meetings >= {MIN_CONFIDENCE} * orders")
    smoothed_total = (
        F.sum("meetings").over(Window.partitionBy("bought")) + PRIOR_COOCCURRENCES
    )
    return rules.select(
        "bought", "producto_key", (col("meetings") / smoothed_total).alias("weight")
    )
