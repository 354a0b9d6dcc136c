"""Product reports: best sellers, discounts and market basket analysis."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from starloom.functions.measures import (
    cast_money_total,
    money_sum,
    zero_if_null,
    order_lines,
    safe_divide,
    total_sales,
)
from starloom.operators.itemsets import find_frequent_itemsets
from starloom.operators.rows import top_per_group, union_all
from starloom.operators.running import with_running_totals
from starloom.star import Star
from starloom.storage.scratch import checkpoint


def top_products_per_country(star: Star, top_n: int = 10) -> DataFrame:
    """Return each country's `top_n` products by sales."""
    product_sales_df = (
        star.facts.groupBy("pais_key", "producto_key")
        .agg(F.sum("quantityordered").alias("units"), total_sales())
        .join(star.countries, "pais_key")
        .join(star.products, "producto_key")
        .groupBy("country_normalized", "productcode")
        .agg(zero_if_null(F.sum("units")).alias("units"), total_sales("total_sales"))
    )
    top_df = top_per_group(
        product_sales_df,
        ["country_normalized"],
        ["total_sales DESC", "productcode"],
        top_n,
    )
    return top_df.select(
        "country_normalized", "place", "productcode", "units", "total_sales"
    )


def discount_against_msrp(star: Star) -> DataFrame:
    """Compute discounts off MSRP by product line and deal size, excluding lines with defaulted values."""
    return (
        star.facts.filter("quantityordered > 0 AND priceeach > 0")
        .join(star.products.filter("msrp > 0"), "producto_key")
        .groupBy("productline", "dealsize")
        .agg(
            order_lines(),
            expr("count_if(priceeach < msrp) AS below_list"),
            money_sum(expr("quantityordered * msrp")).alias("list_value"),
            money_sum(expr("quantityordered * priceeach")).alias("charged_value"),
        )
        .withColumn(
            "discount", safe_divide(expr("list_value - charged_value"), "list_value")
        )
    )


def abc_classes(star: Star) -> DataFrame:
    """Classify products by cumulative sales: A for the first 80%, B up to 95%, C for the rest.

    Products without positive sales get class N and a null rank (`place`).
    """
    product_sales_df = star.facts.groupBy("producto_key").agg(total_sales())
    catalogue_df = checkpoint(
        star.products.join(product_sales_df, "producto_key", "left").select(
            "producto_key",
            "productcode",
            cast_money_total("total_sales").alias("total_sales"),
        )
    )
    ranked_df = with_running_totals(
        catalogue_df.filter("total_sales > 0"),
        group=[],
        order=[desc("total_sales"), "productcode", "producto_key"],
        amounts={"place": lit(1), "sold": col("total_sales")},
    )
    abc_class_sql = """CASE WHEN sold - total_sales < 0.80 * sold_overall THEN 'A'
                        WHEN sold - total_sales < 0.95 * sold_overall THEN 'B' ELSE 'C' END"""
    classified_df = ranked_df.withColumns(
        {
            "cumulative_share": safe_divide("sold", "sold_overall"),
            "abc_class": expr(abc_class_sql),
        }
    )
    unranked_df = catalogue_df.filter("total_sales <= 0").withColumn(
        "abc_class", lit("N")
    )
    return union_all([classified_df, unranked_df]).select(
        "productcode", "total_sales", "place", "cumulative_share", "abc_class"
    )


def _build_baskets(star: Star) -> tuple[DataFrame, int]:
    """Return the distinct (order, product) pairs and the total order count."""
    baskets_df = star.facts.selectExpr("ordernumber AS basket", "producto_key AS item")
    baskets_df = checkpoint(baskets_df.distinct())
    return baskets_df, baskets_df.select("basket").distinct().count()


def frequent_product_pairs(star: Star, min_orders: int = 5) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` orders, with confidence and lift."""
    baskets_df, order_count = _build_baskets(star)
    itemsets = find_frequent_itemsets(baskets_df, min_orders, max_size=2)
    return (
        itemsets[2]
        .toDF("product_a", "product_b", "together")
        .join(itemsets[1].toDF("product_a", "orders_a"), "product_a")
        .join(itemsets[1].toDF("product_b", "orders_b"), "product_b")
        .selectExpr(
            "product_a",
            "product_b",
            "together",
            "orders_a",
            "orders_b",
            "together / orders_a AS confidence",
            f"together / orders_a * {order_count} / orders_b AS lift",
        )
    )


def frequent_bundles(
    star: Star, min_orders: int = 5, support_denominator: int = 10_000
) -> DataFrame:
    """Find frequent itemsets of three or four products.

    Each must occur in at least `min_orders` orders, with support >= 1 / `support_denominator`.
    """
    baskets_df, order_count = _build_baskets(star)
    min_support_count = max(min_orders, math.ceil(order_count / support_denominator))
    itemsets = find_frequent_itemsets(baskets_df, min_support_count, max_size=4)
    return union_all([itemsets[4], itemsets[3]]).selectExpr(
        *(f"item_{position} AS product_{position}" for position in (1, 2, 3, 4)),
        "baskets AS orders",
        f"baskets / {order_count} AS support",
    )
