"""Reconciliation of loadable export lines against the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from starloom.functions.dates import date_key, year_and_month
from starloom.functions.measures import (
    cast_money_total,
    money_sum,
    zero_if_null,
    safe_divide,
)
from starloom.schema import ORDER_LINE_KEY, UNKNOWN
from starloom.star import Star
from starloom.storage.scratch import checkpoint

COMPARED_COLUMNS = (
    "fecha_key",
    "quantityordered",
    "priceeach",
    "sales",
    "status",
    "dealsize",
)
DRIFT_COLUMNS = ("status", "dealsize", "productline", "country")


def reconcile_by_month(lines: DataFrame, star: Star) -> DataFrame:
    """Return matched and unmatched line counts and each side's sales, by order month."""
    source = lines.selectExpr(*ORDER_LINE_KEY, "orderdate", "sales AS line_sales")
    target = star.facts.join(star.dates, "fecha_key", "left")
    return (
        source.join(target, list(ORDER_LINE_KEY), "full")
        .groupBy(
            expr("coalesce(year(orderdate), anio) AS anio"),
            expr("coalesce(month(orderdate), mes) AS mes"),
        )
        .agg(
            expr("count_if(venta_key IS NULL) AS source_only"),
            expr("count_if(orderdate IS NULL) AS star_only"),
            expr("count(orderdate) FILTER (WHERE venta_key IS NOT NULL) AS in_both"),
            expr(
                "count(venta_key) FILTER (WHERE line_sales != nvl(sales, 0)) AS amount_differs"
            ),
            money_sum("line_sales").alias("source_sales"),
            money_sum("sales").alias("star_sales"),
        )
        .filter("anio IS NOT NULL")
    )


def find_ignored_changes(lines: DataFrame, star: Star) -> DataFrame:
    """Find lines with changed values for an existing key, which an insert-only load ignores."""
    values = struct(*COMPARED_COLUMNS)
    source = lines.withColumn("fecha_key", date_key("orderdate"))
    diff_exprs = (
        f"IF(new.{name} <=> stored.{name}, NULL, '{name}')" for name in COMPARED_COLUMNS
    )
    return (
        source.select(*ORDER_LINE_KEY, "row_id", values.alias("new"))
        .join(
            star.facts.select(*ORDER_LINE_KEY, values.alias("stored")),
            list(ORDER_LINE_KEY),
        )
        .filter("new != stored")
        .select(
            *ORDER_LINE_KEY,
            "row_id",
            expr(f"concat_ws(',', {', '.join(diff_exprs)}) AS changed"),
            expr("stored.status AS stored_status"),
            expr("new.status AS new_status"),
            cast_money_total(col("new.sales") - zero_if_null("stored.sales")).alias(
                "sales_change"
            ),
        )
    )


def compute_distribution_drift(lines: DataFrame, star: Star) -> DataFrame:
    """Compute total variation distance from all stored facts, per attribute and arrival month.

    Both distributions sum to 1, so half the sum of absolute differences equals the sum of the
    positive differences. Values found only in the star schema therefore need no row per month.
    """
    attributes = list(DRIFT_COLUMNS)
    group_keys = ["anio", "mes", "attribute"]
    incoming_counts = checkpoint(
        lines.select(*year_and_month("received_at"), *attributes)
        .unpivot(["anio", "mes"], attributes, "attribute", "value")
        .groupBy(*group_keys, "value")
        .count()
    )
    baseline_shares = (
        star.facts.join(star.products, "producto_key", "left")
        .join(star.countries, "pais_key", "left")
        .withColumnRenamed("country_normalized", "country")
        .groupBy(attributes)
        .count()
        .fillna(UNKNOWN)
        .unpivot("count", attributes, "attribute", "value")
        .groupBy("attribute", "value")
        .agg(F.sum("count").alias("facts"))
        .withColumn(
            "stored_share", safe_divide("facts", star.facts.groupBy().count().scalar())
        )
    )
    monthly_totals = incoming_counts.groupBy(group_keys).agg(
        F.sum("count").alias("order_lines")
    )
    positive_diff = "greatest(count / order_lines - nvl(stored_share, 0), 0)"
    return (
        incoming_counts.join(monthly_totals, group_keys)
        .join(baseline_shares, ["attribute", "value"], "left")
        .groupBy(*group_keys, "order_lines")
        .agg(
            expr(f"least(sum({positive_diff}), 1) AS distance"),
            expr("count_if(facts IS NULL) AS unseen_values"),
        )
    )
