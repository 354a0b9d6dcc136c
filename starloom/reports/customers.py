"""Customer reports. The default member represents many unknown customers and is excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lit, trunc, unix_date

from starloom.functions.measures import (
    cast_money_total,
    count_true,
    orders,
    safe_divide,
    total_sales,
)
from starloom.operators.running import (
    with_cumulative_counts,
    with_running_totals,
    value_at,
)
from starloom.schema import DEFAULT_CUSTOMER
from starloom.star import Star
from starloom.storage.scratch import checkpoint

NUM_SCORE_BUCKETS = 5

# SQL expression for each score's measure, signed so that higher is better.
_RFM_SCORE_EXPRESSIONS = {
    "recency_score": "-recency_days",
    "frequency_score": "orders",
    "value_score": "total_sales",
}


def get_customer_purchases(star: Star) -> DataFrame:
    """Return fact rows for known customers, joined to the date dimension."""
    return star.facts.filter(col("cliente_id") != DEFAULT_CUSTOMER).join(
        star.dates, "fecha_key"
    )


def aggregate_customer_totals(star: Star) -> DataFrame:
    """Return each customer's last purchase date (`last_day`), order count and total sales."""
    last_day = F.max("fecha").alias("last_day")
    return (
        get_customer_purchases(star)
        .groupBy("cliente_id")
        .agg(last_day, orders(), total_sales())
    )


def with_recency(totals_df: DataFrame) -> DataFrame:
    """Add `recency_days` to `aggregate_customer_totals` output, relative to its latest `last_day`."""
    totals_df = checkpoint(totals_df)
    latest_day = lit(totals_df.agg(F.max(unix_date("last_day"))).first()[0]).cast("int")
    return totals_df.withColumn("recency_days", latest_day - unix_date("last_day"))


def rfm_summary(star: Star) -> DataFrame:
    """Score each customer's recency, frequency and monetary value from 1 to 5 by quintile.

    A customer ranks strictly above an entire quintile if and only if they exceed its maximum
    value, so four exact thresholds per measure avoid a global ranking of customers.
    """
    customers_df = with_recency(
        aggregate_customer_totals(star).join(star.customers, "cliente_id")
    )
    measure_cols = {
        score: cast_money_total(expr(measure))
        for score, measure in _RFM_SCORE_EXPRESSIONS.items()
    }
    values_df = customers_df.withColumns(measure_cols).unpivot(
        [], list(measure_cols), "score", "value"
    )
    threshold_cols = (
        value_at(
            expr(f"(seen_overall * {quintile} - 1) div {NUM_SCORE_BUCKETS}")
        ).alias(f"cut_{quintile}")
        for quintile in range(1, NUM_SCORE_BUCKETS)
    )
    counts_df = with_cumulative_counts(
        values_df.groupBy("score", "value").count(), ["score"]
    )
    thresholds = {
        score: row
        for score, *row in counts_df.groupBy("score").agg(*threshold_cols).collect()
    }
    score_cols = {
        score: 1
        + expr(
            count_true(
                f"{measure} > {threshold}" for threshold in thresholds.get(score, [])
            )
        )
        for score, measure in _RFM_SCORE_EXPRESSIONS.items()
    }
    measures_df = customers_df.select(
        "cliente_id", "nombre", "recency_days", "orders", "total_sales"
    )
    return measures_df.withColumns(score_cols)


def order_history(star: Star) -> DataFrame:
    """Sequence each customer's orders, adding days since the previous order and running sales."""
    by_order = get_customer_purchases(star).groupBy("cliente_id", "ordernumber")
    history_df = with_running_totals(
        by_order.agg(
            F.min("fecha").alias("order_day"), total_sales().alias("order_sales")
        ),
        group=["cliente_id"],
        order=["order_day", "ordernumber"],
        amounts={"order_seq": lit(1), "running_sales": col("order_sales")},
        previous="order_day",
    )
    return history_df.select(
        "cliente_id",
        "ordernumber",
        "order_day",
        "order_sales",
        "order_seq",
        datediff("order_day", "previous_order_day").alias("days_since_previous"),
        cast_money_total("running_sales").alias("running_sales"),
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    by_customer_month = get_customer_purchases(star).groupBy(
        "cliente_id", trunc("fecha", "month").alias("month")
    )
    months_since_sql = (
        "12 * (year(month) - year(cohort)) + month(month) - month(cohort)"
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return (
        by_customer_month.agg(total_sales())
        .withColumn("cohort", F.min("month").over(Window.partitionBy("cliente_id")))
        .groupBy("cohort", expr(months_since_sql).alias("months_since"))
        .agg(count("*").alias("active_customers"), total_sales("total_sales"))
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort",
            "months_since",
            "active_customers",
            "cohort_size",
            safe_divide("active_customers", "cohort_size").alias("retention"),
            "total_sales",
        )
    )
