"""Sales trends. Windows run over daily, monthly or yearly aggregates, never over order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    sequence,
    unix_date,
)

from starloom.functions.dates import month_number, split_month_number
from starloom.functions.measures import (
    cast_money_total,
    growth_rate,
    zero_if_null,
    orders,
    safe_divide,
    total_sales,
)
from starloom.operators.rows import union_all
from starloom.schema import DEFAULT_CUSTOMER
from starloom.star import Star
from starloom.storage.scratch import checkpoint


def monthly_sales(star: Star) -> DataFrame:
    """Return monthly orders, sales, growth and year-to-date sales, zero-filling missing months."""
    by_month = star.facts.join(star.dates, "fecha_key").groupBy(
        month_number().alias("month")
    )
    month_window = Window.orderBy("month")
    gap_months = zero_if_null(lead("month").over(month_window) - col("month") - 1)
    months_df = (
        by_month.agg(orders(), total_sales())
        .withColumn("empty_after", gap_months)
        .selectExpr("*", "explode(sequence(0, empty_after)) AS later")
        .selectExpr(
            "month + later AS month",
            "IF(later = 0, orders, 0) AS orders",
            "IF(later = 0, total_sales, 0) AS total_sales",
        )
    )
    ytd_window = Window.partitionBy(expr("month div 12")).orderBy("month")
    return months_df.select(
        *split_month_number(col("month")),
        "orders",
        "total_sales",
        growth_rate(col("total_sales"), lag("total_sales").over(month_window)).alias(
            "growth"
        ),
        cast_money_total(F.sum("total_sales").over(ytd_window)).alias("year_to_date"),
    )


def productline_year_over_year(star: Star) -> DataFrame:
    """Compare each product line's quarterly sales with the same quarter of the previous year."""
    quarter_window = Window.partitionBy("productline", "trimestre").orderBy("anio")
    return (
        star.facts.join(star.dates, "fecha_key")
        .groupBy("producto_key", "anio", "trimestre")
        .agg(total_sales())
        .join(star.products, "producto_key")
        .groupBy("productline", "anio", "trimestre")
        .agg(total_sales("total_sales"))
        .withColumn(
            "prior_sales",
            F.max("total_sales").over(quarter_window.rangeBetween(-1, -1)),
        )
        .withColumn("growth", growth_rate(col("total_sales"), col("prior_sales")))
    )


def daily_moving_sales(star: Star, window_days: int = 28) -> DataFrame:
    """Compute rolling `window_days` sales and exact active customers per country and calendar day.

    A purchase keeps its customer active until it leaves the window or they purchase again. The
    distinct count is therefore a running sum of +1/-1 events, which avoids exploding each
    purchase into one row per active day.
    """
    country_col = "country_normalized"
    next_purchase_day = lead("day").over(
        Window.partitionBy(country_col, "cliente_id").orderBy("day")
    )
    daily_df = checkpoint(
        star.facts.join(star.dates, "fecha_key")
        .join(star.countries, "pais_key")
        .groupBy(country_col, "cliente_id", unix_date("fecha").alias("day"))
        .agg(total_sales())
        .withColumn("until", least(col("day") + window_days, next_purchase_day))
        .withColumn("known", (col("cliente_id") != DEFAULT_CUSTOMER).cast("int"))
        .selectExpr(
            country_col,
            "stack(2, day, known, total_sales, until, -known, NULL) AS (day, change, sales)",
        )
        .groupBy(country_col, "day")
        .agg(F.sum("change").alias("change"), F.sum("sales").alias("sales"))
    )
    date_range_df = daily_df.filter("sales IS NOT NULL").agg(
        zero_if_null(F.min("day")), zero_if_null(F.max("day"))
    )
    calendar_day = explode(sequence(*map(lit, date_range_df.first())))
    date_spine_df = (
        daily_df.select(country_col).distinct().withColumn("day", calendar_day)
    )
    country_window = Window.partitionBy(country_col).orderBy("day")
    return date_spine_df.join(daily_df, [country_col, "day"], "left").select(
        country_col,
        date_from_unix_date("day").alias("fecha"),
        cast_money_total("sales").alias("day_sales"),
        cast_money_total(
            F.sum("sales").over(country_window.rowsBetween(1 - window_days, 0))
        ).alias(f"sales_{window_days}d"),
        zero_if_null(F.sum("change").over(country_window)).alias(
            f"customers_{window_days}d"
        ),
    )


def weekday_profile(star: Star) -> DataFrame:
    """Return average daily sales by calendar month and weekday, indexed to the overall average."""
    group_cols = ["mes", "dia_semana_num"]
    day_counts_df = star.dates.groupBy(group_cols).agg(count("*").alias("days"))
    sales_df = (
        star.facts.join(star.dates, "fecha_key")
        .groupBy(group_cols)
        .agg(orders(), total_sales())
    )
    global_window = Window.partitionBy()
    avg_daily_sales = safe_divide(
        F.sum("total_sales").over(global_window), F.sum("days").over(global_window)
    )
    return (
        union_all([day_counts_df, sales_df])
        .groupBy(group_cols)
        .agg(
            F.sum("days").alias("days"),
            zero_if_null(F.sum("orders")).alias("orders"),
            total_sales("total_sales"),
        )
        .withColumn("sales_per_day", safe_divide("total_sales", "days"))
        .withColumn("seasonal_index", safe_divide("sales_per_day", avg_daily_sales))
    )
