"""Monthly sales forecasts by product line.

A single product line's monthly sales are noisy, so trend and seasonality are fitted to the total
across all lines. That forecast is then allocated to each line by its share of recent sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    regr_intercept,
    regr_slope,
    when,
)

from starloom.functions.dates import month_number, split_month_number
from starloom.functions.measures import (
    cast_money_total,
    category_share,
    zero_if_null,
    total_sales,
)
from starloom.operators.joins import join_with_nulls
from starloom.star import Star
from starloom.storage.scratch import checkpoint

MONTHS_PER_YEAR = 12
SHARE_HALF_LIFE_MONTHS = 18


def forecast_by_productline(star: Star) -> DataFrame:
    """Forecast the next twelve months for each product line, and backtest on the last twelve."""
    sales = checkpoint(
        star.facts.join(star.dates, "fecha_key")
        .groupBy("producto_key", month_number().alias("month"))
        .agg(total_sales())
        .join(star.products, "producto_key")
        .groupBy("productline", "month")
        .agg(total_sales("total_sales"))
    )
    first_month, last_month = sales.agg(
        zero_if_null(F.min("month")), zero_if_null(F.max("month"))
    ).first()
    forecasts = _forecast_from_origin(
        sales, first_month, last_month - MONTHS_PER_YEAR
    ).union(_forecast_from_origin(sales, first_month, last_month))
    is_backtest = col("month") <= last_month
    return join_with_nulls(forecasts, sales, ["productline", "month"], "left").select(
        "productline",
        *split_month_number(col("month")),
        is_backtest.alias("is_backtest"),
        when(is_backtest, cast_money_total("total_sales")).alias("actual_sales"),
        "forecast_sales",
    )


def _forecast_from_origin(sales: DataFrame, first_month: int, origin: int) -> DataFrame:
    """Forecast each line for the twelve months after `origin`, using only sales up to that month."""
    decay_weight = f"IF(month <= {origin}, pow(0.5, ({origin} - month) / {SHARE_HALF_LIFE_MONTHS}), 0)"
    shares = (
        sales.groupBy("productline")
        .agg(expr(f"greatest(sum(total_sales * {decay_weight}), 0) AS recent"))
        .withColumn("share", zero_if_null(category_share("recent")))
    )
    return (
        shares.selectExpr(
            "*", f"explode(sequence({origin + 1}, {origin + MONTHS_PER_YEAR})) AS month"
        )
        .join(_fit_seasonal_trend(sales, first_month, origin), "month", "left")
        .selectExpr(
            "productline", "month", "share * greatest(expected, 0) AS forecast_sales"
        )
    )


def _fit_seasonal_trend(sales: DataFrame, first_month: int, origin: int) -> DataFrame:
    """Return the `expected` total sales per month, as a linear trend times a seasonal index.

    The trend is fitted to twelve-month moving averages, which remove seasonality. With less than
    two years of history, the trend is flat.
    """
    totals = sales.groupBy("month").agg(
        F.sum("total_sales").cast("double").alias("total")
    )
    months = (
        sales.sparkSession.range(
            first_month, origin + MONTHS_PER_YEAR + 1, numPartitions=1
        )
        .selectExpr("int(id) AS month")
        .join(totals, "month", "left")
        .selectExpr("month", f"IF(month <= {origin}, nvl(total, 0), NULL) AS known")
    )
    global_window = Window.partitionBy()
    if origin - first_month + 1 >= 2 * MONTHS_PER_YEAR:
        trailing_year = Window.orderBy("month").rowsBetween(1 - MONTHS_PER_YEAR, 0)
        moving_avg = when(
            count("known").over(trailing_year) == MONTHS_PER_YEAR,
            avg("known").over(trailing_year),
        )
        months = months.withColumns(
            {"average": moving_avg, "middle": col("month") - (MONTHS_PER_YEAR - 1) / 2}
        )
        slope = regr_slope("average", "middle").over(global_window)
        trend = regr_intercept("average", "middle").over(global_window) + slope * col(
            "month"
        )
    else:
        trend = avg("known").over(global_window)
    calendar_month_window = Window.partitionBy(col("month") % MONTHS_PER_YEAR)
    seasonal_index = avg(expr("IF(trend > 0 AND known >= 0, known / trend, NULL)"))
    return months.withColumn("trend", trend).select(
        "month",
        (
            col("trend")
            * coalesce(seasonal_index.over(calendar_month_window), lit(1.0))
        ).alias("expected"),
    )
