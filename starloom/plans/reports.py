"""Sales reports on a published star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.loads.marts import build_wide_sales
from starloom.reports import briefing, customers, dashboard, estimates, products, trends
from starloom.sources.inputs import read_exports, read_star
from starloom.storage.outputs import Outputs

# Pre-aggregate facts before joining the customer dimension to avoid skew from large customers.
QUARTERLY_SALES_BY_REGION = """
    SELECT anio, trimestre, region, productline,
           sum(lines) AS order_lines,
           count(DISTINCT ciudad) AS cities,
           CAST(coalesce(sum(sales), 0) AS DECIMAL(24, 2)) AS total_sales
    FROM (
        SELECT anio, trimestre, region, productline, cliente_id,
               count(*) AS lines, sum(sales) AS sales
        FROM fact_ventas
        JOIN dim_fecha USING (fecha_key)
        JOIN dim_pais_region USING (pais_key)
        JOIN dim_producto USING (producto_key)
        GROUP BY anio, trimestre, region, productline, cliente_id
    )
    JOIN dim_cliente USING (cliente_id)
    GROUP BY anio, trimestre, region, productline
"""


def star_sales_by_productline(spark: SparkSession, location: str) -> DataFrame:
    """Return order line counts and sales by product line, largest first."""
    return dashboard.sales_by_productline(read_star(spark, location))


def sales_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Return the main KPIs: sales, orders, lines, units and average order value."""
    return dashboard.kpis(read_star(spark, location))


def sales_by_country(spark: SparkSession, location: str) -> DataFrame:
    """Return sales, orders, customers and average order value by country."""
    return dashboard.sales_by_country(read_star(spark, location))


def top_productlines(spark: SparkSession, location: str, count: int = 5) -> DataFrame:
    """Return the best-selling product lines for each year."""
    return dashboard.top_productlines(read_star(spark, location), count)


def dealsize_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Return the distribution of order lines and sales by deal size."""
    return dashboard.dealsize_distribution(read_star(spark, location))


def status_share(spark: SparkSession, location: str) -> DataFrame:
    """Return the share of order lines and sales for each order status."""
    return dashboard.status_share(read_star(spark, location))


def filtered_dashboard(
    spark: SparkSession,
    location: str,
    status: str = "Delivered",
    first_day: str = "2023-07-01",
    last_day: str = "2024-06-30",
) -> DataFrame:
    """Return all dashboard panels, filtered by status and date range."""
    return dashboard.panels(
        read_star(spark, location).filtered(status, first_day, last_day)
    )


def dashboard_cube(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the dashboard's metrics for every combination of its four filters."""
    cube = dashboard.filter_cube(read_star(spark, location))
    return Outputs(spark, output).overwrite_table("dashboard_cube", cube)


def geography_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up sales by region, subregion and country, with a grand total."""
    return dashboard.geography_rollup(read_star(spark, location))


def export_wide_sales(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Overwrite the denormalized sales table for dashboards, partitioned by year and month."""
    wide_sales = build_wide_sales(read_star(spark, location))
    return Outputs(spark, output).overwrite_table(
        "wide_sales", wide_sales, ["anio", "mes"]
    )


def adhoc_star_query(
    spark: SparkSession,
    location: str,
    sql: str = QUARTERLY_SALES_BY_REGION,
    version: int | None = None,
) -> DataFrame:
    """Run ad hoc SQL against a consistent snapshot of the five star schema tables."""
    return read_star(spark, location, version).sql(sql)


def star_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows in each of the five tables, to reconcile a load with its input."""
    return read_star(spark, location).row_counts()


def monthly_sales_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly sales and orders, with growth and year-to-date totals."""
    return trends.monthly_sales(read_star(spark, location))


def productline_year_over_year(spark: SparkSession, location: str) -> DataFrame:
    """Compare each product line's quarterly sales year over year."""
    return trends.productline_year_over_year(read_star(spark, location))


def daily_moving_sales(spark: SparkSession, location: str, days: int = 28) -> DataFrame:
    """Return sales and active customers over a trailing window, by country and day."""
    return trends.daily_moving_sales(read_star(spark, location), days)


def weekday_sales_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile sales seasonality by month of the year and weekday."""
    return trends.weekday_profile(read_star(spark, location))


def top_products_per_country(
    spark: SparkSession, location: str, count: int = 10
) -> DataFrame:
    """Return the best-selling products in each country."""
    return products.top_products_per_country(read_star(spark, location), count)


def discount_against_msrp(spark: SparkSession, location: str) -> DataFrame:
    """Compute discounts from MSRP by product line and deal size."""
    return products.discount_against_msrp(read_star(spark, location))


def product_abc_classes(spark: SparkSession, location: str) -> DataFrame:
    """Assign products to ABC classes by cumulative share of sales."""
    return products.abc_classes(read_star(spark, location))


def products_bought_together(
    spark: SparkSession, location: str, min_orders: int = 5
) -> DataFrame:
    """Find product pairs that are frequently ordered together, with confidence and lift."""
    return products.frequent_product_pairs(read_star(spark, location), min_orders)


def frequent_product_bundles(
    spark: SparkSession, location: str, min_orders: int = 5
) -> DataFrame:
    """Find sets of three or four products that are frequently ordered together."""
    return products.frequent_bundles(read_star(spark, location), min_orders)


def customer_value_summary(spark: SparkSession, location: str) -> DataFrame:
    """Score each customer on recency, frequency and monetary value (RFM)."""
    return customers.rfm_summary(read_star(spark, location))


def customer_order_history(spark: SparkSession, location: str) -> DataFrame:
    """Return each customer's order sequence, with time between orders and a running total."""
    return customers.order_history(read_star(spark, location))


def customer_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute customer retention by monthly acquisition cohort."""
    return customers.cohort_retention(read_star(spark, location))


def approx_distinct_kpis(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct order and customer counts."""
    sketches = estimates.monthly_sketches(read_star(spark, location))
    stored_sketches = Outputs(spark, output).overwrite_table(
        "monthly_sketches", sketches
    )
    return estimates.estimate_distinct_by_period(stored_sketches)


def approx_ticket_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value by country."""
    return estimates.estimate_ticket_quantiles(read_star(spark, location))


def sales_findings_story(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Build a briefing on data quality and key findings, with recommended actions."""
    star = read_star(spark, warehouse or location)
    return briefing.build_sales_briefing(star, read_exports(spark, location))
