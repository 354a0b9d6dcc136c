"""Metrics for the sales dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping_id,
    row_number,
    when,
)

from starloom.functions.measures import (
    MONEY_TOTAL,
    category_share,
    zero_if_null,
    order_lines,
    orders,
    safe_divide,
    total_sales,
)
from starloom.operators.rows import create_single_row_df, top_per_group, union_all
from starloom.star import Star

GEOGRAPHY_LEVELS = ("region", "subregion", "country_normalized")


def sales_by_productline(star: Star) -> DataFrame:
    """Aggregate order lines and sales by product line, ranked by descending sales."""
    product_totals_df = star.facts.groupBy("producto_key").agg(
        order_lines(), total_sales()
    )
    rank_window = Window.orderBy(desc("total_sales"), asc_nulls_last("productline"))
    return (
        product_totals_df.join(star.products, "producto_key")
        .groupBy("productline")
        .agg(F.sum("order_lines").alias("order_lines"), total_sales("total_sales"))
        .withColumn("place", row_number().over(rank_window))
        .orderBy("place")
    )


def kpis(star: Star) -> DataFrame:
    """Return one row of KPIs: sales, orders, order lines, units and average ticket."""
    units = zero_if_null(F.sum("quantityordered")).alias("units")
    totals_df = star.facts.agg(total_sales(), orders(), order_lines(), units)
    return totals_df.withColumn("average_ticket", safe_divide("total_sales", "orders"))


def sales_by_country(star: Star) -> DataFrame:
    """Return each country's orders, customers, sales, average ticket and share of total sales."""
    customer_count = count_distinct("cliente_id").alias("customers")
    return (
        star.facts.join(star.countries, "pais_key")
        .groupBy("country_normalized")
        .agg(orders(), customer_count, total_sales())
        .join(_regions_with_facts(star), "country_normalized")
        .select(
            "country_normalized",
            "region",
            "orders",
            "customers",
            "total_sales",
            safe_divide("total_sales", "orders").alias("average_ticket"),
            category_share("total_sales").alias("share"),
        )
    )


def _regions_with_facts(star: Star) -> DataFrame:
    """Return the minimum region per country name among dimension rows referenced by facts."""
    referenced_df = star.countries.join(
        star.facts.select("pais_key").distinct(), "pais_key"
    )
    return referenced_df.groupBy("country_normalized").agg(
        F.min("region").alias("region")
    )


def top_productlines(star: Star, top_n: int = 5) -> DataFrame:
    """Return each year's `top_n` product lines by sales, with their share of annual sales."""
    productline_sales_df = (
        star.facts.join(star.dates, "fecha_key")
        .groupBy("anio", "producto_key")
        .agg(total_sales())
        .join(star.products, "producto_key")
        .groupBy("anio", "productline")
        .agg(total_sales("total_sales"))
        .withColumn("share", category_share("total_sales", "anio"))
    )
    sort_order = ["total_sales DESC", "productline NULLS LAST"]
    top_df = top_per_group(productline_sales_df, ["anio"], sort_order, top_n)
    return top_df.select("anio", "place", "productline", "total_sales", "share")


def dealsize_distribution(star: Star) -> DataFrame:
    """Return the distribution of order lines and sales by deal size."""
    dealsize_stats_df = star.facts.groupBy("dealsize").agg(
        order_lines(),
        total_sales(),
        F.min("sales").alias("min_sales"),
        safe_divide(F.sum("sales"), count("sales")).alias("mean_sales"),
        F.max("sales").alias("max_sales"),
    )
    return dealsize_stats_df.select(
        "dealsize",
        "order_lines",
        category_share("order_lines").alias("line_share"),
        "total_sales",
        "min_sales",
        "mean_sales",
        "max_sales",
    )


def status_share(star: Star) -> DataFrame:
    """Return line and sales shares by status. An order counts under each status of its lines."""
    status_totals_df = star.facts.groupBy("status").agg(
        order_lines(), orders(), total_sales()
    )
    return status_totals_df.withColumns(
        {
            "line_share": category_share("order_lines"),
            "sales_share": category_share("total_sales"),
        }
    )


def _join_filter_dimensions(star: Star) -> DataFrame:
    return (
        star.facts.join(star.dates, "fecha_key")
        .join(star.countries, "pais_key")
        .join(star.products, "producto_key")
    )


def panels(star: Star) -> DataFrame:
    """Compute the total, month, country and product line panels in one scan of the fact table."""
    labelled_df = _join_filter_dimensions(star).selectExpr(
        "ordernumber",
        "sales",
        """stack(4, 'total', 'all', 'month', left(string(fecha), 7),
                 'country', country_normalized, 'productline', productline) AS (panel, label)""",
    )
    total_placeholder_df = create_single_row_df(
        labelled_df.sparkSession, panel="total", label="all"
    )
    return (
        union_all([labelled_df, total_placeholder_df])
        .groupBy("panel", "label")
        .agg(count("ordernumber").alias("order_lines"), orders(), total_sales())
        .withColumn("average_ticket", safe_divide("total_sales", "orders"))
    )


def filter_cube(star: Star) -> DataFrame:
    """Aggregate lines, orders and sales for every combination of the dashboard's four filters.

    `rolled_up` is a bitmask of the filters not applied, with year as the most significant bit.

    A plain cube with a distinct count would shuffle every order sixteen times. Nearly all orders
    have a single year, status and country, so their counts are additive over those dimensions and
    can be pre-aggregated. Only orders spanning multiple cells enter the cube individually.
    """
    query = f"""
        WITH by_order AS (
            SELECT ordernumber, anio, status, country_normalized, productline,
                   grouping(productline) AS all_lines, count(*) AS lines, sum(sales) AS sales
            FROM {{facts}}
            GROUP BY ordernumber, anio, status, country_normalized, ROLLUP (productline)
        ), flagged AS (
            SELECT *, count(*) OVER (PARTITION BY ordernumber, productline, all_lines) AS cells
            FROM by_order
        ), merged AS (
            SELECT IF(cells > 1, ordernumber, NULL) AS split_order,
                   anio, status, country_normalized, productline, all_lines,
                   count_if(cells = 1) AS whole_orders, sum(lines) AS lines, sum(sales) AS sales
            FROM flagged
            GROUP BY ALL
        )
        SELECT 8 * grouping(anio) + 4 * grouping(status) + 2 * grouping(country_normalized)
                   + all_lines AS rolled_up,
               anio, status, country_normalized, productline,
               sum(lines) AS order_lines,
               sum(whole_orders) + count(DISTINCT split_order) AS orders,
               CAST(nvl(sum(sales), 0) AS {MONEY_TOTAL}) AS total_sales
        FROM merged
        GROUP BY productline, all_lines, CUBE (anio, status, country_normalized)
    """
    return star.facts.sparkSession.sql(query, facts=_join_filter_dimensions(star))


def geography_rollup(star: Star) -> DataFrame:
    """Roll up sales by geography: global (`level` 0), region, subregion and country (`level` 3)."""
    rollup_df = (
        star.facts.groupBy("pais_key", "cliente_id")
        .agg(order_lines(), total_sales())
        .join(star.countries, "pais_key")
        .rollup(*GEOGRAPHY_LEVELS)
        .agg(
            (len(GEOGRAPHY_LEVELS) - bit_count(grouping_id())).alias("level"),
            F.sum("order_lines").alias("order_lines"),
            count_distinct("cliente_id").alias("customers"),
            total_sales("total_sales"),
        )
    )
    parent_path = F.slice(array(*GEOGRAPHY_LEVELS), 1, expr("greatest(level - 1, 0)"))
    parent_share = when(
        col("level") > 0, category_share("total_sales", "level", "parent")
    )
    return rollup_df.withColumn("parent", parent_path).select(
        "level",
        *GEOGRAPHY_LEVELS,
        "order_lines",
        "customers",
        "total_sales",
        parent_share.alias("parent_share"),
    )
