"""Sales briefing in presentation order: overview, data quality, findings and recommendations."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from starloom.operators.rows import union_all
from starloom.quality.exports import build_cleaning_funnel
from starloom.reports import dashboard, trends
from starloom.schema import DEFAULT_COUNTRY, DEFAULT_CUSTOMER, LOST_STATUSES, UNKNOWN
from starloom.session import run_concurrently
from starloom.star import Star
from starloom.storage.scratch import checkpoint


def build_sales_briefing(star: Star, records: DataFrame) -> DataFrame:
    """Return one row per finding: `step`, `section`, `figure`, `finding` and suggested `decision`.

    Findings with no underlying data are omitted.
    """
    summarizers = [
        ("business", partial(_summarize_sales_volume, star)),
        ("business", partial(_summarize_lost_sales, star)),
        ("data_quality", partial(_summarize_cleaning_losses, records)),
        ("time", partial(_summarize_growth_and_seasonality, star)),
        ("product", partial(_summarize_top_productline, star)),
        ("geography", partial(_summarize_top_country, star)),
        ("customers", partial(_summarize_top_customer, star)),
    ]

    def compute_finding(
        step: int, section: str, summarize: Callable[[], DataFrame]
    ) -> DataFrame:
        return checkpoint(
            summarize().selectExpr(f"{step} AS step", f"'{section}' AS section", "*")
        )

    steps = (
        partial(compute_finding, step, *entry)
        for step, entry in enumerate(summarizers, start=1)
    )
    briefing_df = union_all(run_concurrently(records.sparkSession, *steps))
    return briefing_df.filter("figure IS NOT NULL").orderBy("step")


def _build_finding(
    metrics_df: DataFrame, figure_sql: str, format_args: str, decision_sql: str
) -> DataFrame:
    """Build a finding from one row of metrics. `format_args` is the SQL for `format_string`'s arguments."""
    return metrics_df.withColumn("figure", expr(f"double({figure_sql})")).selectExpr(
        "figure",
        f"format_string({format_args}) AS finding",
        f"{decision_sql} AS decision",
    )


def _summarize_sales_volume(star: Star) -> DataFrame:
    return _build_finding(
        dashboard.kpis(star).filter("orders > 0"),
        "total_sales",
        "'%,d orders brought sales of %,.2f, or %,.2f each.', orders, figure, average_ticket",
        "'Steer by orders and average ticket together, since sales are their product.'",
    )


def _summarize_lost_sales(star: Star) -> DataFrame:
    lost_line_count = count_if(col("status").isin(*LOST_STATUSES)).alias("lost")
    return _build_finding(
        star.facts.agg(lost_line_count, count("*").alias("lines")),
        "try_divide(lost, lines)",
        "'%.1f%% of order lines were cancelled or returned.', figure * 100",
        """IF(figure > 0.05, 'Review the riskiest open orders before they ship.',
              'Losses are low; keep the present order checks.')""",
    )


def _summarize_cleaning_losses(records: DataFrame) -> DataFrame:
    totals_df = build_cleaning_funnel(records).selectExpr(
        "sum(rows_in) AS landed",
        "sum(clean_lines - unfit_lines) AS loadable",
        "sum(repeated) AS repeated",
        "sum(zeroed_cells + unknown_cells) AS defaulted",
    )
    return _build_finding(
        totals_df,
        "try_divide(loadable, landed)",
        """'%.1f%% of %,d landed rows can be loaded; %,d were repeats and %,d values defaulted.',
           figure * 100, landed, repeated, defaulted""",
        """IF(figure < 0.98, 'Have the senders fix repeats and dates: corrections are ignored.',
              'The feed is sound enough to report from.')""",
    )


def _summarize_growth_and_seasonality(star: Star) -> DataFrame:
    """Report period-over-period growth and the calendar month with the highest average sales.

    Each period is 12 months, or half the history if it covers less than two years.
    """
    history_df = trends.monthly_sales(star).selectExpr(
        "sort_array(collect_list((anio, mes, total_sales)), false) AS months"
    )
    months_df = history_df.selectExpr(
        "least(12, size(months) DIV 2) AS span", "posexplode(months)"
    )
    filters = {"latest": "pos < span", "before": "pos >= span AND pos < 2 * span"}
    seasonality_df = months_df.groupBy("span", "col.mes").agg(
        expr("avg(col.total_sales) AS usual"),
        *(
            expr(f"sum(col.total_sales) FILTER (WHERE {filters[name]}) AS {name}")
            for name in filters
        ),
    )
    metrics_df = seasonality_df.selectExpr(
        "max(span) AS span",
        "try_divide(double(sum(latest) - sum(before)), abs(sum(before))) AS growth",
        "date_format(make_date(2000, max((usual, mes)).mes, 15), 'MMMM') AS peak",
    )
    trend_sql = """IF(growth IS NULL, 'There are no earlier sales to compare with', format_string(
        'Sales changed by %+.1f%% in the last %d month(s)', growth * 100, span))"""
    return _build_finding(
        metrics_df.filter("peak IS NOT NULL"),
        "coalesce(growth, 0)",
        f"'%s; the strongest month is %s.', {trend_sql}, peak",
        "format_string('Build up stock and staff ahead of %s.', peak)",
    )


def _summarize_top_productline(star: Star) -> DataFrame:
    sales_df = dashboard.sales_by_productline(star).selectExpr(
        "productline AS name", f"productline != '{UNKNOWN}' AS is_real", "total_sales"
    )
    return _summarize_top_contributor(
        sales_df, "product line", "'Secure the supply of %s first.'"
    )


def _summarize_top_country(star: Star) -> DataFrame:
    by_country = star.facts.join(star.countries, "pais_key").groupBy(
        "country_normalized"
    )
    sales_df = by_country.agg(F.sum("sales")).toDF("name", "total_sales")
    sales_df = sales_df.withColumn("is_real", col("name") != DEFAULT_COUNTRY)
    return _summarize_top_contributor(
        sales_df, "country", "'Defend %s, and grow other markets to depend less on it.'"
    )


def _summarize_top_customer(star: Star) -> DataFrame:
    customer_sales_df = star.facts.groupBy("cliente_id").agg(
        F.sum("sales").alias("total_sales")
    )
    is_known_sql = f"cliente_id != '{DEFAULT_CUSTOMER}' AND nombre != '{UNKNOWN}'"
    sales_df = customer_sales_df.join(star.customers, "cliente_id").selectExpr(
        "nombre AS name", f"{is_known_sql} AS is_real", "total_sales"
    )
    return _summarize_top_contributor(
        sales_df, "customer", "'Give %s an account manager of their own.'"
    )


def _summarize_top_contributor(
    sales_df: DataFrame, dimension_label: str, decision_template: str
) -> DataFrame:
    """Report the top `name` by `total_sales` among `is_real` rows, and its share of all sales."""
    top_df = sales_df.selectExpr(
        "max((total_sales, name)) FILTER (WHERE is_real AND name != '') AS best",
        "sum(total_sales) AS overall",
    )
    return _build_finding(
        top_df,
        "try_divide(double(best.total_sales), overall)",
        f"'The largest {dimension_label} is %s, with %.1f%% of sales.', best.name, figure * 100",
        f"format_string({decision_template}, best.name)",
    )
