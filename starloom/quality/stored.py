"""Data quality audits for a published star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from starloom.functions.measures import order_lines, safe_divide
from starloom.operators.constraints import check_references, check_constraints
from starloom.operators.joins import broadcast_if_small
from starloom.operators.running import with_cumulative_counts, value_at
from starloom.operators.sampling import stratified_sample
from starloom.schema import DIMENSIONS, FACTS, ORDER_LINE_KEY, STAR_TABLES
from starloom.star import Star


def audit_constraints(star: Star) -> DataFrame:
    """Count rows, violations, orphan facts, unused dimension rows and default usage per table."""
    table_names = ", ".join(f"'{table.name}'" for table in STAR_TABLES)
    reference_counts = check_references(
        star.facts, {table: star[table] for table in DIMENSIONS}
    )
    return (
        star.facts.sparkSession.sql(f"SELECT explode(array({table_names})) AS tabla")
        .join(
            check_constraints({table: star[table] for table in STAR_TABLES}),
            "tabla",
            "left",
        )
        .join(reference_counts, "tabla", "left")
        .selectExpr(
            "tabla",
            *(
                f"nvl({name}, 0) AS {name}"
                for name in ("filas", "repeated_keys", "bad_rows")
            ),
            *(
                f"IF(tabla = '{FACTS.name}', NULL, nvl({name}, 0)) AS {name}"
                for name in ("orphan_facts", "unused_rows")
            ),
            "default_facts",
        )
    )


def find_inconsistent_orders(star: Star) -> DataFrame:
    """Find orders with missing lines, conflicting order attributes or sales != quantity * price."""
    line_number_count = "count(DISTINCT IF(orderlinenumber > 0, orderlinenumber, NULL))"
    amount_mismatch = "abs(sales - quantityordered * priceeach) > 0.01"
    line_stats = star.facts.groupBy("ordernumber").agg(
        order_lines(),
        expr(
            f"greatest(max(orderlinenumber), 0) - {line_number_count} AS missing_lines"
        ),
        expr(f"count_if({amount_mismatch}) AS amount_mismatches"),
    )
    # Multiple distinct counts expand their input, so deduplicate to about one row per order first.
    order_attributes = {
        "days": "fecha_key",
        "customers": "cliente_id",
        "countries": "pais_key",
    }
    versions = (
        star.facts.select("ordernumber", *order_attributes.values())
        .distinct()
        .groupBy("ordernumber")
    )
    distinct_counts = versions.agg(
        *(count_distinct(key).alias(name) for name, key in order_attributes.items())
    )
    return (
        line_stats.join(distinct_counts.hint("merge"), "ordernumber")
        .filter(
            "missing_lines > 0 OR amount_mismatches > 0 OR days + customers + countries > 3"
        )
        .select(
            "ordernumber",
            "order_lines",
            "missing_lines",
            *order_attributes,
            "amount_mismatches",
        )
    )


def find_price_outliers(star: Star, factor: int = 3) -> DataFrame:
    """Find facts priced more than `factor` times above or below their product's exact median."""
    priced_facts = star.facts.filter("priceeach > 0")
    price_counts = priced_facts.groupBy(
        "producto_key", col("priceeach").alias("value")
    ).count()
    lower_median, upper_median = (
        value_at(expr(f"(seen_overall - {offset}) div 2")) for offset in (1, 0)
    )
    price_stats = (
        with_cumulative_counts(price_counts, ["producto_key"])
        .groupBy("producto_key")
        .agg(
            ((lower_median + upper_median) / 2).alias("median"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )

    def build_outlier_predicate(high_column: str, low_column: str) -> str:
        return (
            f"{high_column} > {factor:d} * median OR {factor:d} * {low_column} < median"
        )

    products_with_outliers = price_stats.filter(
        build_outlier_predicate("highest", "lowest")
    ).select("producto_key", "median")
    return (
        priced_facts.join(broadcast_if_small(products_with_outliers), "producto_key")
        .filter(build_outlier_predicate("priceeach", "priceeach"))
        .select(
            "venta_key",
            *ORDER_LINE_KEY,
            "producto_key",
            "priceeach",
            col("median").cast("double").alias("median_price"),
            safe_divide("priceeach", "median").alias("ratio"),
        )
    )


def draw_audit_sample(
    star: Star, one_in: int = 100, min_per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of facts, stratified by country and deal size, with weights."""
    sample_size = expr(
        f"greatest((stratum_size - 1) div {one_in:d} + 1, {min_per_stratum:d})"
    )
    facts = star.facts.select("venta_key", "pais_key", "dealsize", "sales")
    return stratified_sample(
        facts, ["pais_key", "dealsize"], "venta_key", sample_size, seed
    )
