"""Data profiling for raw export records, before cleaning and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnull,
    lit,
)

from starloom.cleaning.exports import NUMERIC_FIELDS, parse_numeric_columns
from starloom.functions import export_text as text
from starloom.functions.measures import (
    count_true,
    zero_if_null,
    order_lines,
    safe_divide,
)
from starloom.operators.columns import derive_columns
from starloom.operators.running import with_cumulative_counts, quantile
from starloom.schema import EXPORT_COLUMNS
from starloom.storage.scratch import checkpoint

BUSINESS_COLUMNS = ("status", "productline", "country", "territory", "dealsize")
HIGH_CARDINALITY_COLUMNS = ("customername", "productcode", "city")


def summarize_quality(records: DataFrame) -> DataFrame:
    """Return a one-row summary of row, column, null and duplicate counts and total sales."""
    normalized = derive_columns(
        records, {name: text.null_if_missing(name) for name in EXPORT_COLUMNS}
    )
    fingerprint = text.fingerprint(*(f"nvl({name}, '')" for name in EXPORT_COLUMNS))
    null_count = count_true(f"{name} IS NULL" for name in EXPORT_COLUMNS)
    rows = derive_columns(
        normalized, {"fingerprint": fingerprint, "missing": null_count}
    )
    return parse_numeric_columns(rows, "sales").agg(
        count("*").alias("rows"),
        lit(len(EXPORT_COLUMNS)).alias("columns"),
        zero_if_null(F.sum("missing")).alias("null_cells"),
        (count("*") - count_distinct("fingerprint")).alias("duplicate_rows"),
        zero_if_null(F.sum("sales")).alias("sales_sum"),
    )


def _unpivot_columns(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot `columns` into (column_name, value) rows, converting missing values to null."""
    unpivoted = records.unpivot([], list(columns), "column_name", "value")
    return derive_columns(unpivoted, {"value": text.null_if_missing("value")})


def _count_values(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts per column, with at least one row per column even for empty input."""
    column_names = explode(lit(list(columns)))
    zero_counts = records.sparkSession.range(1, numPartitions=1).select(
        column_names, lit(None), lit(0)
    )
    return (
        _unpivot_columns(records, columns)
        .groupBy("column_name", "value")
        .count()
        .union(zero_counts)
    )


def profile_columns(
    records: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Profile each column's missing, blank and padded values, cardinality, lengths and mode."""
    counts = derive_columns(
        _count_values(records, columns), {"trimmed": text.trim_whitespace("value")}
    )
    measures = [
        "sum(IF(value IS NULL, count, 0)) AS missing",
        "sum(IF(trimmed = '', count, 0)) AS blank",
        "sum(IF(trimmed NOT IN ('', value), count, 0)) AS padded",
        "count(value) AS distinct_values",
        "min(length(value)) AS min_length",
        "max(length(value)) AS max_length",
        "min_by(value, (-count, value)) FILTER (WHERE value IS NOT NULL) AS top_value",
        "max(IF(value IS NULL, 0, count)) AS top_count",
    ]
    return counts.groupBy("column_name").agg(*map(expr, measures))


def compute_value_shares(
    records: DataFrame, columns: Sequence[str] = BUSINESS_COLUMNS
) -> DataFrame:
    """Return each raw value's count and share per column, grouping missing values under null."""
    counts = (
        _unpivot_columns(records, columns)
        .groupBy("column_name", "value")
        .agg(order_lines())
    )
    return counts.withColumn(
        "share", safe_divide("order_lines", records.groupBy().count().scalar())
    )


def profile_numeric_columns(records: DataFrame) -> DataFrame:
    """Compute counts, summary statistics and exact quartiles for the four numeric columns.

    Statistics are derived from value counts, so each distinct string is parsed once and a
    value repeated across millions of lines is reduced to one row.
    """
    raw_counts = _count_values(records, list(NUMERIC_FIELDS)).withColumn(
        "absent", isnull("value")
    )
    counts = checkpoint(
        parse_numeric_columns(raw_counts, "value")
        .groupBy("column_name", "absent", "value")
        .agg(F.sum("count").alias("count"))
    )
    measures = [
        "sum(IF(absent, count, 0)) AS missing",
        "sum(IF(value IS NULL, 0, count)) AS numbers",
        "sum(IF(value IS NULL AND NOT absent, count, 0)) AS unreadable",
        "sum(IF(value < 0, count, 0)) AS negatives",
        "min(value) AS minimum",
        "max(value) AS maximum",
        "try_divide(sum(value * count), sum(IF(value IS NULL, 0, count))) AS mean",
    ]
    column_stats = checkpoint(counts.groupBy("column_name").agg(*map(expr, measures)))
    # The column statistics are safe to broadcast: four rows, one per column.
    distribution_stats = (
        with_cumulative_counts(counts.filter("value IS NOT NULL"), ["column_name"])
        .join(broadcast(column_stats), "column_name")
        .groupBy("column_name")
        .agg(
            expr(
                "sqrt(try_divide(sum(count * pow(value - mean, 2)), sum(count) - 1)) AS stddev"
            ),
            quantile(0.25).alias("q1"),
            quantile(0.5).alias("median"),
            quantile(0.75).alias("q3"),
        )
    )
    return column_stats.join(distribution_stats, "column_name", "left")


def find_frequent_values(
    records: DataFrame,
    columns: Sequence[str] = HIGH_CARDINALITY_COLUMNS,
    share: float = 0.01,
) -> DataFrame:
    """Find values with a relative frequency of at least `share`, using a fixed-size top-k sketch.

    The sketch's frequency error is below `share / 10`, so a threshold of `0.75 * share` includes
    every frequent value and excludes any whose true frequency is below `share / 2`.
    """
    top_k = int(2 / share)
    max_items_tracked = int(40 / share)
    sketches = (f"""struct('{name}' AS column_name, count({name}) AS values_seen,
                   approx_top_k({name}, {top_k}, {max_items_tracked}) FILTER (WHERE {name} IS NOT NULL) AS top)
        """ for name in columns)
    return (
        derive_columns(records, {name: text.null_if_missing(name) for name in columns})
        .selectExpr(f"array({', '.join(sketches)}) AS sketches")
        .selectExpr("inline(sketches)")
        .selectExpr(
            "column_name", "inline(top) AS (value, approx_lines)", "values_seen"
        )
        .filter(col("approx_lines") >= col("values_seen") * (0.75 * share))
    )
