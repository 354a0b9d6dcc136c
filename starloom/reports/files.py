"""Reports on raw delivered files, before cleaning. All reports take the output of `parse_files`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    asc_nulls_last,
    col,
    desc,
    expr,
    isnull,
    lit,
    sort_array,
    when,
)

from starloom.cleaning.exports import parse_numeric_columns
from starloom.functions import export_text as text
from starloom.functions.measures import zero_if_null, order_lines
from starloom.operators.columns import derive_columns
from starloom.operators.rows import union_all
from starloom.schema import REQUIRED_COLUMNS, UNKNOWN
from starloom.sources.deliveries import with_export_columns
from starloom.storage.scratch import checkpoint


def raw_country() -> Column:
    """Return the raw `country`, replacing only nulls and empty strings with UNKNOWN."""
    return expr(f"IF(country != '', country, '{UNKNOWN}') AS country")


def totals_by_country(parsed_df: DataFrame) -> DataFrame:
    """Aggregate records, sales and unparseable amounts by country, plus a grand total (`is_total`)."""
    records_df = with_export_columns(
        parsed_df.filter("record_no > 0"), "country", "sales"
    ).selectExpr("country", "sales", "sales != '' AS has_amount")
    country_totals_df = checkpoint(
        parse_numeric_columns(records_df, "sales")
        .groupBy(raw_country())
        .agg(
            order_lines(),
            zero_if_null(F.sum("sales")).alias("total_sales"),
            expr("count_if(has_amount AND sales IS NULL) AS bad_amounts"),
        )
    )
    measures = (
        zero_if_null(F.sum(name)).alias(name) for name in country_totals_df.columns[1:]
    )
    grand_total_df = country_totals_df.agg(lit(True).alias("is_total"), *measures)
    return union_all(
        [country_totals_df.selectExpr("false AS is_total", "*"), grand_total_df]
    )


def sales_by_productline(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return sales by raw product line in descending order, and the files that were skipped."""
    has_columns_sql = (
        "array_contains(header, 'productline') AND array_contains(header, 'sales')"
    )
    records_df = with_export_columns(parsed_df, "productline", "sales").selectExpr(
        f"coalesce(problem, IF({has_columns_sql}, NULL, 'absent_column')) AS problem",
        "file_id",
        "record_no",
        "productline",
        "sales",
    )
    totals_df = checkpoint(
        parse_numeric_columns(records_df, "sales")
        .groupBy(
            "problem",
            expr("IF(problem IS NULL, NULL, file_id) AS file_id"),
            expr(
                f"IF(problem IS NULL, {text.null_if_missing('productline')}, NULL) AS productline"
            ),
        )
        .agg(
            zero_if_null(F.sum("sales")).alias("total_sales"),
            F.max("record_no").alias("last"),
        )
    )
    report_df = totals_df.filter("problem IS NULL AND last > 0").select(
        "productline", "total_sales"
    )
    skipped_df = totals_df.filter("problem IS NOT NULL").select("file_id", "problem")
    return (
        report_df.orderBy(desc("total_sales"), asc_nulls_last("productline")),
        skipped_df,
    )


def quality_summary(parsed_df: DataFrame) -> DataFrame:
    """Return row, column, missing cell and duplicate counts and total sales per readable file."""
    normalized_fields_sql = (
        f"transform(fields, field -> nvl({text.null_if_missing('field')}, ''))"
    )
    padded_fields_sql = f"concat({normalized_fields_sql}, array_repeat('', size(header) - size(fields)))"
    records_df = derive_columns(
        with_export_columns(parsed_df, "sales"), {"cells": padded_fields_sql}
    )
    measures = [
        "max(record_no) AS rows",
        "max(size(header)) FILTER (WHERE problem IS NULL) AS columns",
        "sum(IF(record_no > 0, size(header) - size(array_remove(cells, '')), 0)) AS null_cells",
        f"""max(record_no) - count(DISTINCT IF(record_no > 0, {text.fingerprint('cells')}, NULL))
            AS duplicate_rows""",
        "nvl(sum(sales), 0) AS sales_sum",
    ]
    file_stats_df = (
        parse_numeric_columns(records_df, "sales")
        .groupBy("file_id")
        .agg(*map(expr, measures))
    )
    return file_stats_df.filter("columns IS NOT NULL")


def schema_check(parsed_df: DataFrame) -> DataFrame:
    """Report whether each file is readable and how its header differs from the required columns."""
    files_df = parsed_df.groupBy("file_id", "problem", "header").agg(
        expr("count_if(size(fields) < size(header)) AS short_records")
    )
    required_cols = lit(list(REQUIRED_COLUMNS))
    details = {
        "absent_columns": array_join(
            sort_array(array_except(required_cols, "header")), ","
        ),
        "extra_columns": array_join(
            sort_array(array_except("header", required_cols)), ","
        ),
        "short_records": col("short_records"),
    }
    is_readable = isnull("problem")
    return files_df.select(
        "file_id",
        "problem",
        *(when(is_readable, details[name]).alias(name) for name in details),
    )
