"""Audits of the export records that cleaning and insert-only loads drop, modify or reject."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starloom.cleaning.exports import (
    NUMERIC_FIELDS,
    STAR_VALIDATION_RULES,
    TEXT_FIELDS,
    clean_lines,
    get_loadable_lines,
    cast_records,
    parse_line_key_and_date,
)
from starloom.functions import export_text as text
from starloom.functions.dates import arrival_delay_days, year_and_month
from starloom.functions.measures import count_true, order_lines
from starloom.operators.columns import (
    derive_columns,
    add_codegen_barrier,
    filter_without_pushdown,
)
from starloom.operators.joins import broadcast_if_small, join_with_nulls
from starloom.operators.rows import first_per_key, repeated_keys, union_all
from starloom.operators.sieve import Sieve
from starloom.schema import EXPORT_COLUMNS, ORDER_LINE_KEY, REQUIRED_COLUMNS
from starloom.storage.scratch import checkpoint

_SALT_BUCKETS = 256


def _evaluate_first_records(typed_records: DataFrame, *audit_exprs: str) -> DataFrame:
    """Return `dated` and `audit_exprs` for the first record of each order line key."""
    # Project before deduplicating so that only the keys and audit columns are shuffled.
    audit_rows = add_codegen_barrier(typed_records).selectExpr(
        *ORDER_LINE_KEY, "row_id", "orderdate IS NOT NULL AS dated", *audit_exprs
    )
    return first_per_key(audit_rows, ORDER_LINE_KEY, ["row_id"])


def build_cleaning_funnel(records: DataFrame) -> DataFrame:
    """Count the rows dropped and values filled with defaults during cleaning, per source file."""
    unknown_count = count_true(
        f"{text.null_if_missing(name)} IS NULL" for name in TEXT_FIELDS
    )
    zeroed_count = count_true(f"written_{name} IS NULL" for name in NUMERIC_FIELDS)
    blank_count = count_true(f"{name} = ''" for name in TEXT_FIELDS)
    typed_records = cast_records(derive_columns(records, {"unknown": unknown_count}))
    first_records = _evaluate_first_records(
        typed_records,
        "source_file",
        "unfit",
        "unknown",
        f"{zeroed_count} AS zeroed",
        f"{blank_count} AS blank",
    )
    measures = [
        "count_if(NOT dated) AS no_date",
        "count_if(dated) AS clean_lines",
        "count_if(dated AND unfit) AS unfit_lines",
        *(
            f"sum(IF(dated, {kind}, 0)) AS {kind}_cells"
            for kind in ("zeroed", "unknown", "blank")
        ),
    ]
    cleaning_counts = first_records.groupBy("source_file").agg(*map(expr, measures))
    input_counts = records.groupBy("source_file").agg(count("*").alias("rows_in"))
    return (
        input_counts.join(cleaning_counts, "source_file", "left")
        .fillna(0)
        .selectExpr(
            "source_file",
            "rows_in",
            "rows_in - no_date - clean_lines AS repeated",
            *cleaning_counts.columns[1:],
        )
    )


def count_constraint_violations(records: DataFrame) -> DataFrame:
    """Count the cleaned lines violating each star schema constraint, with the first row ID."""
    rule_exprs = (
        f"""struct('{name}' AS column_name, '{rule.kind}' AS rule,
                   count_if(broken[{index}]) AS violations,
                   min(row_id) FILTER (WHERE broken[{index}]) AS first_row_id)"""
        for index, (name, rule) in enumerate(STAR_VALIDATION_RULES.items())
    )
    violation_flags = ", ".join(rule.broken for rule in STAR_VALIDATION_RULES.values())
    lines = _evaluate_first_records(
        cast_records(records), f"IF(unfit, array({violation_flags}), NULL) AS broken"
    )
    invalid_lines = lines.filter("dated AND broken IS NOT NULL")
    counts = invalid_lines.selectExpr(f"array({', '.join(rule_exprs)}) AS rules")
    return counts.selectExpr("inline(rules)")


def find_rejected_records(records: DataFrame, facts: DataFrame) -> DataFrame:
    """Return records a load would not insert, with the first matching `reason` and raw values."""
    typed_records = cast_records(
        records.withColumn("original", struct(*EXPORT_COLUMNS))
    )
    duplicate_keys = checkpoint(
        union_all(
            [
                typed_records.select(*ORDER_LINE_KEY, "row_id"),
                facts.select(*ORDER_LINE_KEY),
            ]
        )
        .groupBy(*ORDER_LINE_KEY)
        .agg(
            F.min("row_id").alias("first_row_id"),
            count("*").alias("holders"),
            bool_or(isnull("row_id")).alias("stored"),
        )
        .filter("holders > 1 AND first_row_id IS NOT NULL")
    )
    reason = """CASE WHEN row_id > first_row_id THEN 'repeated_pair'
                     WHEN orderdate IS NULL THEN 'no_date'
                     WHEN unfit THEN 'unfit'
                     WHEN stored THEN 'already_stored' END"""
    # Valid records with a unique key become new facts, so filter them out before the shuffle.
    flagged = Sieve(duplicate_keys.select(*ORDER_LINE_KEY)).flag(typed_records)
    candidates = filter_without_pushdown(
        flagged, "caught OR orderdate IS NULL OR unfit"
    )
    # Salt null order numbers to avoid skew: a feed without them puts all records on one join key.
    num_salts = f"IF(ordernumber IS NULL, {_SALT_BUCKETS}, 1)"
    duplicate_keys = duplicate_keys.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS salt"
    )
    salted = candidates.selectExpr("*", f"pmod(hash(row_id), {num_salts}) AS salt")
    lines = join_with_nulls(
        salted, duplicate_keys.hint("merge"), [*ORDER_LINE_KEY, "salt"], "left"
    )
    return filter_without_pushdown(
        lines.withColumn("reason", expr(reason)), "reason IS NOT NULL"
    ).select(
        "row_id",
        "source_file",
        "reason",
        expr("nullif(first_row_id, row_id) AS first_row_id"),
        "original.*",
    )


def find_duplicate_lines(records: DataFrame) -> DataFrame:
    """Find duplicate order line keys, flagged as `lost` if only a later record has a valid date."""
    value_exprs = (
        text.null_if_missing(name)
        for name in REQUIRED_COLUMNS
        if name not in ORDER_LINE_KEY
    )
    keyed = parse_line_key_and_date(
        records.selectExpr("*", f"array({', '.join(value_exprs)}) AS version")
    )
    keyed = filter_without_pushdown(
        keyed, " AND ".join(f"{name} IS NOT NULL" for name in ORDER_LINE_KEY)
    )
    duplicates = keyed.join(
        broadcast_if_small(repeated_keys(keyed, ORDER_LINE_KEY)),
        list(ORDER_LINE_KEY),
        "semi",
    )
    dated_row_id = when(isnotnull("orderdate"), col("row_id"))
    return duplicates.groupBy(*ORDER_LINE_KEY).agg(
        count("*").alias("copies"),
        count_distinct("version").alias("versions"),
        count_distinct("source_file").alias("deliveries"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        coalesce(F.min(dated_row_id) > F.min("row_id"), lit(False)).alias("lost"),
    )


def find_product_conflicts(records: DataFrame) -> DataFrame:
    """Return conflicting versions of product attributes. `is_first` marks the one a load keeps."""
    product_versions = checkpoint(
        get_loadable_lines(records)
        .groupBy("productcode", "productline", "msrp")
        .agg(
            order_lines(),
            expr("date(min(orderdate)) AS first_day"),
            expr("date(max(orderdate)) AS last_day"),
            F.min("row_id").alias("row_id"),
        )
    )
    version_counts = product_versions.groupBy("productcode").agg(
        count("*").alias("versions"), F.min("row_id").alias("first_row_id")
    )
    return product_versions.join(
        broadcast_if_small(version_counts.filter("versions > 1")), "productcode"
    ).selectExpr(
        *product_versions.drop("row_id").columns, "row_id = first_row_id AS is_first"
    )


def compute_arrival_delays(records: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Summarize the days from order date to arrival for cleaned lines, by arrival month."""
    month_window = Window.partitionBy("anio", "mes")
    delays = (
        clean_lines(records)
        .groupBy(*year_and_month("received_at"), arrival_delay_days().alias("delay"))
        .count()
        .withColumn("so_far", F.sum("count").over(month_window.orderBy("delay")))
        .withColumn("overall", F.sum("count").over(month_window))
    )
    measures = [
        "sum(count) AS order_lines",
        "sum(IF(delay < 0, count, 0)) AS dated_ahead",
        f"sum(IF(delay > {late_after_days:d}, count, 0)) AS late",
        "min(delay) FILTER (WHERE so_far >= 0.50 * overall) AS median_delay",
        "min(delay) FILTER (WHERE so_far >= 0.95 * overall) AS p95_delay",
        "max(delay) AS max_delay",
    ]
    return delays.groupBy("anio", "mes").agg(*map(expr, measures))
