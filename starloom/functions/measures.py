"""Measure definitions shared by all reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

MONEY_TOTAL = "decimal(24,2)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def cast_money_total(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used for report totals, treating null as 0."""
    return zero_if_null(amount).cast(MONEY_TOTAL)


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of an amount, or 0 for a group with no non-null values."""
    return cast_money_total(F.sum(amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0.

    Both are cast first, because dividing high-precision decimals keeps as few as six places.
    """
    numerator, denominator = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def growth_rate(current: Column, previous: Column) -> Column:
    """Return the relative change from `previous`, or null if `previous` is null or 0."""
    return safe_divide(current - previous, previous)


def category_share(measure: str, *partition_columns: str) -> Column:
    """Return each row's share of the `measure` total within its window partition.

    Each partition runs in a single task, so use this only on aggregated report rows (one per
    status, country or product line). Use `operators.running` if the row count grows with the data.
    """
    return safe_divide(
        measure, F.sum(measure).over(Window.partitionBy(*partition_columns))
    )


def count_true(conditions: Iterable[str]) -> str:
    """Build SQL that counts the true conditions in a row. Conditions must be non-null."""
    return " + ".join(["0", *(f"int({condition})" for condition in conditions)])


def order_lines() -> Column:
    """Count the order lines in a group."""
    return expr("count(*) AS order_lines")


def orders() -> Column:
    """Return the exact count of distinct orders in a group."""
    return expr("count(DISTINCT ordernumber) AS orders")


def total_sales(amount: str = "sales") -> Column:
    """Sum a group's sales across all line statuses, including negative amounts."""
    return money_sum(amount).alias("total_sales")
