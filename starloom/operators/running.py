"""Running totals and exact quantiles for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
)

from starloom.functions.measures import zero_if_null
from starloom.operators.joins import join_with_nulls
from starloom.storage.scratch import checkpoint


def with_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    amounts: dict[str, Column],
    previous: str | None = None,
) -> DataFrame:
    """Add running totals of `amounts` per group, sorted by `order`, which must have no ties.

    Each amount adds `<name>`, the sum up to and including the current row, and `<name>_overall`,
    the group total. `previous` names a column that is non-decreasing along `order`; its value
    in the preceding row is added as `previous_<name>`.

    A plain window would put a whole group in one task. Instead, the rows are range-partitioned,
    and each partition's running totals are offset by the totals of the preceding partitions.
    """
    partition_cols = ["_range", *group]
    partitioned = checkpoint(
        df.repartitionByRange(*group, *order).withColumn("_range", spark_partition_id())
    )
    window = Window.partitionBy(*partition_cols)
    ordered_window = window.orderBy(*order)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    columns = {}
    for name, amount in amounts.items():
        columns[name] = F.sum(amount).over(running_window) + zero_if_null(
            f"_carry.{name}"
        )
        columns[f"{name}_overall"] = coalesce(
            f"_carry.{name}_overall", F.sum(amount).over(window)
        )
    if previous:
        columns[f"previous_{previous}"] = coalesce(
            lag(previous).over(ordered_window), "_carry.last"
        )

    # Only the first and last group of a partition can span other partitions, so at most two rows
    # per shuffle partition are broadcast.
    offsets = broadcast(
        _compute_partition_offsets(partitioned, group, amounts, previous)
    )
    joined = join_with_nulls(partitioned, offsets, partition_cols, "left")
    return joined.withColumns(columns).drop("_range", "_carry")


def _compute_partition_offsets(
    partitioned: DataFrame,
    group: Sequence[str],
    amounts: dict[str, Column],
    previous: str | None,
) -> DataFrame:
    """Compute the offsets, totals and preceding value for groups that span several partitions."""
    subtotals = partitioned.groupBy("_range", *group).agg(
        F.max(previous or lit(0)).alias("_last"),
        *(F.sum(amount).alias(name) for name, amount in amounts.items()),
    )
    group_window = Window.partitionBy(*group)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = struct(
        F.max("_last").over(preceding_window).alias("last"),
        *(F.sum(name).over(preceding_window).alias(name) for name in amounts),
        *(F.sum(name).over(group_window).alias(f"{name}_overall") for name in amounts),
    )
    return (
        subtotals.withColumns(
            {"_carry": offsets, "_pieces": count("*").over(group_window)}
        )
        .filter("_pieces > 1")
        .select("_range", *group, "_carry")
    )


def with_cumulative_counts(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Prepare a table with one `count` per group and `value` for `value_at` and `quantile`.

    Adds `seen`, the cumulative count including the value, and `seen_overall`, the group total.
    """
    return with_running_totals(counts, group, ["value"], {"seen": col("count")})


def value_at(position: Column) -> Column:
    """Aggregate `with_cumulative_counts` output to the value at a zero-based sorted `position`."""
    return F.min(when(col("seen") > position, col("value")))


def quantile(share: float) -> Column:
    """Aggregate `with_cumulative_counts` output to an exact, linearly interpolated quantile."""
    position = (col("seen_overall") - 1) * share
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))
