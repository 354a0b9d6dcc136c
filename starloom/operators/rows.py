"""Helpers to rank, deduplicate, repartition, union and create DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

# Approximate maximum number of narrow rows that one task groups or sorts in memory.
TASK_ROWS = 1 << 19


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Return the top `count` rows per group, ranked from 1 in `place`. Nulls group together.

    `order` holds SQL sort expressions such as "sales DESC". For a `count` of up to 1,000, Spark
    also applies the limit before the shuffle, so a large group shuffles only `count` rows per task.
    """
    window = f"PARTITION BY {', '.join(group)} ORDER BY {', '.join(order)}"
    ranked = rows.selectExpr("*", f"row_number() OVER ({window}) AS place")
    return ranked.filter(f"place <= {count:d}")


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by `order`, which `dropDuplicates` does not guarantee."""
    return top_per_group(rows, key, order, 1).drop("place")


def pre_deduplicate(
    rows: DataFrame, columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Partially deduplicate on `columns`, keeping at least the first row of each by `order`.

    Returns only `columns` and `order`. Uses hash aggregation, so a subsequent `first_per_key` has
    few rows left to sort.
    """
    *leading_cols, last_col = order
    return rows.groupBy(*columns, *leading_cols).agg(
        expr(f"min({last_col}) AS {last_col}")
    )


def repeated_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row."""
    return rows.groupBy(*key).count().filter("count > 1").drop("count")


def ensure_min_partitions(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition materialized rows across all cores, unless they have enough partitions."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, *unique_key)
        if rows.rdd.getNumPartitions() < cores
        else rows
    )


def estimate_partition_count(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses all cores and limits each task to about `TASK_ROWS` rows.

    Spark sizes tasks by input bytes, which is a poor estimate when a join multiplies the rows.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create one row of literals, such as a default member or the total of an empty report."""
    return spark.sql(
        "SELECT " + ", ".join(f":{name} AS {name}" for name in values), values
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS row) LIMIT 0"
    )
