"""Type 2 slowly changing dimension (SCD) for the customer history that upserts overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, row_number, struct

from starloom.functions.measures import (
    cast_money_total,
    zero_if_null,
    order_lines,
    total_sales,
)
from starloom.loads.staged_facts import fact_candidates
from starloom.operators.rows import first_per_key, union_all
from starloom.schema import CUSTOMERS, ORDER_LINE_KEY


def build_customer_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Build each customer's versions, numbered from 1 and effective `from_batch` until `to_batch`.

    The existing row is the first version. A valid `incoming` row starts a new one if it differs
    from the previous row, unless its ID is duplicated within the batch. Null bounds are open-ended.
    """
    attributes = struct(*CUSTOMERS.attributes)
    by_batch = (
        union_all([incoming, existing])
        .groupBy("cliente_id", col("batch_no").alias("from_batch"))
        .agg(F.max(attributes).alias("details"), count("*").alias("copies"))
        .filter("copies = 1")
    )
    # Each customer now has at most one row per batch, regardless of duplicates in the input.
    customer_window = Window.partitionBy("cliente_id").orderBy("from_batch")
    has_changed = ~col("details").eqNullSafe(lag("details").over(customer_window))
    return (
        by_batch.withColumn("opens", has_changed)
        .filter("opens")
        .select(
            "cliente_id",
            row_number().over(customer_window).alias("version"),
            "details.*",
            "from_batch",
            lead("from_batch").over(customer_window).alias("to_batch"),
        )
    )


def with_sales(versions: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the count and total sales of valid staged lines in each version's effective range."""
    by_batch = (
        first_per_key(fact_candidates(sales), ORDER_LINE_KEY, ["row_id"])
        .groupBy("cliente_id", "batch_no")
        .agg(order_lines(), total_sales())
    )
    by_version = (
        by_batch.join(versions, "cliente_id")
        .filter(
            "(from_batch <= batch_no) IS NOT FALSE AND (batch_no < to_batch) IS NOT FALSE"
        )
        .groupBy("cliente_id", "version")
        .agg(F.sum("order_lines").alias("order_lines"), total_sales("total_sales"))
    )
    totals = {
        "order_lines": zero_if_null("order_lines"),
        "total_sales": cast_money_total("total_sales"),
    }
    return versions.join(by_version, ["cliente_id", "version"], "left").withColumns(
        totals
    )
