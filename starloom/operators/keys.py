"""Surrogate key generation without a central counter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, monotonically_increasing_id


def fill_surrogate_keys(
    df: DataFrame, column: str, order: Sequence[str], above: int
) -> DataFrame:
    """Fill nulls in `column` with unique surrogate keys greater than `above`.

    Each partition is sorted by `order` and assigns keys from its own range. This needs no shuffle,
    and a retried task generates the same keys. A bigint holds a billion such ranges.

    The keys depend on the partitioning, so this must be the last step before a write, and
    downstream consumers must read the keys from the written table.
    """
    new_key = monotonically_increasing_id() + (above + 1)
    return df.sortWithinPartitions(*order).withColumn(column, coalesce(column, new_key))
