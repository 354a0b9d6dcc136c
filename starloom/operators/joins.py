"""Joins between a large table and a derived DataFrame whose size is not known in advance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, shiftright

from starloom.operators.skew import HotKeys
from starloom.storage.scratch import checkpoint

# Maximum broadcast size. Nothing is broadcast if the session has disabled broadcast joins.
BROADCAST_BYTES = 32 << 20
# Maximum number of key range predicates pushed down to a scan.
MAX_KEY_RANGES = 32

_MAX_BUCKETS = 4096
_ROW_OVERHEAD_BYTES = 32


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and broadcast it if it fits the size threshold.

    Spark estimates the size of a derived table from its inputs, and would shuffle the large side
    before runtime statistics are available. A table above the threshold uses a sort-merge join.
    The checkpoint matters there too: adaptive execution splits a skewed key only if both sides
    are shuffled for the join itself, which is not the case for a side just grouped by that key.
    """
    df = checkpoint(df)
    return broadcast(df) if _is_broadcastable(df) else df.hint("merge")


def join_lookups(
    rows: DataFrame, lookups: Mapping[str, DataFrame], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join materialized rows to each materialized lookup table on its key, handling skew.

    Small lookup tables are broadcast. The others use a shuffle join in which hot keys are salted
    by the `spread_by` columns to distribute their rows across tasks.
    """
    joined = rows
    for key, lookup in lookups.items():
        if _is_broadcastable(lookup):
            joined = joined.join(broadcast(lookup), key, "left")
        else:
            joined = HotKeys.of(rows, [key]).join(
                joined, lookup.hint("merge"), spread_by, "left"
            )
    return joined


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys`, for reuse by several downstream steps.

    A small key set is broadcast to each step. A large one needs a shuffle join, so the result is
    checkpointed.
    """
    keys = checkpoint(keys)
    if _is_broadcastable(keys):
        return rows.join(broadcast(keys), keys.columns, "anti")
    return checkpoint(rows.join(keys.hint("merge"), keys.columns, "anti"))


def prune_by_key_ranges(
    stored: DataFrame, key: Sequence[str], sought: DataFrame
) -> DataFrame:
    """Prune a large table to the rows whose integer key may match a row in `sought`.

    A plain join would shuffle every stored key even for ten new rows. Instead, range predicates
    let the scan skip data outside the key ranges of `sought`. If those keys are small enough to
    broadcast, a semi join also narrows the result to exact matches.
    """
    sought = sought.selectExpr(*key)
    ranges, key_count = _compute_key_ranges(sought, key[0])
    predicate = " OR ".join(
        f"{key[0]} BETWEEN {low}L AND {high}L" for low, high in ranges
    )
    stored = stored.filter(predicate or "false")
    if key_count * (8 * len(key) + _ROW_OVERHEAD_BYTES) <= get_broadcast_threshold(
        sought
    ):
        return stored.join(broadcast(sought), list(key), "semi")
    return stored.hint("merge")


def get_candidate_keys(
    stored: DataFrame, key: Sequence[str], sought: DataFrame
) -> DataFrame:
    """Return only the key columns of the rows selected by `prune_by_key_ranges`."""
    return prune_by_key_ranges(stored.selectExpr(*key), key, sought)


def _compute_key_ranges(
    rows: DataFrame, column: str
) -> tuple[list[tuple[int, int]], int]:
    """Return ranges that cover a column, split at its widest gaps, and its non-null count.

    An outlier, such as a resent line from years ago, gets its own range instead of widening one.
    """
    non_null = rows.filter(col(column).isNotNull())
    for shift in range(8, 64, 6):
        grouped = non_null.groupBy(shiftright(column, shift).alias("cell"))
        bounds = grouped.agg(
            F.min(column).alias("low"), F.max(column).alias("high"), count("*")
        )
        if len(buckets := bounds.orderBy("cell").take(_MAX_BUCKETS)) < _MAX_BUCKETS:
            break
    by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1].high - buckets[i].low
    )
    splits = sorted({0, *by_gap[: MAX_KEY_RANGES - 1], len(buckets)})
    ranges = [
        (buckets[start].low, buckets[end - 1].high) for start, end in pairwise(splits)
    ]
    return ranges, sum(bucket[-1] for bucket in buckets)


def _is_broadcastable(df: DataFrame) -> bool:
    size_bytes = df.selectExpr(
        f"sum(octet_length(string(struct(*))) + {_ROW_OVERHEAD_BYTES})"
    ).first()[0]
    return (size_bytes or 0) <= get_broadcast_threshold(df)


def get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the broadcast limit in bytes for the session of `rows`, or -1 if disabled."""
    threshold = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return -1 if threshold.startswith("-") else BROADCAST_BYTES


def join_with_nulls(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the `key` columns using null-safe equality, keeping only the left key columns."""
    aliases = {name: f"_right_{name}" for name in key}
    conditions = [expr(f"{name} <=> {alias}") for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
