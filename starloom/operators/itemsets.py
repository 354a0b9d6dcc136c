"""Frequent itemset mining with exact support counts.

As in Apriori, candidates are extended one item at a time, and only from frequent itemsets. Baskets
remain (basket, item) rows throughout and are never collected into arrays.

A very wide basket would still cause a combinatorial explosion, so each item defers its widest
baskets, up to one fewer than the minimum support. The narrowest basket containing a frequent
itemset is then deferred by none of its items, so the itemset is still generated. Deferred baskets
are used only to count support for candidates generated from other baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    pmod,
    xxhash64,
)

from starloom.operators.joins import broadcast_if_small
from starloom.operators.rows import estimate_partition_count, top_per_group
from starloom.storage.scratch import checkpoint

WIDE_BASKET_THRESHOLD = 256
MAX_DEFERRED_BASKETS = 1000


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_support: int,
    max_size: int,
    width_threshold: int = WIDE_BASKET_THRESHOLD,
) -> dict[int, DataFrame]:
    """Return itemsets of 1 to `max_size` items found in at least `min_support` baskets, by size.

    `basket_items` has distinct (basket, item) rows and should be checkpointed. Each result has
    the items in ascending order as item_1, item_2, ... and the support count as `baskets`.
    `width_threshold` only affects performance.
    """
    frequent_items = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    frequent_items = broadcast_if_small(
        frequent_items.filter(col("baskets") >= min_support)
    )

    widths = basket_items.groupBy("basket").agg(count("*").alias("width"))
    wide_baskets = broadcast_if_small(widths.filter(col("width") > width_threshold))
    if wide_baskets.isEmpty():
        deferred = None
        non_deferred = basket_items.withColumn("salts", lit(1))
    else:
        deferred = _DeferredBaskets(
            basket_items.join(wide_baskets, "basket").join(
                frequent_items, "item", "semi"
            ),
            min_support,
        )
        non_deferred = (
            basket_items.join(deferred.contents, ["basket", "item"], "anti")
            .join(wide_baskets, "basket", "left")
            .selectExpr(
                "basket",
                "item",
                f"coalesce(ceil(width / {width_threshold}), 1) AS salts",
            )
        )

    itemsets = {1: frequent_items.withColumnRenamed("item", "item_1")}
    occurrences = non_deferred.join(frequent_items, "item", "semi").withColumnRenamed(
        "item", "item_1"
    )
    for size in range(2, max_size + 1):
        items = [f"item_{position}" for position in range(1, size + 1)]
        occurrences = checkpoint(occurrences)
        candidates = _generate_candidates(
            occurrences, items, _estimate_candidate_partitions(occurrences, items)
        )
        if size > 2:
            candidates = _with_frequent_subsets(candidates, itemsets[size - 1], items)
        if size < max_size:
            candidates = checkpoint(candidates)
        counts = candidates.groupBy(*items).agg(count("*").alias("baskets"))
        if deferred:
            counts = deferred.add_to(counts, items)
        itemsets[size] = broadcast_if_small(
            counts.filter(col("baskets") >= min_support)
        )
        occurrences = candidates.join(itemsets[size], items, "semi")
    return itemsets


def _estimate_candidate_partitions(occurrences: DataFrame, items: list[str]) -> int:
    """Estimate a partition count from the input and output row counts of `_generate_candidates`."""
    prefix_counts = occurrences.groupBy("basket", *items[:-2]).count()
    row_count = prefix_counts.selectExpr("sum(count * (count + 1) div 2)").first()[0]
    return estimate_partition_count(occurrences.sparkSession, row_count or 0)


def _generate_candidates(
    occurrences: DataFrame, items: list[str], num_partitions: int
) -> DataFrame:
    """Within each basket, self-join the frequent itemsets that differ only in their last item."""
    *prefix, last_item, new_item = items
    left = occurrences.withColumn("salt", pmod(xxhash64(last_item), col("salts")))
    right = occurrences.selectExpr(
        "basket",
        *prefix,
        f"{last_item} AS {new_item}",
        "explode(sequence(0L, salts - 1)) AS salt",
    )
    join_keys = ["basket", *prefix, "salt"]
    joined = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return joined.filter(col(last_item) < col(new_item)).drop("salt")


def _with_frequent_subsets(
    candidates: DataFrame, smaller: DataFrame, items: list[str]
) -> DataFrame:
    """Keep candidates whose subsets are all frequent. `_generate_candidates` guarantees two of them."""
    for excluded_item in items[:-2]:
        subset = [item for item in items if item != excluded_item]
        candidates = candidates.join(
            smaller.drop("baskets").toDF(*subset), subset, "semi"
        )
    return candidates


class _DeferredBaskets:
    """The widest baskets of each item, used for support counting but not candidate generation."""

    def __init__(self, wide_basket_items: DataFrame, min_support: int):
        self._min_baskets = min_support
        self._wide_contents = checkpoint(wide_basket_items)
        widest_first = ["width DESC", "basket"]
        max_deferred = min(min_support - 1, MAX_DEFERRED_BASKETS)
        self.contents = broadcast_if_small(
            top_per_group(self._wide_contents, ["item"], widest_first, max_deferred)
        )
        self._by_item = broadcast_if_small(
            self.contents.groupBy("item").agg(collect_list("basket"))
        )

    def add_to(self, counts: DataFrame, items: list[str]) -> DataFrame:
        """Add support from deferred baskets to the itemsets that could reach the minimum support."""
        for item in items:
            counts = counts.join(
                self._by_item.toDF(item, f"{item}_deferred"), item, "left"
            )
        basket_lists = array_compact(array(*(f"{item}_deferred" for item in items)))
        candidates = checkpoint(
            counts.select(
                *items,
                "baskets",
                array_distinct(flatten(basket_lists)).alias("deferred"),
            ).filter(col("baskets") + F.size("deferred") >= self._min_baskets)
        )
        occurrences = candidates.select(*items, explode("deferred").alias("basket"))
        for item in items:
            basket_items = self._wide_contents.withColumnRenamed("item", item)
            occurrences = occurrences.join(basket_items, ["basket", item], "semi")
        return (
            candidates.select(*items, "baskets")
            .union(occurrences.select(*items, lit(1)))
            .groupBy(*items)
            .agg(F.sum("baskets").alias("baskets"))
        )
