"""Salted shuffle joins for skewed keys.

Adaptive execution splits a skewed key only if both sides were shuffled for that same join, and
only based on its size in bytes. Salting has neither limitation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, desc, expr, lit, xxhash64

# Approximate maximum number of narrow rows per key that one task joins.
PART_ROWS = 1 << 18
# Only the most frequent keys are salted. Any other key has under 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class HotKeys:
    """Values of the `key` columns that have too many rows for one task.

    `parts` maps the hash of each hot key to its number of salt buckets.
    """

    key: Sequence[str]
    parts: Mapping[int, int]

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str], weight: int = 1) -> HotKeys:
        """Detect hot keys in materialized rows, counting each row as `weight` narrow rows."""
        return cls.from_counts(rows.groupBy(*key).count(), key, weight)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, key: Sequence[str], weight: int = 1
    ) -> HotKeys:
        """Detect hot keys from a precomputed `count` per key."""
        num_buckets = ceil(col("count") * weight / PART_ROWS).alias("parts")
        hot_keys = counts.select(xxhash64(*key), num_buckets).filter("parts > 1")
        return cls(key, dict(hot_keys.orderBy(desc("parts")).take(MAX_HOT_KEYS)))

    def join(
        self,
        rows: DataFrame,
        right: DataFrame,
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Run the salted equivalent of `rows.join(right, key, how)`, for an inner or left join.

        Rows with a hot key, including null, are assigned to salt buckets by their `spread_by`
        columns. The rows of `right` with that key are replicated to every bucket.
        """
        if not self.parts:
            return rows.join(right, list(self.key), how)
        if rows.select(*self.key).dtypes != right.select(*self.key).dtypes:
            raise TypeError(
                f"{self.key} must have the same types on both sides to hash alike"
            )
        salted = self.with_salt(rows, spread_by)
        replicated = self._salted(right, "explode(sequence(0L, nvl(_parts, 1) - 1))")
        return salted.join(replicated.hint("merge"), [*self.key, "_salt"], how).drop(
            "_salt"
        )

    def with_salt(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add `_salt`, the row's bucket within its key, from a hash of the `spread_by` columns."""
        if not self.parts:
            return rows.withColumn("_salt", lit(0))
        return self._salted(
            rows, f"pmod(xxhash64({', '.join(spread_by)}), nvl(_parts, 1))"
        )

    def _salted(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        values_sql = ", ".join(
            f"({key_hash:d}L, {num_buckets:d}L)"
            for key_hash, num_buckets in self.parts.items()
        )
        hot_keys = rows.sparkSession.sql(
            f"SELECT * FROM VALUES {values_sql} AS hot(_hash, _parts)"
        )
        hashed = rows.withColumn("_hash", xxhash64(*self.key))
        joined = hashed.join(broadcast(hot_keys), "_hash", "left")
        return joined.withColumn("_salt", expr(salt_expr)).drop("_hash", "_parts")
