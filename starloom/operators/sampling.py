"""Stratified random sampling with exact sample sizes, for strata of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, least, lit, xxhash64

from starloom.operators.joins import broadcast_if_small, join_with_nulls
from starloom.operators.running import with_running_totals
from starloom.storage.scratch import checkpoint

# The probability that a stratum has too few candidates is below exp(-_OVERSAMPLING_MARGIN).
_OVERSAMPLING_MARGIN = 60


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, sample_size: Column, seed: int
) -> DataFrame:
    """Sample `sample_size` rows from each stratum, or all of its rows if it has fewer.

    `sample_size` is an expression that may reference `stratum_size`. The rows with the lowest hash
    of their unique `key` are selected, so the result is independent of row order. Only rows below
    a threshold that almost certainly leaves enough candidates are sorted (Meng, "Scalable
    Simple Random Sampling and Stratified Sampling", 2013). Adds `stratum_size` and `weight`.
    """
    quotas = df.groupBy(*strata).agg(count("*").alias("stratum_size"))
    quotas = broadcast_if_small(
        quotas.withColumn("quota", least(sample_size, "stratum_size"))
    )
    threshold = f"quota + {_OVERSAMPLING_MARGIN} + sqrt({_OVERSAMPLING_MARGIN} * ({_OVERSAMPLING_MARGIN} + 2 * quota))"
    candidates = checkpoint(
        join_with_nulls(df, quotas, strata)
        .withColumn("lot", xxhash64(key, lit(seed)) / 2.0**64 + 0.5)
        .filter(f"lot * stratum_size <= {threshold}")
    )
    ranked = with_running_totals(candidates, strata, ["lot", key], {"draw": lit(1)})
    return ranked.filter("draw <= quota").selectExpr(
        *df.columns, "stratum_size", "stratum_size / quota AS weight"
    )
