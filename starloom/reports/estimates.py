"""Sketch-based approximate metrics, for when exact results don't justify the shuffle cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from starloom.functions.measures import zero_if_null, order_lines, total_sales
from starloom.operators.rows import union_all
from starloom.star import Star

# 2^14 buckets give a standard error under 1% at 16 KB per sketch.
HLL_LG_CONFIG_K = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
TICKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_sketches(star: Star) -> DataFrame:
    """Return monthly order line counts with HyperLogLog sketches of orders and customers."""
    return (
        star.facts.join(star.dates, "fecha_key")
        .groupBy("anio", "mes")
        .agg(
            order_lines(),
            hll_sketch_agg("ordernumber", HLL_LG_CONFIG_K).alias("order_sketch"),
            # Hash the ID first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("cliente_id"), HLL_LG_CONFIG_K).alias(
                "customer_sketch"
            ),
        )
    )


def _sketch_union_aggregates() -> list[Column]:
    return [
        zero_if_null(F.sum("order_lines")).alias("order_lines"),
        hll_sketch_estimate(hll_union_agg("order_sketch")).alias("approx_orders"),
        hll_sketch_estimate(hll_union_agg("customer_sketch")).alias("approx_customers"),
    ]


def estimate_distinct_between(
    sketches_df: DataFrame, first_month: int, last_month: int
) -> DataFrame:
    """Count lines and estimate distinct orders and customers over an inclusive yyyymm range.

    Requires only the output of `monthly_sketches`.
    """
    in_range = expr("anio * 100 + mes").between(first_month, last_month)
    return sketches_df.filter(in_range).agg(*_sketch_union_aggregates())


def estimate_distinct_by_period(sketches_df: DataFrame) -> DataFrame:
    """Count lines and estimate distinct orders and customers per month, per year and overall.

    Requires only the output of `monthly_sketches`.
    """
    cols_by_level = {"month": ["anio", "mes"], "year": ["anio"], "all": []}
    return union_all(
        sketches_df.groupBy(group_cols)
        .agg(*_sketch_union_aggregates())
        .select(lit(level).alias("level"), "*")
        for level, group_cols in cols_by_level.items()
    )


def estimate_ticket_quantiles(star: Star) -> DataFrame:
    """Estimate the median and upper percentiles of order value for each country."""
    probabilities = list(TICKET_QUANTILES.values())
    return (
        star.facts.join(star.countries, "pais_key")
        .groupBy("country_normalized", "ordernumber")
        .agg(total_sales())
        .groupBy("country_normalized")
        .agg(
            count("*").alias("orders"),
            percentile_approx("total_sales", probabilities, QUANTILE_ACCURACY).alias(
                "tickets"
            ),
        )
        .selectExpr(
            "country_normalized",
            "orders",
            *(
                f"tickets[{index}] AS {name}"
                for index, name in enumerate(TICKET_QUANTILES)
            ),
        )
    )
