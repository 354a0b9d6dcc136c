"""Tests that sketch and sample estimates stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from statistics import mean

import pytest

from starloom.plans import quality, reports
from starloom.quality.profiles import HIGH_CARDINALITY_COLUMNS
from starloom.reports.estimates import TICKET_QUANTILES, estimate_distinct_between
from starloom.storage.outputs import Outputs
from tests import plain
from tests.support import get_sample_tables_dir, run_duckdb_query

EXACT_COUNTS_SQL = "count(*) AS lines, count(DISTINCT ordernumber) AS o, count(DISTINCT cliente_id) AS c"
FACT_DATE_JOIN = "fact_ventas JOIN dim_fecha USING (fecha_key)"


@pytest.fixture(params=["odd", "sf0.1"])
def folder(request, odd_folder):
    return (
        odd_folder if request.param == "odd" else get_sample_tables_dir(request.param)
    )


def assert_estimates_close(estimate, exact):
    assert estimate.order_lines == exact["lines"]
    assert estimate.approx_orders == pytest.approx(exact["o"], rel=0.05, abs=2)
    assert estimate.approx_customers == pytest.approx(exact["c"], rel=0.05, abs=2)


def test_monthly_sketches_estimate_distinct_counts_for_any_period(
    spark, folder, tmp_path
):
    rows = reports.approx_distinct_kpis(spark, folder, str(tmp_path)).collect()
    estimates = {(row.anio, row.mes): row for row in rows}
    rollup_query = f"SELECT anio, mes, {EXACT_COUNTS_SQL} FROM {FACT_DATE_JOIN} GROUP BY ROLLUP (anio, mes)"
    for exact in run_duckdb_query(rollup_query, folder):
        assert_estimates_close(estimates.pop((exact["anio"], exact["mes"])), exact)
    assert not estimates

    sketches_df = spark.read.parquet(
        Outputs(spark, str(tmp_path)).folder("monthly_sketches")
    )
    date_range_query = f"SELECT {EXACT_COUNTS_SQL} FROM {FACT_DATE_JOIN} WHERE fecha BETWEEN '2023-10-01' AND '2024-04-30'"
    assert_estimates_close(
        estimate_distinct_between(sketches_df, 202310, 202404).first(),
        *run_duckdb_query(date_range_query, folder),
    )


def test_order_total_quantile_rank_error_is_within_half_a_percent(spark, folder):
    totals_by_country = defaultdict(list)
    query = """SELECT country_normalized AS country, coalesce(sum(sales), 0) AS ticket
               FROM fact_ventas JOIN dim_pais_region USING (pais_key) GROUP BY 1, ordernumber"""
    for row in run_duckdb_query(query, folder):
        totals_by_country[row["country"]].append(row["ticket"])
    for row in reports.approx_ticket_quantiles(spark, folder).collect():
        order_totals = totals_by_country.pop(row.country_normalized)
        assert row.orders == len(order_totals)
        for column, quantile in TICKET_QUANTILES.items():
            assert row[column] in order_totals
            assert sum(total < row[column] for total in order_totals) <= (
                quantile + 0.005
            ) * len(order_totals)
            assert sum(total <= row[column] for total in order_totals) >= (
                quantile - 0.005
            ) * len(order_totals)
    assert not totals_by_country


def test_reports_all_frequent_values_and_no_rare_values(spark, folder):
    frequent_values = quality.approx_frequent_values(spark, folder).collect()
    records = run_duckdb_query(
        f"SELECT {', '.join(HIGH_CARDINALITY_COLUMNS)} FROM raw_ventas", folder
    )
    for column in HIGH_CARDINALITY_COLUMNS:
        counts = Counter(
            record[column] for record in records if plain.present(record[column])
        )
        total_count, rows = counts.total(), [
            row for row in frequent_values if row.column_name == column
        ]
        assert {v for v in counts if counts[v] >= 0.01 * total_count} <= {
            row.value for row in rows
        }
        for row in rows:
            assert (
                row.values_seen == total_count
                and counts[row.value] >= 0.005 * total_count
            )
            assert abs(row.approx_lines - counts[row.value]) <= 0.005 * total_count


def test_audit_sample_covers_every_stratum_uniformly(spark, folder):
    query = """SELECT venta_key, pais_key, dealsize, count(*) OVER stratum AS size,
                      (row_number() OVER (stratum ORDER BY venta_key) - 0.5) / size AS place
               FROM fact_ventas WINDOW stratum AS (PARTITION BY pais_key, dealsize)"""
    facts = {fact["venta_key"]: fact for fact in run_duckdb_query(query, folder)}
    stratum_sizes = {
        (fact["pais_key"], fact["dealsize"]): fact["size"] for fact in facts.values()
    }
    sample = quality.stratified_audit_sample(spark, folder).collect()

    sample_sizes = Counter((row.pais_key, row.dealsize) for row in set(sample))
    assert sample_sizes == {
        stratum: min(n, max(5, math.ceil(n / 100)))
        for stratum, n in stratum_sizes.items()
    }
    assert sum(row.weight for row in sample) == pytest.approx(len(facts))
    mean_relative_rank = mean(facts[row.venta_key]["place"] for row in sample)
    assert abs(mean_relative_rank - 0.5) <= 1.5 / math.sqrt(len(sample))
