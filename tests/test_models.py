"""Tests for model quality on holdout data and robustness to edge-case rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import islice
from random import Random
from statistics import mean

import numpy as np
import pytest

from starloom.models.dealsize import DEAL_SIZES
from starloom.plans import models
from tests.odd_rows import make_date_row
from tests.support import (
    assert_same_rows,
    get_sample_tables_dir,
    run_duckdb_query,
    write_tables,
)

FACT_DATE_JOIN = "fact_ventas JOIN dim_fecha USING (fecha_key)"


@pytest.fixture(scope="module")
def planted_folder(tmp_path_factory):
    """Write a synthetic star schema with a known signal for each model, plus nulls and orphans.

    Sales trend upward and peak in December, the amount determines the deal size, one country has
    a 50% cancellation rate, and each customer buys from a single group of 30 products.
    """
    rng, facts = Random(0), []
    days = [
        make_date_row(date(2021 + month // 12, month % 12 + 1, 15))
        for month in range(48)
    ]
    weights = [(day["anio"] - 2019) * (3 if day["mes"] == 12 else 1) for day in days]
    for order, day in enumerate(rng.choices(days, weights, k=8000)):
        customer = int(1500 * rng.random() ** 2)
        country = rng.randrange(4)
        status = (
            "Cancelled" if rng.random() < (0.05 if country else 0.5) else "Delivered"
        )
        for line, product in enumerate(rng.sample(range(30), 3)):
            quantity = rng.randrange(60)
            sales = None if rng.random() < 0.02 else Decimal(10 * quantity)
            facts.append(
                (
                    len(facts),
                    order,
                    line,
                    day["fecha_key"],
                    customer % 10 * 30 + product,
                    str(customer),
                    country,
                    quantity,
                    Decimal(10),
                    sales,
                    status,
                    DEAL_SIZES[quantity // 20],
                )
            )
    products = [
        (key, f"P{key}", ["Trains", "Ships", None][key % 3]) for key in range(1, 300)
    ]
    folder = tmp_path_factory.mktemp("planted")
    return write_tables(
        folder, fact_ventas=facts, dim_fecha=days, dim_producto=products
    )


@pytest.fixture
def folder(size, planted_folder):
    return planted_folder if size == "planted" else get_sample_tables_dir(size)


@pytest.fixture
def with_another_last_year(odd, tmp_path):
    """Return a function that writes the edge-case tables with overrides applied to 2024 facts."""

    def write_with_overrides(get_overrides):
        train_orders = {
            f["ordernumber"] for f in odd["fact_ventas"] if f["fecha_key"] < 20240000
        }
        facts = [
            f if f["ordernumber"] in train_orders else f | get_overrides(f)
            for f in odd["fact_ventas"]
        ]
        return write_tables(tmp_path, **odd | {"fact_ventas": facts})

    return write_with_overrides


@pytest.mark.parametrize(
    ("size", "allowed"), [("planted", 0.4), ("sf0.01", 1.4), ("sf0.1", 0.75)]
)
def test_backtest_error_relative_to_productline_mean_baseline(spark, folder, allowed):
    query = f"""SELECT productline, sum(sales) / 36 AS mean
                FROM {FACT_DATE_JOIN} JOIN dim_producto USING (producto_key) WHERE anio < 2024 GROUP BY 1"""
    means = {row["productline"]: row["mean"] for row in run_duckdb_query(query, folder)}
    rows = (
        models.forecast_productline_sales(spark, folder).filter("is_backtest").collect()
    )
    model_error = sum(abs(row.forecast_sales - float(row.actual_sales)) for row in rows)
    baseline_error = sum(
        abs(means.get(row.productline, 0) - float(row.actual_sales)) for row in rows
    )
    assert model_error <= allowed * baseline_error


def test_backtest_does_not_leak_holdout_months(
    spark, odd_folder, with_another_last_year
):
    modified_dir = with_another_last_year(lambda fact: {"sales": Decimal(10**6)})
    original, modified = (
        models.forecast_productline_sales(spark, f) for f in (odd_folder, modified_dir)
    )
    assert_same_rows(
        *(df.filter("is_backtest").drop("actual_sales") for df in (original, modified))
    )
    original = original.collect()
    assert set(
        Counter((row.productline, row.is_backtest) for row in original).values()
    ) == {12}
    assert all(0 <= row.forecast_sales < math.inf for row in original)


@pytest.mark.parametrize("size", ["planted", "sf0.01", "sf0.1"])
def test_deal_size_holdout_accuracy_meets_threshold(spark, folder):
    priced_df = spark.read.parquet(f"{folder}/fact_ventas.parquet").filter(
        "sales IS NOT NULL"
    )
    rows = (
        models.impute_dealsize(spark, folder)
        .join(priced_df, "venta_key", "semi")
        .collect()
    )
    accuracy = mean(
        row.predicted == row.dealsize for row in rows if row.dealsize in DEAL_SIZES
    )
    assert accuracy >= 0.88


def test_deal_size_prediction_has_no_label_leakage(
    spark, odd_folder, with_another_last_year
):
    predictions = models.impute_dealsize(spark, odd_folder).drop("dealsize").collect()
    assert {row.predicted for row in predictions} <= set(DEAL_SIZES)
    modified_dir = with_another_last_year(lambda fact: {"dealsize": "Large"})
    assert_same_rows(models.impute_dealsize(spark, modified_dir), predictions)


@pytest.mark.parametrize("size", ["planted", "sf0.01", "sf0.1"])
def test_segments_are_compact(spark, folder):
    rows = models.segment_customers(spark, folder).collect()
    features = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment for row in rows]) - 1
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95


def test_all_edge_case_customers_are_segmented(spark, odd_folder):
    query = f"""SELECT cliente_id, max(max(fecha)) OVER () - max(fecha) AS recency_days,
                       count(DISTINCT ordernumber) AS orders, coalesce(sum(sales), 0) AS total_sales
                FROM {FACT_DATE_JOIN} WHERE cliente_id != '-1' GROUP BY 1"""
    segments_df = models.segment_customers(spark, odd_folder).filter(
        "segment BETWEEN 1 AND 5"
    )
    assert_same_rows(segments_df, run_duckdb_query(query, odd_folder))


@pytest.mark.parametrize(
    ("size", "needed"), [("planted", 0.7), ("sf0.01", 0.57), ("sf0.1", 0.65)]
)
def test_order_loss_risk_auc_meets_threshold(spark, folder, needed):
    rows = models.order_loss_risk(spark, folder).collect()
    positives, negatives = (
        np.array([r.risk for r in rows if r.lost is label]) for label in (True, False)
    )
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= needed


def test_order_loss_risk_has_no_label_leakage(
    spark, odd_folder, with_another_last_year
):
    def mark_returned(fact):
        negated = {
            name: fact[name] and -fact[name] for name in ("quantityordered", "sales")
        }
        return negated | {"status": "Returned"}

    risks = models.order_loss_risk(spark, odd_folder).drop("lost").collect()
    assert risks and all(0 <= row.risk <= 1 for row in risks)
    assert_same_rows(
        models.order_loss_risk(spark, with_another_last_year(mark_returned)), risks
    )


def split_customer_purchases(input_dir):
    """Split each known customer's products into training (pre-2024) and holdout (2024) sets."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    query = f"SELECT cliente_id, producto_key, anio FROM {FACT_DATE_JOIN} WHERE cliente_id != '-1'"
    for row in run_duckdb_query(query, input_dir):
        (holdout if row["anio"] == 2024 else train)[row["cliente_id"]].add(
            row["producto_key"]
        )
    return train, holdout


@pytest.mark.parametrize("size", ["planted", "sf0.01", "sf0.1"])
def test_recommendations_outperform_popularity_baseline(spark, folder):
    train, holdout = split_customer_purchases(folder)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        product in holdout[customer]
        for customer, purchased in train.items()
        for product in islice(
            (product for product in popular if product not in purchased), 5
        )
    )
    hits = models.recommend_products(spark, folder).filter("bought_later").count()
    assert hits >= 1.1 * baseline_hits


def test_recommends_up_to_five_unpurchased_products_per_customer(spark, odd_folder):
    train, holdout = split_customer_purchases(odd_folder)
    rows = models.recommend_products(spark, odd_folder).orderBy("place").collect()
    assert {row.cliente_id for row in rows} <= train.keys()
    for customer, purchased in train.items():
        recommended = [row for row in rows if row.cliente_id == customer]
        eligible = set().union(*train.values()) - purchased
        assert [row.place for row in recommended] == list(
            range(1, min(5, len(eligible)) + 1)
        )
        assert len({row.producto_key for row in recommended} & eligible) == len(
            recommended
        )
        assert all(
            row.bought_later == (row.producto_key in holdout[customer])
            for row in recommended
        )


def test_recommendations_are_independent_of_order_line_numbers(
    spark, odd, odd_folder, tmp_path
):
    line_numbers = Random(0).sample(range(100_000), len(odd["fact_ventas"]))
    facts = [
        fact | {"orderlinenumber": n}
        for fact, n in zip(odd["fact_ventas"], line_numbers)
    ]
    renumbered_dir = write_tables(tmp_path, **odd | {"fact_ventas": facts})
    expected_df = models.recommend_products(spark, odd_folder)
    assert_same_rows(models.recommend_products(spark, renumbered_dir), expected_df)


def test_near_identical_customers_leave_no_segment_empty(spark, tmp_path):
    day = make_date_row(date(2024, 1, 1))
    amounts = [Decimal(100_000 + offset) for offset in range(600)] + [Decimal(0)] * 50
    facts = [
        {
            "ordernumber": n,
            "cliente_id": str(n),
            "fecha_key": day["fecha_key"],
            "sales": sales,
        }
        for n, sales in enumerate(amounts)
    ]
    input_dir = write_tables(tmp_path, fact_ventas=facts, dim_fecha=[day])
    segments = models.segment_customers(spark, input_dir).collect()
    assert {row.segment for row in segments} == {1, 2, 3, 4, 5}
