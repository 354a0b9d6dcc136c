"""Tests that recommendation scoring bounds the number of rows per task."""

from __future__ import annotations

from collections import Counter
from datetime import date

from starloom.models import recommendations
from starloom.operators import rows, skew
from starloom.plans import models
from tests.odd_rows import make_date_row
from tests.support import assert_same_rows, write_tables


def test_partitions_candidates_by_row_count_without_changing_scores(
    spark, tmp_path, monkeypatch
):
    date_rows = [make_date_row(date(year, 1, 1)) for year in (2023, 2024)]
    purchases = [
        (n, str(n), n % 40 * 10 + line) for n in range(200) for line in range(10)
    ]
    purchases += [(1000 + n, "wholesaler", n * 10) for n in range(40)]
    facts = [
        (key, order, key, date_rows[key == 0]["fecha_key"], product, customer)
        for key, (order, customer, product) in enumerate(purchases)
    ]
    input_dir = write_tables(tmp_path, fact_ventas=facts, dim_fecha=date_rows)
    expected = models.recommend_products(spark, input_dir).collect()
    partition_sizes = Counter()
    original_top_per_group = recommendations.top_per_group

    def spy_top_per_group(candidates_df, *args):
        partition_sizes.update(
            candidates_df.selectExpr("spark_partition_id()").collect()
        )
        return original_top_per_group(candidates_df, *args)

    monkeypatch.setattr(recommendations, "top_per_group", spy_top_per_group)
    monkeypatch.setattr(rows, "TASK_ROWS", 400)
    monkeypatch.setattr(skew, "PART_ROWS", 50)
    assert_same_rows(models.recommend_products(spark, input_dir), expected)
    assert len(expected) == 201 * 5 and max(partition_sizes.values()) < 200
