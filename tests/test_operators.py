"""Tests for the generic operators on skewed inputs, checked against brute-force results."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr

from starloom.operators.components import find_connected_components
from starloom.operators.itemsets import find_frequent_itemsets
from starloom.operators.keys import fill_surrogate_keys
from starloom.operators.running import (
    with_cumulative_counts,
    quantile,
    with_running_totals,
)
from starloom.operators.sampling import stratified_sample
from starloom.operators.similarity import find_similar_pairs
from tests.support import create_df, values


@pytest.fixture(autouse=True)
def many_partitions(configure):
    """Disable AQE partition coalescing so small inputs span multiple tasks, as large ones do."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_running_totals_accumulate_across_partitions_of_skewed_group(spark):
    rng = Random(0)
    rows = [
        (rng.choice(["big", "big", None, f"g{n % 9}"]), n, n % 7 - 2)
        for n in range(600)
    ]
    running_totals = Counter()
    previous_steps = {}
    expected = []
    for group, step, amount in rows:
        running_totals[group] += amount
        group_total = sum(row[2] for row in rows if row[0] == group)
        expected.append(
            (step, running_totals[group], group_total, previous_steps.get(group))
        )
        previous_steps[group] = step
    df = create_df(spark, "name string, step int, amount int", rows)
    totals_df = with_running_totals(
        df, ["name"], ["step"], {"total": col("amount")}, previous="step"
    )
    assert (
        values(totals_df, "step", "total", "total_overall", "previous_step") == expected
    )


def test_quantiles_are_exact(spark):
    numbers = [7] * 100 + Random(0).choices(range(-500, 500), k=222)
    counts_df = create_df(spark, "value int, count bigint", Counter(numbers).items())
    probabilities = [0, 0.1, 0.25, 0.5, 0.99, 1]
    actual = (
        with_cumulative_counts(counts_df, []).agg(*map(quantile, probabilities)).first()
    )
    assert list(actual) == pytest.approx(np.quantile(numbers, probabilities))


def test_surrogate_keys_fill_only_nulls_and_are_unique(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "id", "IF(id < 10, id, NULL) AS key"
    )
    keys = values(fill_surrogate_keys(df, "key", ["id"], above=50), "key")
    assert keys[:10] == list(range(10)) and keys[10] > 50 and len(set(keys)) == 1000


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = Random(0)
    chain = rng.sample(range(1000), 80)
    edges = [
        (member, i + offset) for i, member in enumerate(chain) for offset in (0, 1)
    ]
    edges += [(member, -1) for member in range(1000, 1200)]
    edges += [(rng.randrange(1190, 1400), rng.randrange(100, 300)) for _ in range(200)]
    roots = {member: member for member, _ in edges}
    phone_roots = {}
    for _ in edges:
        for member, phone in edges:
            roots[member] = phone_roots[phone] = min(
                roots[member], phone_roots.get(phone, member)
            )
    actual_df = find_connected_components(
        create_df(spark, "member int, phone int", edges), "member", "phone"
    )
    assert values(actual_df, "member", "root") == sorted(
        p for p in roots.items() if p[0] != p[1]
    )


@pytest.mark.parametrize("wide_basket", [4, 100])
def test_frequent_itemsets_are_exact_regardless_of_basket_size_threshold(
    spark, wide_basket
):
    rng = Random(0)
    baskets = [rng.sample(range(12), rng.randint(1, 7)) for _ in range(70)]
    baskets += [range(25), range(3, 25), range(20)]
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    itemsets_by_size = find_frequent_itemsets(
        create_df(spark, "basket int, item int", rows), 5, 4, wide_basket
    )
    for size, itemsets_df in itemsets_by_size.items():
        counts = Counter(
            s for items in baskets for s in combinations(sorted(items), size)
        )
        expected = sorted(
            (*items, count) for items, count in counts.items() if count >= 5
        )
        assert expected and values(itemsets_df, *itemsets_df.columns) == expected


def edit_distance(a, b):
    prev_row = range(len(b) + 1)
    for i, char_a in enumerate(a, start=1):
        row = [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize(
    ("max_edits", "crowded"), [(1, 1000), (2, 1000), (2, 3), (3, 10)]
)
def test_similar_pairs_are_exact_regardless_of_skew_threshold(
    spark, max_edits, crowded
):
    rng = Random(0)
    texts = ["".join(rng.choices("ab😀", k=rng.randint(1, 7))) for _ in range(240)]
    rows = [
        (n, text + rng.choice(["", " & sons"]), n % 2) for n, text in enumerate(texts)
    ]
    expected = [
        (a[0], b[0], edits)
        for a, b in combinations(rows, 2)
        if a[2] == b[2] and (edits := edit_distance(a[1], b[1])) <= max_edits
    ]
    df = create_df(spark, "id int, text string, city int", rows)
    pairs_df = find_similar_pairs(df, ["city"], max_edits, crowded)
    assert values(pairs_df, "id_a", "id_b", "edits") == expected


def test_stratified_sample_has_exact_size_and_ignores_row_order(spark):
    df = spark.range(9000).selectExpr("id", "IF(id < 3, NULL, id < 500) AS stratum")
    sample_size = expr("greatest(stratum_size div 10, 5)")
    samples = [
        values(
            stratified_sample(input_df, ["stratum"], "id", sample_size, seed),
            "id",
            "stratum",
        )
        for input_df, seed in (
            (df, 1),
            (df.orderBy(desc("id")).repartition(3), 1),
            (df, 2),
        )
    ]
    assert samples[0] == samples[1] != samples[2]
    assert Counter(stratum for _, stratum in samples[0]) == {
        None: 3,
        True: 49,
        False: 850,
    }
