"""Tests for the query plan properties that let jobs scale to much larger tables."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from starloom.cleaning.exports import clean_lines, deduplicate_records
from starloom.cli import get_jobs
from starloom.loads.exports import backfill
from starloom.operators import itemsets, joins, similarity, skew
from starloom.plans.definitions import load_keyless_definitions, load_sql_definitions
from starloom.quality.exports import build_cleaning_funnel, count_constraint_violations
from starloom.schema import ORDER_LINE_KEY
from starloom.session import with_settings
from starloom.sources.deliveries import extract, parse_files
from starloom.sources.inputs import open_warehouse, read_star
from tests.support import assert_same_rows, create_df, run_duckdb_query, values


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_sales_by_productline_reads_only_two_fact_columns(spark, odd_folder, plan_of):
    plan = plan_of(get_jobs()["star_sales_by_productline"](spark, odd_folder))
    assert "ReadSchema: struct<producto_key:bigint,sales:decimal(14,2)>" in plan


def test_dashboard_filter_uses_partition_pruning_and_pushdown(
    spark, odd_folder, plan_of
):
    warehouse = open_warehouse(spark, None, odd_folder)
    warehouse.compact()
    plan = plan_of(warehouse.star().filtered("Open", "2024-01-01", "2024-03-31").facts)
    assert re.search(r"PartitionFilters: \[[^]]*order_year#\d+L >= 2024", plan)
    assert (
        "EqualTo(status,Open)" in plan and "GreaterThanOrEqual(fecha_key,2024" in plan
    )


def test_cleaning_deduplicates_before_its_single_shuffle(spark, odd_folder, plan_of):
    raw_df = spark.read.parquet(f"{odd_folder}/raw_ventas.parquet")
    plan = plan_of(clean_lines(raw_df).select("sales"))
    post_shuffle, pre_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle and "WindowGroupLimit" in post_shuffle
    assert "customername" not in plan and "Python" not in plan


@pytest.mark.parametrize("few_lines", [True, False])
def test_deduplicates_before_anti_join_with_existing_keys(
    spark, odd_folder, plan_of, configure, monkeypatch, few_lines
):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10**9 * few_lines)
    lines_df = deduplicate_records(
        spark.read.parquet(f"{odd_folder}/raw_ventas.parquet")
    )
    existing_df = joins.get_candidate_keys(
        read_star(spark, odd_folder).facts, ORDER_LINE_KEY, sought=lines_df
    )
    plan = plan_of(lines_df.join(existing_df, list(ORDER_LINE_KEY), "anti"))
    plan_above_scan = plan[: plan.index("FileScan")]
    assert "WindowGroupLimit" in plan_above_scan.rpartition("Exchange")[2]


def test_one_redelivered_line_does_not_force_full_key_scan(
    spark, tmp_path, plan_of, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    keys_df = spark.range(100_000).selectExpr(
        "id AS ordernumber", "1L AS orderlinenumber"
    )
    keys_df.write.parquet(keys_dir := str(tmp_path / "pairs"))
    incoming_df = keys_df.filter("ordernumber = 7 OR ordernumber >= 99990")
    matched_df = joins.get_candidate_keys(
        spark.read.parquet(keys_dir), ORDER_LINE_KEY, incoming_df
    )
    assert matched_df.count() == 11
    assert "LessThanOrEqual(ordernumber,7)" in plan_of(matched_df)


def test_range_filters_match_all_sparse_keys(spark):
    keys_df = spark.range(-6000, 6000).selectExpr("id * 999999999999L AS ordernumber")
    assert joins.get_candidate_keys(keys_df, ["ordernumber"], keys_df).count() == 12_000


def test_duplicate_audit_filters_null_keys_before_shuffle(
    spark, odd_folder, plan_of, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(get_jobs()["duplicate_line_audit"](spark, odd_folder))
    pre_shuffle = plan[: plan.index("FileScan")].rpartition("Exchange")[2]
    assert re.search(r"Filter \(*_kept", pre_shuffle)
    assert "isnotnull(ordernumber" in pre_shuffle and "coalesce(ordernumber" not in plan


def test_prunes_itemsets_with_infrequent_subsets_before_counting(spark, monkeypatch):
    pruned_dfs = []
    original_prune = itemsets._with_frequent_subsets

    def spy_prune(candidates_df, frequent_subsets_df, items):
        pruned_dfs.append(original_prune(candidates_df, frequent_subsets_df, items))
        return pruned_dfs[-1]

    monkeypatch.setattr(itemsets, "_with_frequent_subsets", spy_prune)
    baskets = ["abc", "ab", "ac", "xyz", "xyz"]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets.find_frequent_itemsets(
        create_df(spark, "basket int, item string", rows), 2, max_size=3
    )
    assert values(pruned_dfs[0], "item_1", "item_2", "item_3") == [("x", "y", "z")] * 2


def test_loads_and_compaction_write_facts_sorted_by_date(spark, odd_folder, tmp_path):
    warehouse = open_warehouse(spark, str(tmp_path), odd_folder)
    backfill(warehouse, spark.read.parquet(f"{odd_folder}/raw_ventas.parquet"))
    warehouse.compact()
    files = list((tmp_path / "fact_ventas").rglob("*.parquet"))
    date_keys_per_file = [
        pq.ParquetFile(file).read()["fecha_key"].to_pylist() for file in files
    ]
    assert len(files) > 2 and all(keys == sorted(keys) for keys in date_keys_per_file)


def test_stream_settings_do_not_affect_parent_session(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    session = with_settings(spark, {"spark.sql.shuffle.partitions": "3"})
    assert session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert [s.conf.get("spark.sql.shuffle.partitions") for s in (session, spark)] == [
        "3",
        "8",
    ]


def test_broadcasts_lookup_only_below_size_threshold(spark, plan_of, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    small_df, large_df = (
        spark.range(5).join(joins.broadcast_if_small(spark.range(n)), "id")
        for n in (10, 100)
    )
    assert "Broadcast" in plan_of(small_df) and "Broadcast" not in plan_of(large_df)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_spreads_skewed_key_across_partitions_without_aqe(
    spark, configure, monkeypatch, hot_key
):
    monkeypatch.setattr(skew, "PART_ROWS", 50)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    df = spark.range(9000).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id) AS customer"
    )
    lookup_df = spark.range(8000).selectExpr("id AS customer", "string(id) AS name")
    joined_df = joins.join_lookups(df, {"customer": lookup_df}, spread_by=["id"])
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "customer", "left").collect()
    )
    partition_sizes = Counter(joined_df.selectExpr("spark_partition_id()").collect())
    assert max(partition_sizes.values()) < 1000
    assert joins.join_lookups(
        df.filter("id < 0"), {"customer": lookup_df}, ["id"]
    ).isEmpty()


def test_wide_export_salts_skewed_customer_and_product_keys(
    spark, odd_folder, salted_keys
):
    expected = run_duckdb_query(load_sql_definitions()["export_wide_sales"], odd_folder)
    assert_same_rows(get_jobs()["export_wide_sales"](spark, odd_folder), expected)
    assert salted_keys == {"cliente_id", "producto_key"}


def test_deletion_variant_join_shuffles_signatures_without_text(spark, plan_of):
    names_df = create_df(
        spark, "block bigint, text string", [(1, "mini gifts"), (1, "mini gift")]
    )
    plan = plan_of(
        similarity._join_on_deletion_variants(names_df, max_edits=2), "formatted"
    )
    shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(signa", plan
    )
    assert shuffle_inputs and not any(
        "text" in cols or "variant" in cols for cols in shuffle_inputs
    )


@pytest.mark.parametrize(
    "name",
    [
        "backfill_star_from_raw",
        "insert_staged_facts",
        "upsert_products",
        "rejected_lines",
        "enrich_lines_for_staging",
        "products_bought_together",
        "price_outlier_lines",
        "merge_duplicate_members",
    ],
)
def test_results_are_unchanged_with_auto_broadcast_disabled(
    spark, odd_folder, configure, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    expected = run_duckdb_query(
        (load_sql_definitions() | load_keyless_definitions())[name], odd_folder
    )
    assert_same_rows(get_jobs()[name](spark, odd_folder), expected)
