"""Tests for k-d tree sharding: size balance, split boundaries, contiguous slots and output files."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import product

import pytest

from starloom.llm.sharding import assign_shards, write_shards
from tests.llm.support import to_multiset, make_df, make_edge_case_documents


def group_by_shard(manifest_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in manifest_df.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def test_skewed_source_and_duplicate_rows_are_split_to_target_size(spark):
    rows = [
        (n, "x" * (n % 40), "en", "hot" if n % 3 else f"s{n % 7}", n % 40)
        for n in range(1000)
    ]
    rows += [(5, "same", "de", "hot", 4)] * 600
    total_bytes = sum(len(row[1]) + 1 for row in rows)
    shards = group_by_shard(
        assign_shards(make_df(spark, rows), target_bytes=total_bytes // 5 + 1)
    )
    assert sorted(shards) == [0, 1, 2, 3, 4]
    for shard_rows in shards.values():
        assert sum(row.size for row in shard_rows) == pytest.approx(
            total_bytes / 5, abs=40
        )


def test_splits_on_widest_dimension(spark):
    rows = [(x * 8 + y, "", None, None, y) for x, y in product(range(8), repeat=2)]
    dimensions = ["lang", "doc_id", "n_chars"]
    shards = group_by_shard(
        assign_shards(make_df(spark, rows), 4, dimensions=dimensions)
    )
    for shard, shard_rows in shards.items():
        quadrants = {(row.doc_id // 32, row.doc_id % 8 // 4) for row in shard_rows}
        assert quadrants == {divmod(shard, 2)}


def test_edge_case_rows_are_written_once_in_slot_order(spark, tmp_path):
    docs_df = make_df(spark, make_edge_case_documents())
    output_dir = str(tmp_path / "shards")
    manifest_df = assign_shards(docs_df, 2)
    encoded_texts = [
        (row[0], (row[1] or "").encode()) for row in make_edge_case_documents()
    ]
    expected = Counter(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded_texts
    )
    assert to_multiset(manifest_df, "doc_id", "size", "text_crc32") == expected
    assert to_multiset(assign_shards(docs_df.repartition(5), 2)) == to_multiset(
        manifest_df
    )

    write_shards(docs_df, manifest_df, output_dir)
    written_df = spark.read.parquet(output_dir)
    assert to_multiset(written_df.drop("shard", "slot")) == to_multiset(
        docs_df.drop("shard", "slot")
    )
    for shard, shard_rows in group_by_shard(manifest_df).items():
        slots = (
            spark.read.parquet(f"{output_dir}/shard={shard}").select("slot").collect()
        )
        assert [row.slot for row in slots] == list(range(len(shard_rows)))


@pytest.mark.parametrize("rows", [[], [(None,) * 5]])
def test_fewer_rows_than_shards(spark, rows):
    assert len(group_by_shard(assign_shards(make_df(spark, rows), 3))) == len(rows)
