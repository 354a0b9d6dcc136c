"""Partition documents into shards of roughly equal byte size using a k-d tree over their metadata.

All nodes of a level are split in one distributed pass, each along its widest dimension and at its
exact byte-weighted median. Splitting uses only metadata; texts are shuffled once, when the shards
are written. Readers that filter on a dimension can then skip most shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from starloom.llm.corpus import row_key, text_bytes
from starloom.operators.joins import broadcast_if_small, join_with_nulls
from starloom.operators.running import with_running_totals
from starloom.storage.scratch import checkpoint

DIMENSIONS = ("source", "lang", "n_chars", "doc_id")
TARGET_BYTES = 1 << 30

# Rows tied at the median coordinate are split too, so a hot value cannot skew a split.
_TIE_BREAK = ("doc_id", "row_key", "serial")


def assign_shards(
    docs: DataFrame,
    n_shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Build a manifest with `doc_id`, `row_key`, `size`, `text_crc32`, `shard` and `slot` per row.

    Nodes are split until their share of the bytes is at most `target_bytes`, or there are
    `n_shards` leaves. A node with an odd leaf count is split in proportion to its children's leaf
    counts. Each shard is within about one document of its share, and `slot` is the zero-based row
    number within the shard, ordered by id.

    A row's size is its text's UTF-8 length plus 1; null text has size 1 and checksum 0. Null and
    non-finite coordinates sort first. Duplicate rows each get a slot. With fewer rows than shards
    some shards stay empty, and empty input returns no rows. Other columns only break ties.
    """
    if target_bytes < 1 or (n_shards is not None and n_shards < 1) or not dimensions:
        raise ValueError(
            "Sharding needs a dimension, and a positive shard count and target"
        )
    points = checkpoint(
        docs.select(
            "doc_id",
            row_key(docs).alias("row_key"),
            (octet_length(text_bytes()).cast("long") + 1).alias("size"),
            crc32(text_bytes()).alias("text_crc32"),
            array(*(_coordinate(docs, name) for name in dimensions)).alias("point"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    total_bytes, root_ranges = points.agg(
        F.sum("size"), array(*_coordinate_ranges(len(dimensions)))
    ).first()
    n_leaves = n_shards or max(1, -(-(total_bytes or 0) // target_bytes))

    # A node is identified by its first shard and its leaf count.
    nodes = points.withColumns({"shard": lit(0), "leaves": lit(n_leaves)})
    for _ in range((n_leaves - 1).bit_length()):
        nodes = checkpoint(_split_level(nodes, root_ranges))
    numbered = with_running_totals(
        nodes.drop("point"), ["shard"], _TIE_BREAK, {"place": lit(1)}
    )
    return numbered.selectExpr(
        "doc_id", "row_key", "size", "text_crc32", "shard", "place - 1 AS slot"
    )


def write_shards(docs: DataFrame, manifest: DataFrame, output_dir: str) -> None:
    """Write each row of `docs` to `<output_dir>/shard=<n>` as Parquet, sorted by `slot`.

    The output directory must not exist. Input columns named `shard` or `slot` are replaced.
    """
    payload = struct("*").dropFields("shard", "slot")
    join_keys = ["doc_id", "row_key"]
    keyed_docs = docs.select(
        "doc_id", row_key(docs).alias("row_key"), payload.alias("row")
    )
    assigned = join_with_nulls(
        keyed_docs.dropDuplicates(join_keys),
        manifest.select(*join_keys, "shard", "slot"),
        join_keys,
    )
    ordered = assigned.repartition("shard").sortWithinPartitions("shard", "slot")
    ordered.select("row.*", "shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _coordinate(docs: DataFrame, name: str) -> Column:
    """Map a column to a coordinate. Numbers are used as is; categories are unordered, so hashed."""
    if isinstance(docs.schema[name].dataType, NumericType):
        value = col(name).cast("double")
        return when(F.abs(value) < float("inf"), value)
    return when(col(name).isNotNull(), xxhash64(name).cast("double"))


def _coordinate_ranges(dimensions: int) -> list[Column]:
    coordinates = [col("point")[axis] for axis in range(dimensions)]
    return [coalesce(F.max(value) - F.min(value), lit(0.0)) for value in coordinates]


def _split_level(nodes: DataFrame, root_ranges: Sequence[float]) -> DataFrame:
    """Split every non-leaf node along its widest axis, with widths normalised by `root_ranges`."""
    ranges = zip(_coordinate_ranges(len(root_ranges)), root_ranges)
    widths = array(
        *(node_range / (root_range or 1.0) for node_range, root_range in ranges)
    )
    widest_axis = array_position(widths, array_max(widths)) - 1
    split_axes = broadcast_if_small(
        nodes.groupBy("shard").agg(widest_axis.cast("int").alias("axis"))
    )
    projected = nodes.join(split_axes, "shard").withColumn(
        "coordinate", expr("point[axis]")
    )
    order_by = ["coordinate", *_TIE_BREAK]
    with_totals = with_running_totals(
        projected, ["shard"], order_by, {"bytes": col("size")}
    )

    left_leaves = shiftright("leaves", 1)
    split_bytes = col("bytes_overall") * (left_leaves / col("leaves"))
    goes_left = col("bytes") - col("size") / 2 <= split_bytes
    child_columns = {
        "shard": col("shard") + when(goes_left, 0).otherwise(left_leaves),
        "leaves": when(goes_left, left_leaves).otherwise(col("leaves") - left_leaves),
    }
    return with_totals.withColumns(child_columns).select(*nodes.columns)
