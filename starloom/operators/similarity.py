"""An exact edit-distance self-join that avoids all-pairs comparison within a block.

A string split into k + 1 segments keeps at least one intact after k edits, so only strings that
share a segment are compared (Li et al., "Pass-Join", 2011). Hot segments such as "& Sons" produce
too many candidates. Strings that contain one are instead matched on their deletion variants,
formed by deleting up to k characters. Each string has hundreds of variants, but only
near-duplicates share one, and each variant is shuffled as just a hash and its string's ID.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    levenshtein,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from starloom.operators.joins import broadcast_if_small
from starloom.operators.rows import ensure_min_partitions
from starloom.storage.scratch import checkpoint

HOT_SEGMENT_THRESHOLD = 256


def find_similar_pairs(
    df: DataFrame,
    blocking_key: Sequence[str],
    max_edits: int,
    hot_threshold: int = HOT_SEGMENT_THRESHOLD,
) -> DataFrame:
    """Find pairs of (id, text) rows with the same `blocking_key` and within `max_edits` edits.

    Returns id_a, id_b and edits, where id_a is the lower ID. `hot_threshold` only affects speed.
    """
    df = df.select("id", "text", struct(*blocking_key).alias("exact_block"))
    df = checkpoint(df.withColumn("block", xxhash64("exact_block")))
    texts = checkpoint(df.select("block", "text").distinct())

    segments = _build_segment_signatures(
        texts, max_edits, ((0, part, 0) for part in range(max_edits + 1))
    )
    probes = _build_segment_signatures(
        texts, max_edits, _enumerate_segment_positions(max_edits)
    )
    hot_segments = broadcast_if_small(
        segments.groupBy("signature").count().filter(col("count") > hot_threshold)
    )
    probe_side = probes.withColumnRenamed("text", "other_text").hint("merge")
    candidates = segments.join(hot_segments, "signature", "anti").join(
        probe_side, ["signature", "block"]
    )
    similar = _filter_by_edit_distance(candidates, max_edits)
    if not hot_segments.isEmpty():
        hot_texts = (
            probes.join(hot_segments, "signature", "semi")
            .select("block", "text")
            .distinct()
        )
        similar = similar.union(
            _filter_by_edit_distance(
                _join_on_deletion_variants(hot_texts, max_edits), max_edits
            )
        )

    matches = similar.distinct().union(texts.selectExpr("block", "text", "text", "0"))
    right = df.toDF("other_id", "other_text", "exact_block", "block")
    return (
        df.join(matches, ["block", "text"])
        .join(right, ["block", "exact_block", "other_text"])
        .filter("edits > 0 OR id < other_id")
        .selectExpr(
            "least(id, other_id) AS id_a", "greatest(id, other_id) AS id_b", "edits"
        )
    )


def _enumerate_segment_positions(max_edits: int) -> Iterable[tuple[int, int, int]]:
    """Yield the positions where a string may hold an intact segment of a similar string.

    Only strings of equal or shorter length are considered. At least one intact segment has no
    more edits on either side than there are segments on that side, which bounds its shift.
    """
    for length_diff in range(max_edits + 1):
        for part in range(max_edits + 1):
            for shift in range(-part, part + 1):
                if abs(length_diff - shift) <= max_edits - part:
                    yield length_diff, part, shift


def _build_segment_signatures(
    texts: DataFrame, max_edits: int, positions: Iterable[tuple[int, int, int]]
) -> DataFrame:
    """Build a `signature` for each string and each (shorter_by, part, shift) in `positions`."""
    start, end = (
        f"int(size * {bound} div {max_edits + 1})" for bound in ("part", "(part + 1)")
    )
    segment = f"substring(text, {start} + shift + 1, {end} - {start})"
    positions_sql = ", ".join(map(str, positions))
    return (
        texts.selectExpr(
            "*", f"inline(array({positions_sql})) AS (shorter_by, part, shift)"
        )
        .selectExpr("*", "length(text) - shorter_by AS size")
        .selectExpr(
            "block", "text", f"xxhash64(block, size, part, {segment}) AS signature"
        )
    )


def _join_on_deletion_variants(texts: DataFrame, max_edits: int) -> DataFrame:
    """Pair each `text` with every `other_text` in its block that shares a deletion variant."""
    texts = checkpoint(texts.withColumn("serial", monotonically_increasing_id()))
    variants = _build_deletion_signatures(
        ensure_min_partitions(texts, "serial"), max_edits
    )
    pairs = (
        variants.join(
            variants.toDF("other_serial", "signature").hint("merge"), "signature"
        )
        .filter("serial != other_serial")
        .select("serial", "other_serial")
        .distinct()
    )
    right = texts.toDF("block", "other_text", "other_serial")
    return pairs.join(texts, "serial").join(right, ["block", "other_serial"])


def _build_deletion_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Build a `signature` for each string and its variants with up to `max_edits` deletions."""
    variants = texts.selectExpr("block", "serial", "text AS variant", "1 AS cut")
    for _ in range(max_edits):
        # Delete from left to right; the position past the end is a no-op. Within a run of equal
        # characters every deletion gives the same variant, so only the first is applied.
        variants = (
            variants.selectExpr(
                "*", "explode(sequence(cut, length(variant) + 1)) AS at"
            )
            .filter(
                "at = cut OR substring(variant, at, 1) != substring(variant, at - 1, 1)"
            )
            .selectExpr(
                "block", "serial", "overlay(variant, '', at, 1) AS variant", "at AS cut"
            )
        )
    return variants.selectExpr("serial", "xxhash64(block, variant) AS signature")


def _filter_by_edit_distance(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Keep pairs of distinct strings within `max_edits` edits that have the shorter one first."""
    return (
        candidates.filter("(length(text), text) < (length(other_text), other_text)")
        .withColumn("edits", levenshtein("text", "other_text", max_edits))
        .filter("edits >= 0")
        .select("block", "text", "other_text", "edits")
    )
