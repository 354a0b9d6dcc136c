"""Exact substring deduplication across a corpus, using merged per-shard BWTs.

`passages` gives all occurrences of a window the same partition key (`home`), and keys are hashed
into buckets of bounded size. A bucket's passages are split into shards, each shard's
Burrows-Wheeler transform (BWT) is built independently, and only the transforms are merged. Adjacent
rows of the merged BWT with a long common prefix form a repeated interval, in which every position
but the earliest is a repeat.

Hashes are used only for partitioning. Equality is checked on the actual bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    length,
    lit,
    pmod,
    size,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from starloom.llm import bwt
from starloom.llm.corpus import text_bytes, workspace
from starloom.llm.fingerprints import sizes_to_offsets, mark_run_starts
from starloom.llm.passages import PAGE_SIZE, POSITION_COLUMNS, route_passages
from starloom.operators.columns import add_codegen_barrier, filter_without_pushdown
from starloom.operators.joins import broadcast_if_small, join_lookups
from starloom.operators.rows import first_per_key, union_all
from starloom.storage.scratch import Scratch

MIN_REPEAT_BYTES = 100
# Sized so that merging a bucket fits in one core's CPU cache.
BUCKET_BYTES = 1 << 17
SHARDS_PER_BUCKET = 4
# Merging needs about 150 bytes of memory per input byte, so keys with more data are salted.
SKEW_THRESHOLD_BYTES = 1 << 18

_DOCUMENT_KEY = ["id", "variant"]
_SHARD_SCHEMA = """bucket long, last binary, samples binary,
    id array<long>, variant array<long>, start array<int>, length array<int>"""
# Until spans are merged, each is packed into a long: start in the high 32 bits, end in the low 32.
_SPANS_SCHEMA = "id long, variant long, start int, spans array<long>"
_START = "int(shiftright(span, 32))"
_END = "int(span & 4294967295)"


def mark_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    crowded_bytes: int = SKEW_THRESHOLD_BYTES,
) -> DataFrame:
    """Return each input row as a `row` struct, along with the repeated `spans` of its text.

    A byte is a repeat if it lies in a substring of `min_bytes` that also starts earlier: in a
    document with a smaller id, or at a lower offset in the same one. Spans are the maximal runs of
    such bytes, as ascending (`start`, `end`) offsets into the UTF-8 text. Matches never cross
    document boundaries.

    Null and short texts have no spans. Rows with the same id and text count as one document and get
    the same spans. Different texts with the same id are ordered by hash, and null ids sort last.
    Other columns are passed through, and empty input returns no rows.
    """
    if not 8 <= min_bytes <= PAGE_SIZE:
        raise ValueError(f"min_bytes must be from 8 to {PAGE_SIZE}")
    keyed_docs = docs.select(
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("id"),
        xxhash64(text_bytes(), col("doc_id").isNull()).alias("variant"),
        lit(0).alias("start"),
        text_bytes().alias("text"),
        struct("*").alias("row"),
    )
    with workspace(docs.sparkSession) as scratch:
        anchor = max(8, min_bytes // 3)
        repeat_spans = _find_repeat_spans(
            keyed_docs.drop("row"), min_bytes, anchor, crowded_bytes, scratch
        )
        merged_spans = broadcast_if_small(_merge_overlapping_spans(repeat_spans))
    marked = keyed_docs.join(merged_spans, _DOCUMENT_KEY, "left")
    return marked.selectExpr("row", "coalesce(spans, array()) AS spans")


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove repeated substrings from each document, updating `n_chars` if it is present.

    A character is removed if any of its bytes is, so texts stay valid UTF-8. Documents made up
    entirely of repeats are dropped. Those with no repeats, including null texts, are unchanged.
    """
    deduped_text = remove_spans(
        col("row.text"), col("spans"), whole_characters=True
    ).cast("string")
    marked = mark_repeats(docs, min_bytes).withColumn(
        "left", when(size("spans") > 0, deduped_text)
    )
    row = col("row").withField("text", coalesce("left", "row.text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", coalesce(length("left"), "row.n_chars"))
    remaining = filter_without_pushdown(marked, "left IS NULL OR left <> ''")
    return remaining.select(row.alias("row")).select("row.*")


def remove_spans(text: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Return the UTF-8 bytes of `text` with `spans` removed. Null text is treated as empty."""

    def strip_spans(data: Column) -> Column:
        def align_offset(offset: Column, step: int) -> Column:
            """If `whole_characters`, move up to three bytes outward to a character boundary."""
            aligned = offset + 3 * step if whole_characters else offset
            for distance in (2, 1, 0) if whole_characters else ():
                byte = substring(data, offset + distance * step + 1, lit(1))
                is_continuation_byte = byte.between(b"\x80", b"\xbf")
                aligned = when(is_continuation_byte, aligned).otherwise(
                    offset + distance * step
                )
            return aligned

        starts = array_prepend(
            F.transform(spans, lambda span: align_offset(span.end, 1)), 0
        )
        ends = F.transform(spans, lambda span: align_offset(span.start, -1))
        parts = zip_with(
            starts,
            array_append(ends, length(data)),
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(parts, "").cast("binary")

    # Binding the text to a lambda argument converts it to bytes once, not once per span.
    return F.transform(array(coalesce(text, lit("")).cast("binary")), strip_spans)[0]


def _find_repeat_spans(
    segments: DataFrame, window: int, anchor: int, crowded_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return document keys with the possibly overlapping `spans` that cover repeated windows."""
    passages = route_passages(segments, window, anchor, scratch)
    # Deduplicate passages before the shuffle, keeping the earliest; the other copies are repeats.
    deduped = scratch.table(first_per_key(passages, ["home", "text"], POSITION_COLUMNS))
    bytes_per_key = scratch.table(
        deduped.groupBy("home").agg(F.sum(length("text")).alias("bytes"))
    )
    total_bytes, max_bytes = bytes_per_key.agg(F.sum("bytes"), F.max("bytes")).first()

    span_dfs = [_find_duplicate_passage_spans(passages, deduped)]
    if anchor < window and (max_bytes or 0) > crowded_bytes:
        # A very common anchor appears in many distinct passages, causing skew. Merge these in
        # salted buckets first, then repartition each bucket's first occurrences using whole
        # windows as anchors, so that only identical windows share a partition key.
        skewed_keys = bytes_per_key.filter(col("bytes") > crowded_bytes)
        with_sizes = join_lookups(
            deduped, {"home": skewed_keys}, spread_by=POSITION_COLUMNS
        )
        skewed_passages = with_sizes.filter("bytes IS NOT NULL")
        salt = pmod(F.hash(*POSITION_COLUMNS), expr(f"2 * bytes DIV {crowded_bytes}"))
        salted_spans = scratch.table(
            _find_bucket_repeats(skewed_passages, xxhash64("home", salt), window)
        )
        unmatched = scratch.table(
            _get_unmatched_pieces(skewed_passages, salted_spans, window)
        )
        span_dfs += [
            salted_spans,
            _find_repeat_spans(unmatched, window, window, crowded_bytes, scratch),
        ]
        deduped = with_sizes.filter("bytes IS NULL")

    bucket = pmod(xxhash64("home"), (total_bytes or 0) // BUCKET_BYTES + 1)
    return union_all([*span_dfs, _find_bucket_repeats(deduped, bucket, window)])


def _find_bucket_repeats(passages: DataFrame, bucket: Column, window: int) -> DataFrame:
    """Return, per passage, the `spans` of windows that duplicate an earlier one in its bucket."""
    return (
        passages.select(*POSITION_COLUMNS, "text", bucket.alias("bucket"))
        .withColumn("shard", pmod(xxhash64(*POSITION_COLUMNS), SHARDS_PER_BUCKET))
        .groupBy("bucket", "shard")
        .applyInArrow(lambda group: _transform_shard(group), _SHARD_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(lambda group: _merge_shards(group, window), _SPANS_SCHEMA)
    )


def _get_unmatched_pieces(
    passages: DataFrame, repeat_spans: DataFrame, window: int
) -> DataFrame:
    """Return the segments containing exactly the windows `_find_bucket_repeats` did not flag."""
    spans = "nvl(spans, array())"
    starts = f"transform({spans}, span -> {_END} - {window - 1} - start)"
    ends = f"transform({spans}, span -> {_START} + {window - 1} - start)"
    segments_expr = f"""inline(zip_with(
        array_prepend({starts}, 0), array_append({ends}, length(text)),
        (low, high) -> struct(start + low AS start, substring(text, low + 1, high - low) AS text)
    ))"""
    segments = passages.join(repeat_spans, list(POSITION_COLUMNS), "left").selectExpr(
        *_DOCUMENT_KEY, segments_expr
    )
    return segments.filter(length("text") >= window)


def _find_duplicate_passage_spans(passages: DataFrame, deduped: DataFrame) -> DataFrame:
    """Return, per document, the spans of the passages dropped by deduplication."""
    packed_span = "shiftleft(bigint(start), 32) + start + length(text)"
    span_dfs = [
        passages.selectExpr(*_DOCUMENT_KEY, f"{packed_span} AS passage"),
        deduped.selectExpr(*_DOCUMENT_KEY, f"{packed_span} AS earliest"),
    ]
    duplicate_spans = array_except(collect_set("passage"), collect_set("earliest"))
    return (
        union_all(span_dfs).groupBy(*_DOCUMENT_KEY).agg(duplicate_spans.alias("spans"))
    )


def _transform_shard(passages: pa.Table) -> pa.Table:
    """Return one row with the BWT of a shard's concatenated passages, and their positions."""
    transform = bwt.ShardBWT.of(b"".join(passages["text"].to_pylist()))
    metadata = {name: passages[name] for name in POSITION_COLUMNS}
    metadata["length"] = pc.binary_length(passages["text"])
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(passages)], values.combine_chunks())
        for name, values in metadata.items()
    }
    bwt_columns = {"last": [transform.last], "samples": [transform.samples.tobytes()]}
    return pa.table({"bucket": passages["bucket"][:1]} | bwt_columns | list_columns)


def _merge_shards(shards: pa.Table, window: int) -> pa.Table:
    """Merge a bucket's shard BWTs and return one span per run of windows that occurred earlier."""
    transforms = [
        bwt.ShardBWT(last_column, np.frombuffer(samples, np.int32))
        for last_column, samples in zip(
            shards["last"].to_pylist(), shards["samples"].to_pylist()
        )
    ]
    positions, intervals = bwt.merge(transforms, window).repeated_intervals(window)

    ids, variants, starts, lengths = (
        pc.list_flatten(shards[name]).to_numpy()
        for name in (*POSITION_COLUMNS, "length")
    )
    shard_offsets = sizes_to_offsets([len(transform.last) for transform in transforms])
    passage_offsets = np.concatenate(
        [
            base + sizes_to_offsets(sizes.values)[:-1]
            for base, sizes in zip(shard_offsets, shards["length"])
        ]
    )
    passage_idx = np.repeat(
        np.arange(len(passage_offsets)),
        np.diff(passage_offsets, append=shard_offsets[-1]),
    )[positions]
    in_bounds = positions <= (passage_offsets + lengths - window)[passage_idx]

    # Order all windows by one sort key: document rank in the high bits, byte offset in the low bits.
    _, ranks = np.unique(np.column_stack([ids, variants]), axis=0, return_inverse=True)
    sort_keys = (
        ((ranks.ravel() << 32) + starts - passage_offsets)[passage_idx] + positions
    )[in_bounds]
    is_interval_start = mark_run_starts(intervals[in_bounds])
    min_keys = np.minimum.reduceat(sort_keys, np.flatnonzero(is_interval_start))
    repeat_positions = np.sort(
        positions[in_bounds][sort_keys > min_keys[np.cumsum(is_interval_start) - 1]]
    )

    run_starts = repeat_positions[np.diff(repeat_positions, prepend=-2) > 1]
    run_ends = repeat_positions[np.diff(repeat_positions, append=shard_offsets[-1]) > 1]
    run_passage_idx = np.searchsorted(passage_offsets, run_starts, "right") - 1
    shift = (starts - passage_offsets)[run_passage_idx]
    group_starts = np.flatnonzero(mark_run_starts(run_passage_idx))
    spans = (run_starts + shift) << 32 | (run_ends + shift + window)
    columns = [
        values[run_passage_idx[group_starts]] for values in (ids, variants, starts)
    ]
    columns.append(pa.ListArray.from_arrays(np.append(group_starts, len(spans)), spans))
    return pa.table(columns, [*POSITION_COLUMNS, "spans"])


def _merge_overlapping_spans(repeat_spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans, returning one sorted array.

    With starts and ends sorted separately, a gap occurs wherever a start exceeds the previous end.
    """
    bounds = (
        repeat_spans.groupBy(*_DOCUMENT_KEY)
        .agg(flatten(collect_list("spans")).alias("spans"))
        .filter("size(spans) > 0")
        .selectExpr(
            *_DOCUMENT_KEY,
            f"sort_array(transform(spans, span -> {_START})) AS starts",
            f"sort_array(transform(spans, span -> {_END})) AS ends",
        )
    )
    return add_codegen_barrier(bounds).selectExpr(
        *_DOCUMENT_KEY,
        """zip_with(
            filter(starts, (start, i) -> nvl(start > get(ends, i - 1), true)),
            filter(ends, (end, i) -> nvl(get(starts, i + 1) > end, true)),
            (start, end) -> struct(start, end)
        ) AS spans""",
    )
