"""Co-locate identical byte windows without sorting or shuffling every window.

Each window has an anchor, or minimizer: its short substring with the lowest hash (Schleimer et al.,
"Winnowing", 2003). Identical windows have identical anchors, so a window whose anchor occurs once
in the corpus is unique and can be skipped. Every other anchor is assigned a partition key (`home`),
and consecutive windows with the same key are shuffled as one passage. All occurrences of a window
therefore share a partition key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, sort_array, struct

from starloom.llm.fingerprints import (
    iter_chunks,
    sliding_uint64,
    hash_spans,
    sizes_to_offsets,
    mark_run_starts,
)
from starloom.storage.scratch import Scratch

# Windows per page, which is also the maximum number of windows in a passage.
PAGE_SIZE = 4096
# An anchor with at most this many occurrences is keyed by a page that contains one of them, so a
# duplicated page stays intact. More frequent anchors use their own hash, to avoid skewed page keys.
MAX_RARE_COPIES = 64

# Columns that identify a text segment: its document key and starting byte offset.
POSITION_COLUMNS = ("id", "variant", "start")

_RUNS_SCHEMA = """id long, variant long, start int,
    low int, high int, anchor long, copies int, is_hot boolean"""
_BLOCK_SIZE = 1 << 15


def route_passages(
    segments: DataFrame, window: int, anchor: int, scratch: Scratch
) -> DataFrame:
    """Split segments (`POSITION_COLUMNS`, `text`) into candidate repeat passages keyed by `home`."""
    with Scratch(segments.sparkSession) as local_scratch:
        runs = local_scratch.table(
            segments.mapInArrow(partial(_flag_hot_runs, window, anchor), _RUNS_SCHEMA)
        )
        partition_keys = local_scratch.table(
            runs.groupBy("anchor")
            .agg(
                F.sum("copies").alias("copies"),
                expr(f"min(xxhash64(id, variant, start, low DIV {PAGE_SIZE})) AS page"),
            )
            .filter("copies > 1")
            .selectExpr(
                "anchor", f"IF(copies <= {MAX_RARE_COPIES}, page, anchor) AS home"
            )
        )
        hot_runs = runs.filter("is_hot").withColumn("home", col("anchor"))
        passage_bounds = local_scratch.table(
            runs.filter("NOT is_hot")
            .join(partition_keys, "anchor")
            .unionByName(hot_runs)
            .groupBy(*POSITION_COLUMNS)
            .agg(sort_array(collect_set(struct("low", "high", "home"))).alias("runs"))
            .selectExpr(
                *POSITION_COLUMNS,
                f"filter(runs, (run, i) -> {_is_passage_boundary('get(runs, i - 1)', 'run')}) AS firsts",
                f"filter(runs, (run, i) -> {_is_passage_boundary('run', 'get(runs, i + 1)')}).high AS highs",
            )
        )
        # Binding the text to a lambda argument converts it to bytes once, not once per passage.
        passages_expr = f"""inline(transform(array(text), bytes -> zip_with(firsts, highs, (run, high) ->
            struct(start + run.low AS start, run.home AS home,
                   substring(bytes, run.low + 1, high - run.low + {window - 1}) AS text)
        ))[0])"""
        return scratch.table(
            segments.join(passage_bounds, list(POSITION_COLUMNS)).selectExpr(
                "id", "variant", passages_expr
            )
        )


def _is_passage_boundary(run: str, next_run: str) -> str:
    is_continuation = (
        f"{run}.high <=> {next_run}.low AND {run}.home <=> {next_run}.home"
    )
    return f"NOT ({is_continuation}) OR {run}.high % {PAGE_SIZE} = 0"


def _flag_hot_runs(
    window: int, anchor: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Set `is_hot` on runs whose anchor is frequent within a batch, so they can skip the join."""
    for batch in batches:
        if run_batches := list(_find_anchor_runs(window, anchor, batch)):
            runs = pa.Table.from_batches(run_batches)
            _, inverse, counts = np.unique(
                runs["anchor"], return_inverse=True, return_counts=True
            )
            yield from runs.append_column(
                "is_hot", [counts[inverse] > MAX_RARE_COPIES]
            ).to_batches()


def _find_anchor_runs(
    window: int, anchor: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows with the same anchor, as [`low`, `high`) segment offsets.

    In periodic text the anchor's position advances within a run; `copies` counts those positions.
    """
    for chunk in iter_chunks([batch]):
        texts = chunk["text"].to_pylist()
        offsets = sizes_to_offsets([len(text) for text in texts])
        byte_ngrams = sliding_uint64(b"".join(texts))
        anchor_positions = _find_minimizer_positions(byte_ngrams, window - anchor + 1)

        window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        is_boundary = np.append(mark_run_starts(anchor_positions), True)
        is_boundary[window_ends] = True
        for start, end in zip(offsets.tolist(), window_ends.tolist()):
            is_boundary[start:end:PAGE_SIZE] = True
        bounds = np.flatnonzero(is_boundary)
        segment_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
        valid_idx = np.flatnonzero(bounds[:-1] < window_ends[segment_idx])
        if not len(valid_idx):
            continue

        segment_idx = segment_idx[valid_idx]
        low = bounds[valid_idx] - offsets[segment_idx]
        high = bounds[valid_idx + 1] - offsets[segment_idx]
        hashes = hash_spans(
            byte_ngrams,
            anchor_positions[bounds[valid_idx]],
            np.full(len(valid_idx), anchor),
        )
        run_starts = np.flatnonzero(mark_run_starts(hashes) | (low % PAGE_SIZE == 0))
        copies = np.diff(run_starts, append=len(valid_idx))
        columns = {
            name: chunk[name].take(segment_idx[run_starts]) for name in POSITION_COLUMNS
        }
        yield pa.record_batch(
            columns
            | {
                "low": low[run_starts].astype(np.int32),
                "high": high[run_starts + copies - 1].astype(np.int32),
                "anchor": hashes[run_starts].view(np.int64),
                "copies": copies.astype(np.int32),
            }
        )


def _find_minimizer_positions(byte_ngrams: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum-hash 8-byte n-gram in each sliding window."""
    positions = np.empty(len(byte_ngrams), np.int32)
    block_offsets = np.arange(_BLOCK_SIZE + window_size, dtype=np.uint32)
    for start in range(0, len(byte_ngrams), _BLOCK_SIZE):
        count = min(_BLOCK_SIZE, len(byte_ngrams) - start)
        hashes = byte_ngrams[start : start + count + window_size - 1] * np.uint64(
            0x9E3779B97F4A7C15
        )
        # Pack the hash (high 16 bits) with the position (low 16 bits), so min also gives argmin.
        keys = block_offsets[: count + window_size - 1].copy()
        keys[: len(hashes)] |= hashes.view(np.uint32)[1::2] & np.uint32(0xFFFF0000)
        covered = 1
        while covered < window_size:
            step = min(covered, window_size - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered += step
        positions[start : start + count] = (keys & np.uint32(0xFFFF)) + np.uint32(start)
    return positions
