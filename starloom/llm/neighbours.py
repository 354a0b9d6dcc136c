"""Approximate nearest neighbour search by cosine similarity, using shifted Hilbert curves.

Each curve defines an ordering of all vectors, which is range-partitioned and ranked. A query's
candidates are the rows within a window of its position on any curve, and they are reranked by exact
cosine similarity. The required window depends on the data: a few hundred rows for clustered
embeddings, or a fixed fraction of the table for unstructured vectors. It is therefore calibrated
with a brute-force search on a bounded sample of the queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from starloom.llm.corpus import workspace
from starloom.llm.hilbert import compute_curve_keys
from starloom.operators.joins import broadcast_if_small
from starloom.operators.rows import top_per_group, union_all
from starloom.operators.running import with_running_totals
from starloom.storage.scratch import checkpoint

_CURVE_COLUMNS = ["dimensions", "curve"]
_MATCH_SCHEMA = "query long, entry long, query_id long, vec_id long, score double"
# Limits the size of the score matrix a task holds in memory.
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for nearest neighbour search.

    The window extends far enough on each side to reach `target_recall` on `sampled_queries`
    queries, and at least `min_window` rows. A task compares at most `block_rows` queries with as
    many vectors. More curves allow narrower windows, but each curve shuffles all vectors, so they
    are searched in batches of `curves_at_once` to limit disk usage.
    """

    neighbours: int = 5
    curves: int = 16
    curves_at_once: int = 4
    target_recall: float = 0.96
    sampled_queries: int = 256
    min_window: int = 64
    block_rows: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class SearchResult:
    """The result `rows`, the `window` used, and the sample's recall (None without neighbours)."""

    rows: DataFrame
    window: int
    sampled_recall: float | None


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, search: SearchConfig = SearchConfig()
) -> SearchResult:
    """Find each query's nearest vectors: `query_id`, 1-based `rank`, `vec_id` and cosine `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Ties are broken by
    ascending id, nulls last. A query never matches a row with its own id, and returns fewer
    neighbours than requested only if no more exist. Duplicate queries and vectors are treated as
    separate rows. Only vectors of the same dimension are compared, and those that are null, empty,
    zero, or have a null or non-finite component are skipped. If either input is empty, so is the
    result.
    """
    with workspace(vectors.sparkSession) as scratch:
        combined = _filter_valid_vectors(vectors, is_query=False).union(
            _filter_valid_vectors(queries, is_query=True)
        )
        embeddings = scratch.table(
            combined.withColumn("serial", monotonically_increasing_id())
        )
        positions = scratch.table(_rank_on_curves(embeddings, search))
        rank_gaps = _true_neighbour_gaps(embeddings, positions, search)
        required_window = (
            rank_gaps[math.ceil(search.target_recall * len(rank_gaps)) - 1]
            if rank_gaps
            else 0
        )
        window = max(required_window, search.min_window, search.neighbours + 1)

        candidate_dfs = []
        for first_curve in range(0, search.curves, search.curves_at_once):
            curve_batch = positions.filter(
                col("curve").between(
                    first_curve, first_curve + search.curves_at_once - 1
                )
            )
            candidate_dfs.append(
                scratch.table(_search_curves(embeddings, curve_batch, window, search))
            )
        top_k = _top_k_per_query(union_all(candidate_dfs).distinct(), search.neighbours)
        rows = checkpoint(
            top_k.selectExpr("query_id", "place AS rank", "vec_id", "score")
        )
    recall = (
        sum(gap <= window for gap in rank_gaps) / len(rank_gaps) if rank_gaps else None
    )
    return SearchResult(rows, window, recall)


def _filter_valid_vectors(df: DataFrame, is_query: bool) -> DataFrame:
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    return (
        df.select("vec_id", "embedding")
        .filter(is_valid)
        .selectExpr(
            "bigint(vec_id) AS vec_id",
            "embedding",
            "size(embedding) AS dimensions",
            f"{is_query} AS is_query",
        )
    )


def _rank_on_curves(embeddings: DataFrame, search: SearchConfig) -> DataFrame:
    """Count the vectors (`rank`) and queries (`turn`) that precede each row on each curve.

    A query sorts before vectors with the same key, which puts it next to those that win ties.
    """
    keyed = embeddings.mapInArrow(
        partial(_compute_key_batches, search),
        "serial long, vec_id long, dimensions int, is_query boolean, curve int, key binary",
    )
    order_by = ["key", desc("is_query"), asc_nulls_last("vec_id"), "serial"]
    increments = {"entries": expr("int(NOT is_query)"), "probes": expr("int(is_query)")}
    return with_running_totals(keyed, _CURVE_COLUMNS, order_by, increments).selectExpr(
        "serial",
        "is_query",
        *_CURVE_COLUMNS,
        "entries - int(NOT is_query) AS rank",
        "probes - int(is_query) AS turn",
    )


def _true_neighbour_gaps(
    embeddings: DataFrame, positions: DataFrame, search: SearchConfig
) -> list[int]:
    """Return the minimum window needed for each true neighbour of the sampled queries, sorted."""
    sample = (
        embeddings.filter("is_query")
        .orderBy(xxhash64("vec_id", "embedding", lit(search.seed)))
        .limit(search.sampled_queries)
        .toArrow()
    )

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for vectors in _split_by_dimensions(batches, search.block_rows):
            queries = sample.filter(pc.field("dimensions") == vectors["dimensions"][0])
            yield from _find_nearest(queries, vectors, search.neighbours).to_batches()

    ground_truth = _top_k_per_query(
        embeddings.filter("NOT is_query").mapInArrow(search_brute_force, _MATCH_SCHEMA),
        search.neighbours,
    )
    # Both broadcasts have at most sampled_queries * neighbours * curves rows.
    query_positions = positions.selectExpr(
        "serial AS query", "curve", "rank AS query_rank"
    ).join(broadcast(ground_truth.select("query", "entry")), "query")
    vector_positions = positions.withColumnRenamed("serial", "entry")
    pairs = vector_positions.join(broadcast(query_positions), ["entry", "curve"])
    rank_gaps = pairs.groupBy("query", "entry").agg(
        expr("min(abs(rank - query_rank)) AS gap")
    )
    return sorted(row.gap for row in rank_gaps.collect())


def _search_curves(
    embeddings: DataFrame, positions: DataFrame, window: int, search: SearchConfig
) -> DataFrame:
    """Find each query's nearest vectors in every tile its window overlaps on the given curves."""
    return (
        _build_tiles(positions, window, search.block_rows)
        .join(embeddings.select("serial", "vec_id", "embedding"), "serial")
        .groupBy(*_CURVE_COLUMNS, "block", "lane")
        .applyInArrow(
            lambda tile: _search_tile(tile, window, search.neighbours), _MATCH_SCHEMA
        )
    )


def _build_tiles(positions: DataFrame, window: int, tile_size: int) -> DataFrame:
    """Split each curve into vector blocks and query batches (`lane`), and pair those that overlap.

    This keeps tile size bounded regardless of how many vectors or queries are identical.
    """
    block_range = f"sequence(greatest(rank - {window}, 0) DIV {tile_size}, (rank + {window}) DIV {tile_size})"
    queries = positions.filter("is_query").selectExpr(
        "*", f"explode({block_range}) AS block", f"turn DIV {tile_size} AS lane"
    )
    tile_keys = broadcast_if_small(
        queries.select(*_CURVE_COLUMNS, "block", "lane").distinct()
    )
    vectors = positions.filter("NOT is_query").selectExpr(
        "*", f"rank DIV {tile_size} AS block"
    )
    return queries.unionByName(
        vectors.join(tile_keys, [*_CURVE_COLUMNS, "block"])
    ).drop("turn")


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        candidates, ["query"], ["score DESC", "vec_id NULLS LAST", "entry"], k
    )


def _split_by_dimensions(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            table = pa.table(batch.slice(start, max_rows))
            for dimensions in pc.unique(table["dimensions"]):
                yield table.filter(pc.equal(table["dimensions"], dimensions))


def _compute_key_batches(
    search: SearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _split_by_dimensions(batches, search.block_rows):
        vectors, norms = _to_matrix_and_norms(table)
        keys = compute_curve_keys(vectors / norms[:, None], search.curves, search.seed)
        row_indices, curve_ids = np.divmod(
            np.arange(len(table) * search.curves, dtype=np.int32), search.curves
        )
        buffers = [None, pa.py_buffer(keys.tobytes())]
        packed_keys = pa.Array.from_buffers(
            pa.binary(keys.shape[2]), len(row_indices), buffers
        )
        keyed = table.select(["serial", "vec_id", "dimensions", "is_query"]).take(
            row_indices
        )
        keyed = keyed.append_column("curve", pa.array(curve_ids))
        yield from keyed.append_column(
            "key", packed_keys.cast(pa.binary())
        ).to_batches()


def _search_tile(tile: pa.Table, window: int, k: int) -> pa.Table:
    is_query = tile["is_query"]
    return _find_nearest(
        tile.filter(is_query), tile.filter(pc.invert(is_query)), k, window
    )


def _find_nearest(
    queries: pa.Table, vectors: pa.Table, k: int, window: int | None = None
) -> pa.Table:
    """Return each query's `k` nearest vectors, limited to those within `window` ranks if given."""
    matches = np.array([*_iter_matches(queries, vectors, k, window)]).reshape(-1, 3)
    query_indices = matches[:, 0].astype(np.int64)
    vector_indices = matches[:, 1].astype(np.int64)
    return pa.table(
        {
            "query": queries["serial"].take(query_indices),
            "entry": vectors["serial"].take(vector_indices),
            "query_id": queries["vec_id"].take(query_indices),
            "vec_id": vectors["vec_id"].take(vector_indices),
            "score": matches[:, 2],
        }
    )


def _iter_matches(
    queries: pa.Table, vectors: pa.Table, k: int, window: int | None
) -> Iterator[tuple[int, int, float]]:
    if not len(queries) or not len(vectors):
        return
    (query_matrix, query_norms), (vector_matrix, vector_norms) = _to_matrix_and_norms(
        queries
    ), _to_matrix_and_norms(vectors)
    query_ids, vector_ids = (
        table["vec_id"].fill_null(2**63 - 1).to_numpy() for table in (queries, vectors)
    )
    row_ids = vectors["serial"].to_numpy()
    effective_k = min(k, len(vectors))
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        approx_scores = (
            query_matrix[batch]
            @ vector_matrix.T
            / np.outer(query_norms[batch], vector_norms)
        )
        approx_scores[query_ids[batch, None] == vector_ids] = -np.inf
        if window is not None:
            rank_gaps = (
                queries["rank"].to_numpy()[batch, None] - vectors["rank"].to_numpy()
            )
            approx_scores[np.abs(rank_gaps) > window] = -np.inf
        # Matrix multiplication rounds differently across tiles. Rescore candidates near or above
        # the top-k cutoff row by row, so scores are consistent and identical vectors tie exactly.
        candidate_masks = (
            approx_scores
            > np.partition(approx_scores, -effective_k, axis=1)[:, [-effective_k]]
            - 1e-12
        )
        for query_idx, mask in enumerate(candidate_masks, start):
            indices = np.flatnonzero(mask)
            scores = (vector_matrix[indices] * query_matrix[query_idx]).sum(1) / (
                vector_norms[indices] * query_norms[query_idx]
            )
            for i in np.lexsort([row_ids[indices], vector_ids[indices], -scores])[:k]:
                yield query_idx, indices[i], scores[i]


def _to_matrix_and_norms(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and norms, scaled by powers of two to avoid overflow and underflow."""
    components = pc.list_flatten(table["embedding"]).to_numpy()
    vectors = components.astype(np.float64).reshape(len(table), -1)
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])
    return vectors, np.sqrt((vectors * vectors).sum(1))
