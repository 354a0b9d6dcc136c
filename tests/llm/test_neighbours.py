"""Test Hilbert curve indexing, and compare nearest-neighbour search with brute force."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.hilbert import hilbert_index
from starloom.llm.neighbours import SearchConfig, find_nearest_neighbours
from tests.llm.support import make_df

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)), np.uint8)
    keys = [key.tobytes() for key in hilbert_index(cells, bits)]
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)].astype(int)
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def search_and_measure_recall(spark, vectors: np.ndarray, config: SearchConfig):
    """Query every fifth vector and return the validated result and recall over all queries."""
    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), config
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = (unit_vectors @ unit_vectors.T).round(13) - 3 * np.eye(
        len(unit_vectors)
    )
    ground_truth = np.argsort(-similarities, axis=1, kind="stable")[:, :5]
    rows = sorted(result.rows.collect())
    assert [row[:2] for row in rows] == list(
        product(range(0, len(vectors), 5), range(1, 6))
    )
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    assert all(
        abs(row.score - similarities[row.query_id, row.vec_id]) < 1e-12 for row in rows
    )
    return result, np.mean([row.vec_id in ground_truth[row.query_id] for row in rows])


def test_recall_on_random_vectors_generalises_beyond_sampled_queries(spark):
    vectors = np.random.default_rng(0).standard_normal((3000, 48))
    result, recall = search_and_measure_recall(
        spark, vectors, SearchConfig(sampled_queries=100, block_rows=500)
    )
    assert result.sampled_recall >= 0.96
    assert recall >= 0.9
    assert result.window < len(vectors) / 8


def test_clustered_and_duplicate_vectors_need_only_min_window(spark):
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.standard_normal((150, 32)) + 1, 20, axis=0)
    vectors += 0.1 * rng.standard_normal(vectors.shape)
    vectors[::3] = vectors[0]
    result, recall = search_and_measure_recall(
        spark, vectors, SearchConfig(block_rows=150)
    )
    assert result.window == SearchConfig().min_window
    assert recall >= 0.98


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [(0, [1.0, 0.0]), (3, [1e300, 0.0]), (2, [1e-300, 0.0]), (None, [2.0, 0.0])]
    rows += [(4, [-3.0, 4.0])] * 2 + [
        (5, [1.0, 0.0, 0.0]),
        *enumerate(invalid, start=10),
    ]
    vectors_df = make_df(spark, rows, VECTOR_SCHEMA)
    queries_df = vectors_df.filter("vec_id = 0 OR vec_id >= 5")
    result = find_nearest_neighbours(vectors_df, queries_df, SearchConfig(neighbours=9))
    expected = [(1, 2, 1.0), (2, 3, 1.0), (3, None, 1.0), (4, 4, -0.6), (5, 4, -0.6)]
    assert sorted(result.rows.collect()) == [(0, *row) for row in expected]


def test_empty_input_returns_no_neighbours(spark):
    result = find_nearest_neighbours(
        make_df(spark, [], VECTOR_SCHEMA), make_df(spark, [(0, [1.0])], VECTOR_SCHEMA)
    )
    assert (result.rows.collect(), result.sampled_recall) == ([], None)
