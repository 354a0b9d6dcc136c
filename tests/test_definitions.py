"""Tests that each job's result has the expected schema and unique key and matches its reference SQL."""

from __future__ import annotations

import pytest

from starloom.plans.definitions import load_keyless_definitions, load_sql_definitions
from tests.support import (
    assert_same_rows,
    get_result_schemas_and_keys,
    get_sample_tables_dir,
    run_duckdb_query,
)

REFERENCE_SQL = load_sql_definitions() | load_keyless_definitions()
RESULT_SCHEMAS_AND_KEYS = get_result_schemas_and_keys()


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL | RESULT_SCHEMAS_AND_KEYS))
def test_job_matches_definition_on_edge_case_rows(job_rows, odd_folder, name):
    rows = job_rows(odd_folder)
    if name in RESULT_SCHEMAS_AND_KEYS:
        schema, key_columns = RESULT_SCHEMAS_AND_KEYS[name]
        assert rows.schema == schema
        assert not key_columns or len(
            {tuple(row[column] for column in key_columns) for row in rows}
        ) == len(rows)
    if name in REFERENCE_SQL:
        expected = run_duckdb_query(REFERENCE_SQL[name], odd_folder)
        assert expected
        assert_same_rows(rows, expected)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_definition_on_sample_tables(job_rows, name):
    input_dir = get_sample_tables_dir("sf0.01")
    assert_same_rows(
        job_rows(input_dir), run_duckdb_query(REFERENCE_SQL[name], input_dir)
    )
