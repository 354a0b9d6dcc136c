"""Tests for behavior common to all jobs: CLI execution and handling of empty tables."""

from __future__ import annotations

import pytest

from starloom.cli import get_jobs, main
from starloom.plans import quality
from starloom.plans.definitions import load_sql_definitions
from starloom.schema import EXPORT_COLUMNS
from tests.support import (
    SCHEMAS,
    assert_same_rows,
    read_csv_rows,
    run_duckdb_query,
    values,
    write_tables,
)

REFERENCE_SQL = load_sql_definitions()


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.mark.parametrize("name", get_jobs())
def test_job_handles_empty_tables(job_rows, empty_folder, name):
    rows = job_rows(empty_folder)
    if name in REFERENCE_SQL:
        assert_same_rows(rows, run_duckdb_query(REFERENCE_SQL[name], empty_folder))


def test_cli_passes_options_and_prints_result(spark, odd_folder, capsys):
    main(
        [
            "adhoc_star_query",
            odd_folder,
            "--sql",
            "SELECT count(*) AS days FROM dim_fecha",
        ]
    )
    assert "|70  |" in capsys.readouterr().out


def test_cli_saves_full_result(spark, odd_folder, tmp_path):
    main(["top_productlines", odd_folder, "--count", "1", "--save", f"{tmp_path}/top"])
    assert values(spark.read.parquet(f"{tmp_path}/top"), "anio") == [2022, 2023, 2024]


def test_cli_reports_missing_input_path(spark, tmp_path):
    with pytest.raises(SystemExit, match="absent does not exist"):
        main(
            [
                "load_star_from_files",
                f"{tmp_path}/absent",
                "--warehouse",
                f"{tmp_path}/star",
            ]
        )
    assert not list(tmp_path.iterdir())


def test_rejected_lines_are_written_with_raw_values(spark, odd, odd_folder, tmp_path):
    rejected_ids = values(
        quality.rejected_lines(spark, odd_folder, output=str(tmp_path)), "row_id"
    )
    expected = [
        {name: record.get(name) for name in ("row_id", *EXPORT_COLUMNS)}
        for record in odd["raw_ventas"]
        if record["row_id"] in rejected_ids
    ]
    assert expected
    assert_same_rows(spark.read.parquet(f"{tmp_path}/rejected_lines"), expected)


def test_written_raw_summary_matches_returned_result(spark, odd_folder, tmp_path):
    summary = quality.raw_quality_summary(spark, odd_folder, str(tmp_path)).first()
    [written_row] = read_csv_rows(tmp_path / "raw_summary")
    assert {name: float(text) for name, text in written_row.items()} == summary.asDict()
