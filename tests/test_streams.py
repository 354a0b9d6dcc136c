"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from starloom.plans import streams
from starloom.plans.definitions import load_sql_definitions
from starloom.schema import STAR_TABLES
from starloom.sources.inputs import read_star
from starloom.storage.versions import Draft, Version
from starloom.streaming import winners
from starloom.streaming.runner import FILES_PER_BATCH_SETTING
from tests import plain
from tests.odd_rows import to_csv_text, make_csv_file_row, export_record
from tests.support import (
    assert_same_rows,
    assert_same_row_counts,
    run_duckdb_query,
    values,
    write_tables,
)


@pytest.fixture
def in_two_parts(spark, tmp_path, monkeypatch):
    """Stream rows in two batches, fail the second between publish and checkpoint, then restart."""
    original_publish = Draft.publish

    def publish_and_fail(draft):
        original_publish(draft)
        raise InterruptedError("stopped")

    def run_with_restart(job, table, rows):
        target_dir = str(tmp_path / "target")
        job(
            spark,
            write_tables(tmp_path, **{table: rows[: 2 * len(rows) // 3]}),
            target_dir,
        )
        write_tables(tmp_path, **{table: rows[2 * len(rows) // 3 :]})
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stop"
        ):
            patch.setattr(Draft, "publish", publish_and_fail)
            job(spark, str(tmp_path), target_dir)
        return job(spark, str(tmp_path), target_dir)

    return run_with_restart


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_clean_lines,
        streams.stream_daily_sales,
        streams.stream_country_totals,
        streams.stream_quality_monitor,
    ],
)
def test_order_line_streams_match_sql_reference_after_restart(
    in_two_parts, odd, odd_folder, job
):
    rows = sorted(odd["raw_ventas"], key=lambda row: row["row_id"])
    expected = run_duckdb_query(load_sql_definitions()[job.__name__], odd_folder)
    assert_same_rows(in_two_parts(job, "raw_ventas", rows), expected)


@pytest.fixture
def land_backwards(tmp_path, configure):
    """Write rows to files with decreasing modification times, to be read one per micro-batch."""
    configure(FILES_PER_BATCH_SETTING, 1)

    def write_files(table, rows, num_files):
        chunk_size = -(-len(rows) // num_files)
        for part in range(num_files):
            write_tables(
                tmp_path, **{table: rows[chunk_size * part : chunk_size * (part + 1)]}
            )
            os.utime(
                tmp_path / f"{table}.parquet" / f"part-{part}.parquet",
                (9 - part, 9 - part),
            )
        return str(tmp_path)

    return write_files


@pytest.mark.parametrize("table", ["clean_lines", "daily_sales"])
def test_handles_out_of_order_micro_batches(
    spark, odd, odd_folder, land_backwards, monkeypatch, table
):
    monkeypatch.setattr(winners, "MAX_FOLDERS", 2)
    data_dir = land_backwards(
        "raw_ventas", sorted(odd["raw_ventas"], key=lambda r: r["row_id"]), 3
    )
    result_df = getattr(streams, f"stream_{table}")(spark, data_dir, data_dir)
    assert_same_rows(
        result_df,
        run_duckdb_query(load_sql_definitions()[f"stream_{table}"], odd_folder),
    )
    assert Version(spark, f"{data_dir}/{table}").number == 3


def test_prefers_lowest_file_id_and_accumulates_rejections_across_batches(
    spark, land_backwards, tmp_path, warehouse
):
    def make_file(file_id, **overrides):
        return make_csv_file_row(
            file_id, to_csv_text([export_record(status=f"file {file_id}", **overrides)])
        )

    input_dir = land_backwards(
        "csv_files", [make_file(2, sales="inf"), make_file(3), make_file(4)], 3
    )
    streams.stream_file_loads(spark, input_dir, warehouse.location)
    write_tables(tmp_path, csv_files=[make_file(1), make_csv_file_row(5, "")])
    streams.stream_file_loads(spark, input_dir, warehouse.location)
    assert values(warehouse.star().facts, "status") == ["file 3"]
    for name, file_ids in {"refused_files": [2, 5], "late_files": [1]}.items():
        assert (
            values(spark.read.parquet(warehouse.quarantine.folder(name)), "file_id")
            == file_ids
        )


def test_customer_upsert_handles_out_of_order_changes(
    in_two_parts, odd, odd_folder, tmp_path
):
    write_tables(tmp_path, dim_cliente=odd["dim_cliente"])
    rows = sorted(odd["stg_clientes"], key=lambda row: -row["batch_no"])
    expected = run_duckdb_query(
        load_sql_definitions()["stream_upsert_customers"], odd_folder
    )
    assert_same_rows(
        in_two_parts(streams.stream_upsert_customers, "stg_clientes", rows), expected
    )


def test_loads_delivered_files_exactly_once(spark, in_two_parts, odd, tmp_path):
    write_tables(tmp_path, **{table.name: odd[table.name] for table in STAR_TABLES})
    files = sorted(odd["csv_files"], key=lambda file: file["file_id"])
    expected = plain.StarSchema(odd)
    expected.load_files(files)
    daily_totals = {}
    for fact in expected.tables["fact_ventas"].values():
        totals = daily_totals.setdefault(
            fact["fecha_key"], Counter(fecha_key=fact["fecha_key"])
        )
        totals.update(
            order_lines=1, added_lines="file_id" in fact, total_sales=fact["sales"] or 0
        )

    assert_same_rows(
        in_two_parts(streams.stream_file_loads, "csv_files", files),
        daily_totals.values(),
    )
    star = read_star(spark, str(tmp_path / "target"))
    assert_same_row_counts(star, expected.tables)


def test_ingests_csv_files_from_landing_directory(spark, tmp_path, warehouse):
    landing_dir = tmp_path / "in box"
    landing_dir.mkdir()
    for name, orders in (("first [1].csv", [1]), ("_second.txt", [1, 2])):
        (landing_dir / name).write_text(
            to_csv_text([export_record(n, status=name) for n in orders])
        )
        streams.stream_file_loads(spark, str(landing_dir), warehouse.location)
    assert values(warehouse.star().facts, "status") == ["_second.txt", "first [1].csv"]
