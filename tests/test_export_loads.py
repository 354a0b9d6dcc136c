"""Tests for insert-only export loads, checked against a sequential pure-Python reference."""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, udf

from starloom.loads.corrections import merge_corrections
from starloom.loads.exports import backfill, load_lines
from starloom.loads.marts import MonthlySummary
from starloom.loads.tasks import LoadTasks, UnknownRun
from starloom.plans import loads, reports
from starloom.schema import COUNTRIES, FACTS, PRODUCTS
from starloom.sources.inputs import open_warehouse
from starloom.storage.outputs import Outputs
from starloom.storage.versions import Draft, Version
from tests import plain
from tests.odd_rows import (
    to_csv_text,
    make_date_row,
    make_csv_file_row,
    export_record,
    make_raw_rows,
)
from tests.support import (
    assert_same_rows,
    assert_same_row_counts,
    read_csv_rows,
    create_df,
    read_tables,
    get_sample_tables_dir,
    values,
)


def test_loads_csv_file_into_star_schema(spark, tmp_path, warehouse):
    records = [
        export_record(1, customername=" Acme Toys "),
        export_record(1, sales="99"),
        export_record(
            2, orderdate="5/7/2025", quantityordered="34.9", sales="", dealsize=""
        ),
        export_record(3, orderdate="soon"),
        export_record(3),
        export_record(4, msrp="100", customername="acme toys", country="NORLAND"),
        export_record(
            5, productline="NA", productcode="P2", customername="  ", country=""
        ),
    ]
    (tmp_path / "sales.csv").write_text(to_csv_text(records))
    loads.load_star_from_files(spark, str(tmp_path / "sales.csv"), warehouse.location)

    star = warehouse.star()
    assert_same_rows(
        star.dates, [make_date_row(date(2025, 2, 24)), make_date_row(date(2025, 5, 7))]
    )
    assert values(star.products, "productcode", "productline", "msrp") == [
        ("P1", "Trains", 12),
        ("P2", "UNKNOWN", 12),
    ]
    assert values(star.customers, "cliente_id", "nombre") == [
        ("ACME TOYS|LUND|NORLAND", "Acme Toys"),
        ("|LUND|UNKNOWN", ""),
    ]
    assert values(star.countries, *COUNTRIES.columns[1:]) == [
        (name, *["UNKNOWN"] * 4, "UN", "UNK")
        for name in ("NORLAND", "Norland", "UNKNOWN")
    ]
    assert reports.star_sales_by_productline(spark, warehouse.location).collect() == [
        ("Trains", 3, Decimal("63.00"), 1),
        ("UNKNOWN", 1, Decimal("31.50"), 2),
    ]


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_load_matches_sequential_reference_and_is_idempotent(
    spark, odd_folder, warehouse, size
):
    input_dir = odd_folder if size == "odd" else get_sample_tables_dir(size)
    tables = read_tables(input_dir)
    expected = plain.StarSchema(tables)
    runs = expected.load_files(tables["csv_files"])

    inserted_facts = loads.load_star_from_files(
        spark, input_dir, warehouse.location
    ).collect()
    assert_same_rows(inserted_facts, expected.new_facts())
    assert_same_row_counts(warehouse.star(), expected.tables)
    keys = {fact.venta_key for fact in inserted_facts}
    assert len(keys) == len(inserted_facts)
    assert min(keys) > max(fact["venta_key"] for fact in tables[FACTS.name])
    rejected_df = spark.read.parquet(warehouse.quarantine.folder("refused_files"))
    assert values(rejected_df, "file_id") == [
        run["file_id"] for run in runs if run["outcome"] in ("unreadable", "refused")
    ]

    version = warehouse.version().number
    assert loads.load_star_from_files(spark, input_dir, warehouse.location).isEmpty()
    assert warehouse.version().number == version


def test_empty_input_writes_nothing(spark, warehouse):
    load_lines(warehouse, create_df(spark, "raw_ventas", []))
    assert not Path(warehouse.location).exists()


def test_backfill_quarantines_invalid_lines_despite_task_retries(
    spark, warehouse, monkeypatch
):
    @udf("boolean")
    def fail_first_attempt():
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")
        return True

    write = Draft.write
    flaky_filter = fail_first_attempt.asNondeterministic()()
    monkeypatch.setattr(
        Draft,
        "write",
        lambda self, name, df, *cols: write(self, name, df.filter(flaky_filter), *cols),
    )
    records = [
        export_record(0, sales="inf", city="x" * 121),
        *map(export_record, range(1, 200)),
    ]
    backfill(warehouse, create_df(spark, "raw_ventas", make_raw_rows(records)))

    facts_df = warehouse.star().facts
    assert values(facts_df, "ordernumber") == list(range(1, 200))
    assert len(set(values(facts_df, "venta_key"))) == 199
    quarantined_df = spark.read.parquet(warehouse.quarantine.folder("unfit_lines"))
    assert values(quarantined_df, "row_id", "unfit_columns") == [(1, "sales,city")]


def test_tasks_run_individually_and_resume_after_interruption(
    spark, odd, odd_folder, warehouse, tmp_path, monkeypatch
):
    def run_tasks(task=None):
        output_dir = str(tmp_path / "out")
        return loads.run_tasks_with_restart(
            spark, odd_folder, warehouse.location, output_dir, task
        )

    def interrupt(*_):
        raise InterruptedError

    for task in ("load", "extract", "extract", "transform", "transform"):
        assert run_tasks(task).isEmpty()
    staging = Version(spark, f"{warehouse.location}/tmp")
    assert staging.number == 2
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Outputs, "overwrite_csv", interrupt)
        run_tasks("load")

    expected = plain.StarSchema(odd)
    runs = expected.load_files(odd["csv_files"])
    assert {run["outcome"] for run in runs} == {
        "unreadable",
        "empty",
        "refused",
        "loaded",
    }
    assert_same_rows(run_tasks(), runs)
    assert_same_row_counts(warehouse.star(), expected.tables)
    resumed_dirs = Version(spark, staging.location).folders
    assert {task: resumed_dirs[task] for task in staging.folders} == staging.folders
    clean_rows = read_csv_rows(
        Outputs(spark, str(tmp_path / "out")).folder("sales_data_clean")
    )
    assert len(clean_rows) == sum(
        run["cleaned"] for run in runs if run["outcome"] == "loaded"
    )


def test_intermediate_outputs_are_scoped_by_run_and_preserve_text(spark, warehouse):
    texts = [
        to_csv_text([export_record(customername="Zoë", city=" ")]),
        to_csv_text([export_record(2)]),
    ]
    files = [
        make_csv_file_row(file_id, text, "latin-1")
        for file_id, text in enumerate(texts)
    ]
    tasks = LoadTasks(warehouse)
    tasks.extract(create_df(spark, "csv_files", files))
    tasks.transform()
    raw_df, clean_df = tasks.hand_offs(files[0]["run_id"])
    assert values(raw_df, "run_folder", "city") == [("tmp/run0T10-00-01-00", " ")]
    assert values(clean_df, "customername", "city") == [("Zoë", "")]


def test_overwritten_file_starts_new_run(spark, tmp_path, warehouse):
    path = tmp_path / "sales.csv"
    for orders in ([1], [1, 2, 3]):
        path.write_text(to_csv_text([export_record(order) for order in orders]))
        run_log_df = loads.run_tasks_with_restart(spark, str(path), warehouse.location)
    assert values(run_log_df, "file_id", "extracted", "facts_added") == [
        (1, 1, 1),
        (2, 3, 2),
    ]


def test_late_arriving_or_archived_files_do_not_trigger_reprocessing(
    spark, tmp_path, warehouse
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for order, mtime in ((1, 20), (2, 30), (3, 10)):
        (inbox / f"{order}.csv").write_text(to_csv_text([export_record(order)]))
        os.utime(inbox / f"{order}.csv", (mtime, mtime))
        if order > 1:
            loads.run_tasks_with_restart(spark, str(inbox), warehouse.location)
    (inbox / "1.csv").rename(tmp_path / "archived.csv")
    run_log_df = loads.run_tasks_with_restart(spark, str(inbox), warehouse.location)
    assert values(run_log_df, "file_id", "run_folder", "facts_added") == [
        (1, "tmp/1.csv@20000", 1),
        (2, "tmp/2.csv@30000", 1),
        (3, "tmp/3.csv@10000", 1),
    ]
    assert not list(Path(warehouse.location, "tmp").glob("*-*"))


def test_named_run_loads_while_other_runs_stay_pending(
    spark, odd, odd_folder, tmp_path
):
    files = sorted(odd["csv_files"], key=lambda file: file["file_id"])
    runs = plain.StarSchema(odd).load_files(files)
    target = [file for file, run in zip(files, runs) if run["outcome"] == "loaded"][-1]
    star = plain.StarSchema(odd)
    completed_runs = {}
    last_exported_run = None
    expected = []
    for stage, batch in enumerate(
        ([target], [file for file in files if file != target]), start=1
    ):
        for run in star.load_files(batch):
            completed_runs[run["file_id"]] = run
            last_exported_run = (
                run if run["outcome"] in ("loaded", "empty") else last_exported_run
            )
        for file in files:
            default_outcome = (
                "unreadable" if plain.read_file(file).problem else "waiting"
            )
            run = completed_runs.get(file["file_id"], {"outcome": default_outcome})
            added_sales = [
                f["sales"] for f in star.new_facts() if f["file_id"] == file["file_id"]
            ]
            exported_count = run["cleaned"] if run is last_exported_run else 0
            state = (run["outcome"], len(added_sales), sum(added_sales), exported_count)
            expected.append((stage, file["file_id"], file["run_id"], *state))
    states_df = loads.load_named_run(
        spark, odd_folder, None, str(tmp_path), target["run_id"]
    )
    assert values(states_df, *states_df.columns) == expected


def test_transform_raises_for_unknown_run(warehouse):
    with pytest.raises(UnknownRun, match="'nightly'"):
        LoadTasks(warehouse).transform("nightly")


def test_summary_refresh_rewrites_only_changed_months(spark, odd_folder, tmp_path):
    warehouse = open_warehouse(spark, None, odd_folder)
    summary = MonthlySummary(spark, str(tmp_path))
    summary.refresh(warehouse)
    initial_files = set(tmp_path.rglob("*.parquet"))
    late_rows = make_raw_rows([export_record(9000, orderdate="7/4/2023")])
    backfill(warehouse, create_df(spark, "raw_ventas", late_rows))
    summary.refresh(warehouse)
    summary.refresh(warehouse)
    rewritten_df = spark.read.parquet(
        *map(str, set(tmp_path.rglob("*.parquet")) - initial_files)
    )
    assert set(values(rewritten_df, "anio", "mes")) == {(2023, 7)}
    assert sum(values(summary.read(), "added_lines")) == 1

    refreshed_files = set(tmp_path.rglob("*.parquet"))
    with warehouse.begin() as txn:
        ships_df = txn[PRODUCTS].filter("productline = 'Ships'")
        assert not txn.upsert(PRODUCTS, ships_df.withColumn("msrp", lit(1))).isEmpty()
    warehouse.compact()
    summary.refresh(warehouse)
    assert spark.read.parquet(
        *map(str, set(tmp_path.rglob("*.parquet")) - refreshed_files)
    ).isEmpty()

    with warehouse.begin() as txn:
        txn.upsert(PRODUCTS, txn[PRODUCTS].withColumn("productline", lit("All")))
    summary.refresh(warehouse)
    assert set(values(summary.read(), "productline")) == {"All"}
    assert sum(values(summary.read(), "added_lines")) == 1

    sales_before = sum(values(summary.read(), "total_sales"))
    merge_corrections(
        warehouse, create_df(spark, "raw_ventas", [late_rows[0] | {"sales": "131.50"}])
    )
    summary.refresh(warehouse)
    assert sum(values(summary.read(), "total_sales")) == sales_before + 100


def test_wide_export_is_overwritten_and_partitioned_by_month(
    spark, odd, odd_folder, tmp_path
):
    reports.export_wide_sales(spark, odd_folder, str(tmp_path))
    wide_df = reports.export_wide_sales(spark, odd_folder, str(tmp_path))
    export_dir = f"{tmp_path}/wide_sales"
    assert spark.read.parquet(export_dir).count() == len(odd[FACTS.name])
    july_df = spark.read.parquet(f"{export_dir}/anio=2023/mes=7")
    assert_same_rows(wide_df.filter("anio = 2023 AND mes = 7"), july_df)
