"""Tests that loads are atomic, enforce star schema constraints and keep keys stable."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest

from starloom.plans.loads import compact_star
from starloom.schema import COUNTRIES, CUSTOMERS, DATES, FACTS, PRODUCTS, STAR_TABLES
from starloom.sources.inputs import open_warehouse, read_star
from starloom.storage import files
from starloom.storage.outputs import Outputs
from starloom.storage.scratch import SHARED_FOLDER_SETTING, Scratch
from starloom.storage.versions import ConcurrentChange, Draft, Version
from starloom.storage.warehouse import LoadRefused
from tests.odd_rows import make_date_row
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    create_df,
    values,
    write_tables,
)

DATE_ROW = make_date_row(date(2025, 1, 1))


def insert(warehouse, table, *rows):
    with warehouse.begin() as txn:
        txn.insert(table, create_df(warehouse.spark, table.name, rows))


def list_data_files(warehouse):
    return set(Path(warehouse.location).rglob("*.parquet"))


def test_new_warehouse_reads_as_five_empty_tables(warehouse):
    star = warehouse.star()
    assert values(star.row_counts(), "filas") == [0] * 5
    assert [star[table].columns for table in STAR_TABLES] == [
        t.columns for t in STAR_TABLES
    ]
    assert not Path(warehouse.location).exists()


def test_load_is_visible_to_readers_only_after_commit(spark, warehouse):
    with warehouse.begin() as txn:
        txn.insert(DATES, create_df(spark, DATES.name, [DATE_ROW]))
        txn.insert(CUSTOMERS, create_df(spark, CUSTOMERS.name, [("1", "Ana")]))
        pre_commit_snapshot = warehouse.star()
        assert txn[DATES].count() == 1
    assert values(pre_commit_snapshot.row_counts(), "filas") == [0] * 5
    assert values(warehouse.star().row_counts(), "filas") == [0, 0, 0, 1, 1]


@pytest.mark.parametrize(
    ("table", "rows", "complaint"),
    [
        (CUSTOMERS, [("1", None)], "dim_cliente: 1 bad_rows"),
        (CUSTOMERS, [("1", "Ana"), ("1", "Bo")], "dim_cliente: 1 repeated_keys"),
        (PRODUCTS, [{"productcode": "x" * 51}], "dim_producto: 1 bad_rows"),
        (DATES, [DATE_ROW | {"trimestre": 5}], "dim_fecha: 1 bad_rows"),
        (FACTS, [(None, None, 1, 20250101, 1, "1", 1)], "fact_ventas: 1 bad_rows"),
        (FACTS, [(None, 1, 1, 20250101, 1, "1", 1)], "dim_producto: 1 orphan_facts"),
    ],
)
def test_constraint_violation_rolls_back_load(spark, warehouse, table, rows, complaint):
    with pytest.raises(LoadRefused, match=complaint), warehouse.begin() as txn:
        txn.append(table, create_df(spark, table.name, rows))
    assert warehouse.version().number == 0 and not list_data_files(warehouse)


def test_detects_orphan_facts_with_large_dimensions(spark, warehouse, monkeypatch):
    monkeypatch.setattr("starloom.storage.warehouse.SMALL_DIMENSION_BYTES", 0)
    insert(warehouse, DATES, DATE_ROW)
    insert(warehouse, CUSTOMERS, ("1", "Ana"))
    facts = [
        (None, n, 1, DATE_ROW["fecha_key"], 7, customer, 7)
        for n, customer in enumerate("122")
    ]
    with pytest.raises(LoadRefused) as exc_info, warehouse.begin() as txn:
        txn.append(FACTS, create_df(spark, FACTS.name, facts))
    assert str(exc_info.value).replace(" orphan_facts", "") == (
        "dim_cliente: 2; dim_pais_region: 3; dim_producto: 3"
    )


def test_insert_skips_existing_rows_and_upsert_preserves_surrogate_keys(
    spark, warehouse
):
    insert(
        warehouse, PRODUCTS, (None, "P1", "Trains"), (None, "P2", "Ships", Decimal(5))
    )
    insert(warehouse, PRODUCTS, (None, "P1", "Ignored"))
    assert warehouse.version().number == 1
    keys_before = dict(values(warehouse.star().products, "productcode", "producto_key"))
    with warehouse.begin() as txn:
        txn.upsert(
            PRODUCTS,
            create_df(spark, PRODUCTS.name, [(None, "P2", "Boats"), (None, "P3")]),
        )

    products_df = warehouse.star().products
    assert values(products_df, "productcode", "productline", "msrp") == [
        ("P1", "Trains", None),
        ("P2", "Boats", None),
        ("P3", None, None),
    ]
    keys_after = dict(values(products_df, "productcode", "producto_key"))
    assert (
        keys_after.pop("P3") > max(keys_before.values()) and keys_after == keys_before
    )
    first_snapshot = read_star(spark, warehouse.location, version=1)
    assert values(first_snapshot.products, "productline") == ["Ships", "Trains"]
    with pytest.raises(FileNotFoundError, match="no version 3"):
        read_star(spark, warehouse.location, version=3)


def test_new_dimension_member_does_not_reuse_orphan_foreign_key(spark, tmp_path):
    seed_dir = write_tables(
        tmp_path, dim_pais_region=[(1, "Norland")], fact_ventas=[{"pais_key": 2}]
    )
    warehouse = open_warehouse(spark, None, seed_dir)
    insert(warehouse, COUNTRIES, (None, "Sudia"))
    assert values(warehouse.star().countries, "pais_key")[1] > 2


def test_concurrent_load_that_commits_last_fails(spark, warehouse):
    with pytest.raises(ConcurrentChange), warehouse.begin() as slow_txn:
        slow_txn.insert(CUSTOMERS, create_df(spark, CUSTOMERS.name, [("1", "Slow")]))
        insert(warehouse, CUSTOMERS, ("1", "Quick"))
    assert values(warehouse.star().customers, "nombre") == ["Quick"]


def test_compaction_preserves_all_rows_and_keys(spark, odd_folder):
    warehouse = open_warehouse(spark, None, odd_folder)
    insert(warehouse, PRODUCTS, (None, "new"))
    before = warehouse.star()
    warehouse.compact()
    for table in STAR_TABLES:
        assert len(warehouse.version().folders[table.name]) == 1
        assert_same_rows(warehouse.star()[table], before[table])
    filters = {
        "status": "Open",
        "first_day": "2023-12-01",
        "last_day": date(2024, 6, 30),
    }
    assert_same_rows(
        warehouse.star().filtered(**filters).facts, before.filtered(**filters).facts
    )


def test_ad_hoc_sql_uses_one_snapshot_and_is_read_only(spark, warehouse):
    insert(warehouse, CUSTOMERS, ("1", "{Ana}"))
    star = warehouse.star()
    insert(warehouse, CUSTOMERS, ("2", "{Ana}"))
    query = "WITH named AS (SELECT * FROM dim_cliente WHERE nombre = '{Ana}') SELECT * FROM named;"
    assert values(star.sql(query), "cliente_id") == ["1"]
    assert not spark.catalog.listTables()
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        star.sql("DROP TABLE dim_cliente")


def test_overwrites_output_in_place_and_preserves_unrelated_files(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    notes_path = tmp_path / "report" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("mine")
    outputs.overwrite_csv("report", spark.range(5))
    outputs.overwrite_csv("report", spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        outputs.overwrite_csv(
            "report", spark.range(1).selectExpr("string(raise_error('stopped'))")
        )
    assert read_csv_rows(tmp_path / "report") == [{"id": "0"}]
    assert notes_path.read_text() == "mine"
    assert len(read_csv_rows(tmp_path / "_editions" / "report" / "1")) == 5


def test_next_run_recovers_from_interrupted_overwrite(spark, tmp_path, monkeypatch):
    outputs = Outputs(spark, str(tmp_path))
    move_all = files.move_all
    outputs.overwrite_csv("report", spark.range(8))
    with monkeypatch.context() as patch:
        patch.setattr(
            files, "move_all", lambda session, moves: move_all(session, moves[::2])
        )
        outputs.overwrite_csv("report", spark.range(8, 16))
    outputs.overwrite_csv("report", spark.range(1))
    assert read_csv_rows(tmp_path / "report") == [{"id": "0"}]


def test_version_numbering_continues_after_oldest_manifests_are_deleted(
    spark, warehouse
):
    insert(warehouse, CUSTOMERS, ("1", "Ana"))
    insert(warehouse, CUSTOMERS, ("2", "Bo"))
    Path(warehouse.location, "_versions", "00000001.json").unlink()
    assert values(warehouse.star().customers, "nombre") == ["Ana", "Bo"]

    for row_count in (3, 2):
        warehouse.set_aside("rows", spark.range(row_count))
    Path(warehouse.quarantine.location, "_editions", "rows", "1.json").unlink()
    warehouse.set_aside("rows", spark.range(1))
    assert values(spark.read.parquet(warehouse.quarantine.folder("rows")), "id") == [0]


def test_upsert_rewrites_only_files_with_changed_rows(spark, tmp_path):
    customers = [(str(customer_id), "Ana") for customer_id in range(40)]
    for part in range(4):
        seed_dir = write_tables(tmp_path / "a [1] 100%", dim_cliente=customers[part::4])
    warehouse = open_warehouse(spark, str(tmp_path / "star"), seed_dir)

    def upsert(*rows):
        with warehouse.begin() as txn:
            txn.upsert(CUSTOMERS, create_df(spark, CUSTOMERS.name, rows))
        return set(warehouse.star().customers.inputFiles())

    original_files = upsert(*customers)
    assert warehouse.version().number == 1 and not list_data_files(warehouse)
    assert len(original_files & upsert(("5", "Bo"), *customers[10:])) == 3
    assert len(original_files & upsert(("5", "Cy"), ("9", "Di"), ("new", "Ed"))) == 3
    expected = dict(customers) | {"5": "Cy", "9": "Di", "new": "Ed"}
    assert values(warehouse.star().customers, "cliente_id", "nombre") == sorted(
        expected.items()
    )
    assert values(warehouse.star(1).customers, "cliente_id", "nombre") == sorted(
        customers
    )


def test_removing_file_from_unpublished_directory_preserves_other_files(
    spark, tmp_path
):
    with Draft(spark, str(tmp_path)) as draft:
        draft.append("numbers", spark.range(0, 4, 1, 4))
        first_row_df = draft.read("numbers", "id bigint", located=True).filter("id = 0")
        assert len(draft.take_files("numbers", first_row_df)) == 1
        draft.publish()
    assert values(Version(spark, str(tmp_path)).read("numbers", "id bigint"), "id") == [
        1,
        2,
        3,
    ]


def test_compaction_job_preserves_row_counts(spark, odd, odd_folder, warehouse):
    counts_df = compact_star(spark, odd_folder, warehouse.location)
    assert dict(values(counts_df, "tabla", "filas")) == {
        t.name: len(odd[t.name]) for t in STAR_TABLES
    }
    assert all(
        warehouse.location in file for file in warehouse.star().facts.inputFiles()
    )


def test_scratch_tables_use_shared_directory_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        paths = [
            Path(urlparse(file).path)
            for file in scratch.table(spark.range(3)).inputFiles()
        ]
        assert paths and all(path.exists() for path in paths)
    assert all(
        path.is_relative_to(spark.conf.get(SHARED_FOLDER_SETTING)) for path in paths
    )
    assert not any(path.exists() for path in paths)
