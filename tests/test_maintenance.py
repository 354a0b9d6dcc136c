"""Tests for corrections, dimension deduplication, customer history and star schema transfers."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from starloom.loads.corrections import merged_members
from starloom.loads.handover import StagingPaths, import_from_staging
from starloom.plans import loads
from tests.odd_rows import make_date_row
from tests.support import assert_same_rows, values, write_tables

DATE_ROW = make_date_row(date(2024, 2, 29))
SPECIAL_CHARS_NAME = 'Zoë "Z",\nLtd'


def test_merging_corrections_is_idempotent(spark, odd_folder, warehouse):
    first_run_df = loads.merge_line_corrections(spark, odd_folder, warehouse.location)
    assert set(values(first_run_df, "change")) == {"inserted", "updated", "unchanged"}
    version = warehouse.version().number
    rerun_df = loads.merge_line_corrections(spark, odd_folder, warehouse.location)
    assert set(values(rerun_df, "change", "sales_change")) == {("unchanged", 0)}
    assert warehouse.version().number == version


def test_deduplication_covers_unreferenced_members_and_is_idempotent(
    spark, tmp_path, warehouse
):
    address = ("Lund", "Norland")
    input_dir = write_tables(
        tmp_path,
        dim_cliente=[
            ("#A", "Straße", *address),
            ("9", "STRASSE", *address),
            ("10", "strasse", *address),
            ("-1", "Straße", *address),
            ("U1", "unknown", *address),
            ("U2", "UNKNOWN", *address),
        ],
        dim_pais_region=[
            (1, "UNKNOWN"),
            (2, "Unknown"),
            (3, "Norland"),
            (4, "NORLAND"),
        ],
        fact_ventas=[(1, 1, 1, 20240229, 1, "#A", 4), (2, 2, 1, 20240229, 1, "?", 2)],
    )
    facts_df = loads.merge_duplicate_members(spark, input_dir, warehouse.location)
    assert values(
        facts_df, "cliente_id", "nombre", "pais_key", "customer_moved", "country_moved"
    ) == [
        ("10", "strasse", 3, True, True),
        ("?", None, 2, False, False),
    ]
    assert values(warehouse.star().customers, "cliente_id") == ["-1", "10", "U1", "U2"]
    rerun_df = loads.merge_duplicate_members(spark, warehouse.location)
    assert set(values(rerun_df, "customer_moved", "country_moved")) == {(False, False)}
    assert values(merged_members(warehouse), "removed_key", "survivor_key") == [
        ("#A", "10"),
        ("4", "3"),
        ("9", "10"),
    ]


def test_rerun_does_not_duplicate_customer_versions(spark, odd_folder, tmp_path):
    first_run_rows = loads.customer_version_history(
        spark, odd_folder, str(tmp_path)
    ).collect()
    assert_same_rows(
        loads.customer_version_history(spark, odd_folder, str(tmp_path)), first_run_rows
    )
    assert_same_rows(first_run_rows, spark.read.parquet(f"{tmp_path}/customer_history"))


def write_small_star_schema(output_dir, customer_name):
    def make_fact(
        key, order, date_key=DATE_ROW["fecha_key"], customer="A|B", country=5
    ):
        return (
            key,
            order,
            1,
            date_key,
            1,
            customer,
            country,
            2,
            Decimal("1.50"),
            Decimal(key),
            " Open ",
        )

    return write_tables(
        output_dir,
        fact_ventas=[
            make_fact(9, 1),
            make_fact(8, 1),
            make_fact(7, 2, date_key=1),
            make_fact(6, 3, customer="?", country=0),
        ],
        dim_fecha=[DATE_ROW],
        dim_producto=[(1, "P1", "", Decimal(3))],
        dim_cliente=[
            ("A|B", customer_name, "NA"),
            ("1", "Bo"),
            ("+3", "Cy"),
            ("9" * 18, "Di"),
        ],
        dim_pais_region=[(5, "Côte Verte", None, "West")],
    )


def test_transfers_star_schema_through_custom_staging_paths(spark, tmp_path, warehouse):
    paths = [
        str(tmp_path / name) for name in ("a/lines", "b/_people.txt", "lands [1].csv")
    ]
    facts_df = loads.move_star_through_staging(
        spark,
        write_small_star_schema(tmp_path / "old", SPECIAL_CHARS_NAME),
        warehouse.location,
        str(tmp_path),
        *paths,
    )
    line = (1, DATE_ROW["fecha_key"])
    product = ("Open", None, "P1", None, 3)
    assert values(facts_df, *facts_df.columns) == [
        (
            1,
            *line,
            "3",
            2,
            1.5,
            8,
            *product,
            SPECIAL_CHARS_NAME,
            "NA",
            "Côte Verte",
            "West",
        ),
        (3, *line, "-1", 2, 1.5, 6, *product, "UNKNOWN", None, "UNKNOWN", None),
    ]
    assert values(
        spark.read.parquet(f"{tmp_path}/customer_ids"), "cliente_id", "new_id"
    ) == [
        ("+3", "2"),
        ("1", "1"),
        ("9" * 18, "9" * 18),
        ("A|B", "3"),
    ]


def test_invalid_row_aborts_transfer_and_logs_reason(spark, tmp_path, caplog):
    assert loads.move_star_through_staging(
        spark, write_small_star_schema(tmp_path, " ")
    ).isEmpty()
    assert "1 faulty_customers" in caplog.text


def test_missing_staging_file_fails_before_any_write(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        import_from_staging(warehouse, StagingPaths(*[str(tmp_path / "absent")] * 3))
    assert warehouse.version().number == 0
