"""Tests for strict and lenient loads of the staging feed, including CSV input."""

from __future__ import annotations

from decimal import Decimal

import pytest

from starloom.loads.marts import join_dimensions
from starloom.plans import loads
from starloom.schema import COUNTRIES, PRODUCTS, STAGING_COLUMNS
from tests import plain
from tests.odd_rows import to_csv_text, make_staging_row
from tests.support import (
    assert_same_rows,
    read_tables,
    get_sample_tables_dir,
    values,
    write_tables,
)


def set_aside(warehouse, table_name, *columns):
    return values(
        warehouse.spark.read.parquet(warehouse.quarantine.folder(table_name)), *columns
    )


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_strict_load_matches_python_reference(spark, odd_folder, warehouse, size):
    input_dir = odd_folder if size == "odd" else get_sample_tables_dir(size)
    tables = read_tables(input_dir)
    expected, counts = plain.StarSchema(tables), []
    for batch_no in sorted(
        {row["batch_no"] for name in STAGING_COLUMNS for row in tables[name]}
    ):
        batch_result = {
            "batch_no": batch_no,
            "published": expected.load_batch(tables, batch_no),
        }
        counts += [
            batch_result | {"tabla": t, "filas": len(r)}
            for t, r in expected.tables.items()
        ]
    assert {row["published"] for row in counts} == {True, False}

    assert_same_rows(
        loads.load_star_from_staging(spark, input_dir, warehouse.location), counts
    )
    star = warehouse.star()
    inserted_df = star.facts.join(warehouse.star(1).facts, "venta_key", "anti")
    assert_same_rows(
        join_dimensions(inserted_df, star, PRODUCTS, COUNTRIES), expected.new_facts()
    )
    for table in (PRODUCTS, COUNTRIES):
        members = expected.tables[table.name].values()
        assert_same_rows(
            star[table], [{c: m.get(c) for c in table.columns[1:]} for m in members]
        )
        keys = table.columns[:2]
        assert set(values(warehouse.star(1)[table], *keys)) <= set(
            values(star[table], *keys)
        )


def test_strict_load_requires_default_country(spark, tmp_path, warehouse):
    input_dir = write_tables(
        tmp_path,
        stg_ventas=[make_staging_row(1, 1, 1)],
        stg_clientes=[(1, "1", "Ana")],
        stg_regiones=[],
    )
    counts_df = loads.load_star_from_staging(spark, input_dir, warehouse.location)
    assert set(values(counts_df, "published", "filas")) == {(False, 0)}
    assert not list((tmp_path / "warehouse").rglob("*.parquet"))


def test_loads_star_schema_from_staging_csv_files(spark, tmp_path, warehouse):
    sales = [
        make_staging_row(0, 1, 1, sales="12.345"),
        make_staging_row(0, 1, 1, sales="99"),
        make_staging_row(0, 1, 2, cliente_id=None, country_normalized=" "),
        make_staging_row(0, 1, 3, productcode=" "),
    ]
    (tmp_path / "sales.txt").write_text(
        to_csv_text(sales, STAGING_COLUMNS["stg_ventas"])
    )
    (tmp_path / "stg_clientes.csv").write_text(
        "a,b,c,d\n1, Ana ,Lund,\n  ,x,x,x\n-1,UNKNOWN,,\n"
    )
    (tmp_path / "stg_regiones.csv").write_text(
        "a,b,c,d,e,f,g\nNorland,,,,,,\nUNKNOWN,,,,,,\n"
    )
    loads.load_star_from_staging(
        spark, str(tmp_path), warehouse.location, f"{tmp_path}/sales.txt"
    )

    star = warehouse.star()
    facts_df = join_dimensions(star.facts, star, COUNTRIES)
    assert values(
        facts_df, "ordernumber", "sales", "cliente_id", "country_normalized", "qtr_id"
    ) == [
        (1, Decimal("12.35"), "1", "Norland", 1),
        (2, Decimal("31.50"), "-1", "UNKNOWN", 1),
    ]


def test_lenient_load_creates_default_members_and_quarantines_bad_rows(
    spark, tmp_path, warehouse
):
    sales = [
        make_staging_row(1, 1, 1, cliente_id="99"),
        make_staging_row(2, 2, 1, cliente_id=None),
        make_staging_row(3, 1, 2, sales="abc"),
    ]
    input_dir = write_tables(
        tmp_path, stg_ventas=sales, stg_clientes=[(1, "x")], stg_regiones=[]
    )
    inserted_df = loads.insert_staged_facts(spark, input_dir, warehouse.location)
    assert values(inserted_df, "batch_no", "cliente_id", "country_normalized") == [
        (2, "-1", "UNKNOWN")
    ]
    assert set_aside(warehouse, "stg_ventas", "row_id", "reason") == [
        (1, "unknown_customer"),
        (3, "bad_sales"),
    ]
    assert set_aside(warehouse, "stg_clientes", "reason") == ["bad_cliente_id"]
    assert loads.insert_staged_facts(spark, input_dir, warehouse.location).isEmpty()
    assert warehouse.version().number == 1


def test_customer_upsert_is_idempotent(spark, tmp_path, warehouse):
    rows = [
        (1, "1", "Ana"),
        (2, "01", "Ana Maria"),
        (3, "1", "A"),
        (3, "+1", "B"),
        (3, "2", " "),
    ]
    input_dir = write_tables(tmp_path, stg_clientes=rows)
    for change in ("inserted", "unchanged"):
        merged_df = loads.upsert_customers(spark, input_dir, warehouse.location)
        assert values(merged_df, "nombre", "change", "last_batch") == [
            ("Ana Maria", change, 2)
        ]
    assert set_aside(warehouse, "dim_cliente", "reason") == [
        "bad_nombre",
        *["repeated_key"] * 2,
    ]


def test_unknown_customer_fails_batch_unless_line_is_already_loaded(
    spark, tmp_path, warehouse
):
    unknown_customer = {"cliente_id": "7"}
    sales = [
        make_staging_row(1, 1, 10),
        make_staging_row(2, 2, 20, sales="faulty"),
        make_staging_row(3, 3, 10, **unknown_customer),
        make_staging_row(4, 4, 20, **unknown_customer),
        make_staging_row(5, 6, 30, **unknown_customer),
    ]
    customers = [(1, "1", "Ana"), (2, "7", "Refused"), (5, "7", "Bo")]
    input_dir = write_tables(
        tmp_path,
        stg_ventas=sales,
        stg_clientes=customers,
        stg_regiones=[(1, "UNKNOWN")],
    )
    counts_df = loads.load_star_from_staging(spark, input_dir, warehouse.location)
    assert values(
        counts_df.filter("tabla = 'fact_ventas'"), "batch_no", "published", "filas"
    ) == [
        (1, True, 1),
        (2, False, 1),
        (3, True, 1),
        (4, False, 1),
        (5, True, 1),
        (6, True, 2),
    ]


def test_upserts_quarantine_invalid_or_duplicate_countries_and_products(
    spark, tmp_path, warehouse
):
    countries = [
        (1, "Twice"),
        (1, "Twice"),
        {"batch_no": 1, "country_normalized": "x" * 121},
    ]
    sales = [make_staging_row(1, 1, 1), make_staging_row(2, 1, 2, productline="Ships")]
    input_dir = write_tables(tmp_path, stg_regiones=countries, stg_ventas=sales)
    assert loads.upsert_countries(spark, input_dir, warehouse.location).isEmpty()
    assert loads.upsert_products(spark, input_dir, warehouse.location).isEmpty()
    assert set_aside(warehouse, COUNTRIES.name, "reason") == [
        "bad_country_normalized",
        "repeated_key",
        "repeated_key",
    ]
    assert set_aside(warehouse, PRODUCTS.name, "productline", "reason") == [
        ("Ships", "repeated_key"),
        ("Trains", "repeated_key"),
    ]
