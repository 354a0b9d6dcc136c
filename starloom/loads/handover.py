"""Export a star schema to the three CSV files of the staging feed, and import it back."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from starloom.cleaning.staging import Staging
from starloom.functions import staged_text
from starloom.loads.marts import join_dimensions
from starloom.loads.staged_batches import load_batches
from starloom.operators.joins import join_lookups
from starloom.operators.rows import create_single_row_df, repeated_keys
from starloom.operators.running import with_running_totals
from starloom.operators.sieve import Sieve
from starloom.schema import (
    COUNTRIES,
    CUSTOMERS,
    DATES,
    DEFAULT_COUNTRY,
    DEFAULT_CUSTOMER,
    ORDER_LINE_KEY,
    PRODUCTS,
    STAGING_COLUMNS,
    UNKNOWN,
)
from starloom.session import run_concurrently
from starloom.sources.staging_csv import read_staging_csv
from starloom.star import Star
from starloom.storage.outputs import Outputs
from starloom.storage.scratch import checkpoint
from starloom.storage.warehouse import Warehouse

# Expressions for the staging sales columns that are renamed or derived from the star schema.
_SALES_VALUES = {
    "orderdate": "format_string('%d/%d/%d', month(fecha), day(fecha), year(fecha))",
    "qtr_id": "trimestre",
    "month_id": "mes",
    "year_id": "anio",
    "customername": "nombre",
    "city": "ciudad",
    "country": "country_normalized",
    "region_match": "IF(country_normalized IS NULL, 'False', 'True')",
    "cliente_id": "new_id",
    "cliente_match": "IF(new_id IS NULL, 'False', 'True')",
}


class StagingPaths(NamedTuple):
    """Paths to the three staging files, which may have any name and directory."""

    stg_ventas: str
    stg_clientes: str
    stg_regiones: str


def assign_staging_customer_ids(customers: DataFrame) -> DataFrame:
    """Map each `cliente_id` to a staging-compatible `new_id`.

    IDs that staging would reject or alter are replaced with the lowest unused positive integers.
    """
    staged_id_expr = staged_text.customer_id(staged_text.staged("cliente_id"))
    ids = customers.selectExpr("cliente_id", f"cliente_id <=> {staged_id_expr} AS fits")
    valid_ids = ids.filter("fits").selectExpr("cliente_id", "cliente_id AS new_id")
    candidate_ids = customers.sparkSession.range(1, customers.count() + 1)
    unused_ids = candidate_ids.selectExpr("id", "string(id) AS new_id").join(
        valid_ids, "new_id", "anti"
    )
    unused_ids = with_running_totals(unused_ids, [], ["id"], {"place": lit(1)})
    invalid_ids = with_running_totals(
        ids.filter("NOT fits"), [], ["cliente_id"], {"place": lit(1)}
    )
    return valid_ids.union(
        invalid_ids.join(unused_ids, "place").select("cliente_id", "new_id")
    )


def export_to_staging(star: Star, id_mapping: DataFrame, paths: StagingPaths) -> None:
    """Overwrite the three staging CSVs from `star`, using IDs from `assign_staging_customer_ids`."""
    spark = id_mapping.sparkSession
    customers = checkpoint(star.customers.join(id_mapping, "cliente_id"))
    tables = {
        "stg_ventas": _build_sales_records(star, customers),
        "stg_clientes": customers.withColumn("cliente_id", col("new_id")),
        "stg_regiones": star.countries,
    }

    def write_table(table: str, df: DataFrame) -> None:
        missing_columns = dict.fromkeys(
            {*STAGING_COLUMNS[table]} - {*df.columns}, F.expr("string(NULL)")
        )
        folder, _, name = getattr(paths, table).rstrip("/").rpartition("/")
        records = df.withColumns(missing_columns).select(*STAGING_COLUMNS[table])
        Outputs(spark, folder or ".").overwrite_csv(name, records)

    run_concurrently(spark, *(partial(write_table, *table) for table in tables.items()))


def _build_sales_records(star: Star, customers: DataFrame) -> DataFrame:
    """Build one record per fact, sorting duplicate order lines by fact key as loads keep the first.

    Records are several times as wide as facts, so joins that may shuffle run first, and only
    records with duplicate order line keys are repartitioned afterwards.
    """
    derived_columns = {name: F.expr(expr) for name, expr in _SALES_VALUES.items()}
    derived_columns["orderdate"] = when(
        isnotnull("fecha"), derived_columns["orderdate"]
    )

    def denormalize(facts: DataFrame) -> DataFrame:
        large_dimensions = {PRODUCTS.key: star.products, CUSTOMERS.key: customers}
        facts = join_lookups(facts, large_dimensions, spread_by=ORDER_LINE_KEY)
        return join_dimensions(facts, star, DATES, COUNTRIES).withColumns(
            derived_columns
        )

    if (
        duplicate_keys := checkpoint(repeated_keys(star.facts, ORDER_LINE_KEY))
    ).isEmpty():
        return denormalize(star.facts)
    duplicate_filter = Sieve(duplicate_keys)
    duplicates = denormalize(duplicate_filter.caught(star.facts)).repartition(
        *ORDER_LINE_KEY
    )
    return denormalize(duplicate_filter.passed(star.facts)).unionByName(
        duplicates.sortWithinPartitions("venta_key")
    )


def import_from_staging(warehouse: Warehouse, paths: StagingPaths) -> DataFrame:
    """Insert the two default members, then run a strict load of the files with `load_batches`."""
    spark = warehouse.spark
    sales, customers, countries = (
        read_staging_csv(spark, path, table) for table, path in paths._asdict().items()
    )
    with warehouse.begin() as txn:
        txn.insert(
            CUSTOMERS,
            create_single_row_df(spark, cliente_id=DEFAULT_CUSTOMER, nombre=UNKNOWN),
        )
        txn.insert(
            COUNTRIES, create_single_row_df(spark, country_normalized=DEFAULT_COUNTRY)
        )
    staging = Staging(sales, customers.drop("row_id"), countries.drop("row_id"))
    return load_batches(warehouse, staging)
