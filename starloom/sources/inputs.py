"""Read job inputs from an input location.

A location is a directory of Parquet landing tables, each named `<table>.parquet`. If a required
table is missing, the location is read in the corresponding alternative format: export CSV files,
staging CSV files named `<table>.csv`, or a warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.cleaning.staging import Staging
from starloom.schema import LANDING_SCHEMAS, STAR_TABLES
from starloom.sources.deliveries import as_deliveries, parse_landed_lines
from starloom.sources.listing import list_delivered_files
from starloom.sources.staging_csv import read_staging_csv
from starloom.star import Star
from starloom.storage import files
from starloom.storage.scratch import new_folder
from starloom.storage.warehouse import Warehouse

# Config key for the charset of export CSV files; a landing table specifies its own.
CHARSET_SETTING = "spark.starloom.export.charset"


def table_location(location: str, table: str) -> str:
    """Return the path of a landing table."""
    return f"{location.rstrip('/')}/{table}.parquet"


def has_table(spark: SparkSession, location: str, table: str) -> bool:
    """Return whether the landing table exists under `location`."""
    return files.exists(spark, table_location(location, table))


def _read_table(
    spark: SparkSession, location: str, table: str, schema: str
) -> DataFrame:
    if not has_table(spark, location, table):
        raise FileNotFoundError(f"The input {location} has no table {table}")
    return spark.read.schema(schema).parquet(table_location(location, table))


def export_charset(spark: SparkSession) -> str:
    """Return the session's configured charset for export CSV files."""
    return spark.conf.get(CHARSET_SETTING, "utf-8")


def read_folder(spark: SparkSession, location: str) -> DataFrame:
    """Read the export file at `location`, or all export files under it, as deliveries."""
    if not (delivered_files := list_delivered_files(spark, location)):
        raise FileNotFoundError(
            f"The input {location} holds neither a landed table nor files"
        )
    return as_deliveries(spark, delivered_files, export_charset(spark))


def read_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Read the delivered export files, one row per file."""
    if has_table(spark, location, "csv_files"):
        return _read_table(spark, location, "csv_files", LANDING_SCHEMAS["csv_files"])
    return read_folder(spark, location)


def read_exports(spark: SparkSession, location: str) -> DataFrame:
    """Read the exported order lines as strings, one row per record."""
    if has_table(spark, location, "raw_ventas"):
        return _read_table(spark, location, "raw_ventas", LANDING_SCHEMAS["raw_ventas"])
    return parse_landed_lines(read_folder(spark, location))


def read_staged(
    spark: SparkSession, location: str, table: str, path: str | None = None
) -> DataFrame:
    """Read one of the three staging tables as strings, from `location` or a given CSV `path`."""
    default_csv_path = f"{location.rstrip('/')}/{table}.csv"
    if not path and (
        has_table(spark, location, table) or not files.exists(spark, default_csv_path)
    ):
        return _read_table(spark, location, table, LANDING_SCHEMAS[table])
    df = read_staging_csv(spark, path or default_csv_path, table)
    return df if table == "stg_ventas" else df.drop("row_id")


def read_staging(
    spark: SparkSession,
    location: str,
    sales_path: str | None = None,
    customers_path: str | None = None,
    countries_path: str | None = None,
) -> Staging:
    """Read all three staging tables from `location`, with optional per-table path overrides."""
    return Staging(
        sales=read_staged(spark, location, "stg_ventas", sales_path),
        customers=read_staged(spark, location, "stg_clientes", customers_path),
        countries=read_staged(spark, location, "stg_regiones", countries_path),
    )


def read_star(spark: SparkSession, location: str, version: int | None = None) -> Star:
    """Read the star schema from a warehouse (latest version by default) or standalone tables."""
    warehouse = Warehouse(spark, location)
    latest_version = warehouse.version().number
    if version is not None and not 1 <= version <= latest_version:
        raise FileNotFoundError(f"The warehouse {location} has no version {version}")
    if latest_version:
        return warehouse.star(version or latest_version)
    return Star(lambda table: _read_table(spark, location, table.name, table.schema))


def open_warehouse(
    spark: SparkSession, location: str | None, seed_location: str | None = None
) -> Warehouse:
    """Open the warehouse at `location`, or a new one in the shared directory.

    An empty warehouse is seeded with any star schema tables found at `seed_location`.
    """
    warehouse = Warehouse(spark, location or new_folder(spark, "warehouse"))
    if seed_location and not warehouse.version().number:
        seed_tables = [
            table
            for table in STAR_TABLES
            if has_table(spark, seed_location, table.name)
        ]
        if seed_tables:
            warehouse.start_from(
                {
                    table: table_location(seed_location, table.name)
                    for table in seed_tables
                }
            )
    return warehouse
