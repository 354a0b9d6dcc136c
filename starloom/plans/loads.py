"""Jobs that load the star schema. Each returns rows from the published warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.cleaning import staging
from starloom.loads import corrections, exports, handover, history, routine
from starloom.loads.marts import MonthlySummary, join_dimensions
from starloom.loads.recovery import simulate_recovery
from starloom.loads.staged_batches import load_batches
from starloom.loads.staged_facts import load_sound_lines
from starloom.loads.tasks import LoadTasks
from starloom.loads.upserts import merge_batches
from starloom.operators.rows import union_all
from starloom.schema import (
    COUNTRIES,
    CUSTOMERS,
    DATES,
    FACTS,
    MEASURES,
    ORDER_LINE_KEY,
    PRODUCTS,
    Table,
)
from starloom.sources.inputs import (
    open_warehouse,
    read_deliveries,
    read_exports,
    read_staged,
    read_staging,
    read_star,
)
from starloom.storage.outputs import Outputs
from starloom.storage.scratch import checkpoint
from starloom.storage.warehouse import Warehouse

_TASKS = ("extract", "transform", "load")


def load_star_from_files(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Load each source CSV file atomically and return the inserted facts."""
    files = read_deliveries(spark, location)
    target = open_warehouse(spark, warehouse, location)
    new_facts = exports.load_files(target, files)
    return join_dimensions(
        new_facts, target.star(), PRODUCTS, CUSTOMERS, COUNTRIES
    ).select(
        *ORDER_LINE_KEY,
        "venta_key",
        "file_id",
        "fecha_key",
        "productcode",
        "productline",
        "msrp",
        "cliente_id",
        "nombre",
        "country_normalized",
        *MEASURES,
    )


def run_tasks_with_restart(
    spark: SparkSession,
    location: str,
    warehouse: str | None = None,
    output: str | None = None,
    task: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the ETL tasks, optionally limited to one `task` or `run_id`, and return the task log."""
    if task not in (None, *_TASKS):
        raise ValueError(f"task must be one of {_TASKS}, not {task!r}")
    tasks = LoadTasks(open_warehouse(spark, warehouse, location))
    if task in (None, "extract"):
        tasks.extract(read_deliveries(spark, location))
    if task in (None, "transform"):
        tasks.transform(run_id)
    if task in (None, "load"):
        tasks.load(Outputs(spark, output), run_id)
    return tasks.log().drop("sales_added")


def load_named_run(
    spark: SparkSession,
    location: str,
    warehouse: str | None = None,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load one run (the largest by default), then the rest. Return all states after each stage."""
    files = read_deliveries(spark, location)
    outputs = Outputs(spark, output)
    tasks = LoadTasks(open_warehouse(spark, warehouse, location))
    tasks.extract(files)
    size_expr = "length" if "length" in files.columns else "length(content)"
    run_id = (
        run_id
        or files.selectExpr(f"max_by(run_id, struct({size_expr}, file_id))").first()[0]
    )
    states = []
    for stage, stage_run_id in enumerate((run_id, None), start=1):
        tasks.transform(stage_run_id)
        tasks.load(outputs, stage_run_id, copy_all=False)
        states.append(
            checkpoint(tasks.states(outputs).select(lit(stage).alias("stage"), "*"))
        )
    return union_all(states)


def profile_load_and_report(
    spark: SparkSession,
    location: str,
    warehouse: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Profile and load the source files, and return a sales reconciliation by product line."""
    files = read_deliveries(spark, location)
    target = open_warehouse(spark, warehouse, location)
    return routine.profile_load_and_report(target, files, Outputs(spark, output))


def backfill_star_from_raw(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Backfill all landed order lines in one run, rejecting invalid ones, and return all facts."""
    records = read_exports(spark, location)
    target = open_warehouse(spark, warehouse, location)
    previous_version = target.version()
    exports.backfill(target, records)
    facts = target.flag_new_rows(FACTS, since=previous_version)
    return join_dimensions(facts, target.star(), PRODUCTS, COUNTRIES).select(
        *ORDER_LINE_KEY,
        "venta_key",
        "is_new",
        "fecha_key",
        "productcode",
        "cliente_id",
        "country_normalized",
        *MEASURES,
    )


def first_load_and_replay(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Create a new warehouse, recover from an interrupted load, and replay it idempotently."""
    return simulate_recovery(
        open_warehouse(spark, warehouse), read_exports(spark, location)
    )


def refresh_monthly_summary(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Load the landed order lines and incrementally refresh the monthly summary."""
    records = read_exports(spark, location)
    target = open_warehouse(spark, warehouse, location)
    summary = MonthlySummary(spark, f"{target.location}/monthly_summary")
    summary.refresh(target)
    exports.backfill(target, records)
    summary.refresh(target)
    return summary.read()


def _extend_dimension(
    spark: SparkSession, location: str, warehouse: str | None, table: Table
) -> DataFrame:
    records = read_exports(spark, location)
    target = open_warehouse(spark, warehouse, location)
    previous_version = target.version()
    exports.extend_dimension(target, table, records)
    return _move_natural_key_first(
        target.flag_new_rows(table, since=previous_version), table
    )


def _move_natural_key_first(rows: DataFrame, table: Table) -> DataFrame:
    key_cols = table.natural_key if table.has_surrogate_key else ()
    return rows.select(
        *key_cols, *(name for name in rows.columns if name not in key_cols)
    )


def insert_new_dates(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Insert missing order dates into the date dimension."""
    return _extend_dimension(spark, location, warehouse, DATES)


def insert_new_products(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Insert new products with new surrogate keys, keeping the first description of each."""
    return _extend_dimension(spark, location, warehouse, PRODUCTS)


def insert_new_customers(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Insert new customers under their composite ID, keeping the first spelling of each."""
    return _extend_dimension(spark, location, warehouse, CUSTOMERS)


def insert_new_countries(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Insert new countries as placeholder members with new surrogate keys."""
    return _extend_dimension(spark, location, warehouse, COUNTRIES)


def load_star_from_staging(
    spark: SparkSession,
    location: str,
    warehouse: str | None = None,
    sales: str | None = None,
    customers: str | None = None,
    countries: str | None = None,
) -> DataFrame:
    """Load each staged batch atomically and return the row counts after each batch."""
    tables = read_staging(spark, location, sales, customers, countries)
    return load_batches(open_warehouse(spark, warehouse, location), tables)


def move_star_through_staging(
    spark: SparkSession,
    location: str,
    warehouse: str | None = None,
    output: str | None = None,
    sales: str | None = None,
    customers: str | None = None,
    countries: str | None = None,
) -> DataFrame:
    """Migrate the star schema to a new warehouse via staging CSVs and return the loaded facts."""
    source = read_star(spark, location)
    outputs = Outputs(spark, output)
    paths = handover.StagingPaths(
        sales or outputs.folder("stg_ventas.csv"),
        customers or outputs.folder("stg_clientes.csv"),
        countries or outputs.folder("stg_regiones.csv"),
    )
    ids = outputs.overwrite_table(
        "customer_ids", handover.assign_staging_customer_ids(source.customers)
    )
    handover.export_to_staging(source, ids, paths)
    handover.import_from_staging(target := open_warehouse(spark, warehouse), paths)
    star = target.star()
    return join_dimensions(star.facts, star, PRODUCTS, CUSTOMERS, COUNTRIES).select(
        *ORDER_LINE_KEY,
        "fecha_key",
        "cliente_id",
        *MEASURES,
        "productcode",
        "productline",
        "msrp",
        "nombre",
        "ciudad",
        "country_normalized",
        "region",
    )


def insert_staged_facts(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Load all valid staged order lines and return the inserted facts.

    Unknown dimension values map to default members.
    """
    tables = read_staging(spark, location)
    target = open_warehouse(spark, warehouse, location)
    new_facts = load_sound_lines(target, tables)
    return join_dimensions(new_facts, target.star(), PRODUCTS, COUNTRIES).select(
        *ORDER_LINE_KEY,
        "batch_no",
        "fecha_key",
        "productcode",
        "cliente_id",
        "country_normalized",
        *MEASURES,
        *staging.PERIOD_COLUMNS,
    )


def upsert_customers(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert staged customers into their dimension. Later batches overwrite earlier ones."""
    rows = staging.typed_customers(read_staged(spark, location, "stg_clientes"))
    target = open_warehouse(spark, warehouse, location)
    return merge_batches(target, CUSTOMERS, staging.sound(rows), staging.faulty(rows))


def upsert_countries(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert staged countries into their dimension, preserving existing surrogate keys."""
    rows = staging.typed_countries(read_staged(spark, location, "stg_regiones"))
    target = open_warehouse(spark, warehouse, location)
    merged = merge_batches(target, COUNTRIES, staging.sound(rows), staging.faulty(rows))
    return _move_natural_key_first(merged.drop("last_batch"), COUNTRIES)


def upsert_products(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert products from staged order lines into their dimension, preserving existing keys."""
    sales = staging.sound(
        staging.typed_sales(read_staged(spark, location, "stg_ventas"))
    )
    target = open_warehouse(spark, warehouse, location)
    merged = merge_batches(target, PRODUCTS, staging.product_descriptions(sales))
    return _move_natural_key_first(merged.drop("last_batch"), PRODUCTS)


def customer_version_history(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Overwrite `customer_history` and return each version with its period's staged sales."""
    staged_customers = staging.sound(
        staging.typed_customers(read_staged(spark, location, "stg_clientes"))
    )
    sales = staging.sound(
        staging.typed_sales(read_staged(spark, location, "stg_ventas"))
    )
    versions = history.build_customer_versions(
        read_star(spark, location).customers, staged_customers
    )
    customer_history = Outputs(spark, output).overwrite_table(
        "customer_history", versions
    )
    return history.with_sales(customer_history, sales)


def merge_line_corrections(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Merge the latest version of each landed order line and return all facts with their change."""
    records = read_exports(spark, location)
    return corrections.merge_corrections(
        open_warehouse(spark, warehouse, location), records
    )


def merge_duplicate_members(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Merge duplicate customers and countries and return all facts with their dimension members."""
    return corrections.merge_duplicate_members(
        _resolve_warehouse(spark, location, warehouse)
    )


def _resolve_warehouse(
    spark: SparkSession, location: str, warehouse: str | None
) -> Warehouse:
    """Open `location` if it is a warehouse; otherwise open one initialized from its tables."""
    is_warehouse = Warehouse(spark, location).version().number > 0
    return open_warehouse(spark, location if is_warehouse else warehouse, location)


def compact_star(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Compact the small files left by loads into a few sorted files and return the row counts."""
    target = _resolve_warehouse(spark, location, warehouse)
    target.compact()
    return target.star().row_counts()
