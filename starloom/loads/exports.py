"""Idempotent, insert-only loads of exported order lines. Existing rows are never updated."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from starloom.cleaning.exports import (
    STAR_VALIDATION_RULES,
    clean_lines,
    deduplicate_records,
    get_loadable_lines,
    select_load_columns,
)
from starloom.loads.members import build_dimension_members, insert_facts
from starloom.operators.joins import anti_join_keys
from starloom.operators.rows import create_empty_df
from starloom.schema import FACTS, Table
from starloom.session import run_concurrently
from starloom.sources.deliveries import extract, parse_files, with_origin
from starloom.storage.scratch import Scratch
from starloom.storage.warehouse import LoadTransaction, Warehouse

ROW_ORDER = ("row_id",)
FILE_ORDER = ("file_id", "record_no")

STAR_COLUMN_MAPPING = {"customer_id": "cliente_id", "country": "country_normalized"}


def insert_members(
    txn: LoadTransaction, lines: DataFrame, order_by: Sequence[str] = ROW_ORDER
) -> None:
    """Insert the missing members referenced by loadable lines into all four dimensions."""
    members = build_dimension_members(lines, order_by)
    run_concurrently(
        lines.sparkSession, *(partial(txn.insert, *item) for item in members.items())
    )


def extend_dimension(
    warehouse: Warehouse, dimension: Table, records: DataFrame
) -> None:
    """Insert the missing members referenced by landed records into one dimension."""
    with warehouse.begin() as txn:
        txn.insert(
            dimension,
            build_dimension_members(get_loadable_lines(records), ROW_ORDER)[dimension],
        )


def load_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Load one batch of materialized, loadable lines. An empty batch writes nothing."""
    if lines.isEmpty():
        return
    with warehouse.begin() as txn:
        insert_members(txn, lines)
        insert_facts(txn, lines.withColumnsRenamed(STAR_COLUMN_MAPPING))


def backfill(warehouse: Warehouse, records: DataFrame) -> None:
    """Load landed records as one batch, quarantining invalid lines without failing the load."""
    violation_exprs = ", ".join(
        f"IF({rule.broken}, '{name}', NULL)"
        for name, rule in STAR_VALIDATION_RULES.items()
    )
    with Scratch(warehouse.spark) as scratch:
        lines = scratch.table(
            select_load_columns(clean_lines(records), "row_id", "source_file", "unfit")
        )
        invalid_lines = lines.filter("unfit").selectExpr(
            "*", f"concat_ws(',', {violation_exprs}) AS unfit_columns"
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.set_aside("unfit_lines", invalid_lines.drop("unfit")),
            lambda: load_lines(warehouse, lines.filter("NOT unfit")),
        )


def clean_file_lines(extracted: DataFrame) -> DataFrame:
    """Return the cleaned lines of extracted files, treating each file as a separate batch."""
    records = extracted.filter("record_no > 0").drop("run_id", "received_at", "problem")
    return clean_lines(records, "record_no", within=["file_id"])


def insert_file_lines(txn: LoadTransaction, lines: DataFrame) -> DataFrame:
    """Insert the cleaned lines of accepted files and return the new facts with their `file_id`.

    Files are validated independently and earlier files take precedence, so a single pass over all
    files gives the same result as loading them sequentially.
    """
    if lines.isEmpty():
        return create_empty_df(
            lines.sparkSession, f"{FACTS.schema}, file_id bigint, record_no bigint"
        )
    insert_members(txn, lines, FILE_ORDER)
    return insert_facts(txn, lines.withColumnsRenamed(STAR_COLUMN_MAPPING), FILE_ORDER)


def load_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Load each delivered file atomically and return the new facts with their `file_id`.

    A file that is unreadable or contains an invalid line is rejected in full. It is recorded in a
    quarantine table that accumulates the rejected files of all loads.
    """
    # An unreadable file passes through cleaning as one invalid row with its error in `problem`.
    records = extract(parse_files(files)).filter("record_no > 0 OR problem IS NOT NULL")
    deduplicated = deduplicate_records(records, "record_no", within=["file_id"])
    candidates = deduplicated.filter("orderdate IS NOT NULL OR problem IS NOT NULL")
    with Scratch(warehouse.spark) as scratch, warehouse.begin() as txn:
        lines = scratch.table(
            select_load_columns(candidates, *FILE_ORDER, "problem", "unfit")
        )
        rejected_files = (
            lines.filter("unfit")
            .select("file_id", "problem")
            .fillna("unfit_line")
            .distinct()
        )
        runs = with_origin(files).select("file_id", "run_id", "origin")
        rejected_runs = runs.join(rejected_files, "file_id")
        inserted_facts, _ = run_concurrently(
            warehouse.spark,
            lambda: insert_file_lines(
                txn, anti_join_keys(lines, rejected_files.select("file_id"))
            ),
            lambda: warehouse.quarantine.extend_table(
                "refused_files", rejected_runs, ["origin"]
            ),
        )
    return inserted_facts
