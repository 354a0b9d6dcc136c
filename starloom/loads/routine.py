"""End-to-end pipeline from delivered files to reports, with sales reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.cleaning.exports import (
    select_load_columns,
    cast_records,
    with_customer_id,
)
from starloom.functions import export_text
from starloom.functions.measures import MONEY_TOTAL, cast_money_total, money_sum
from starloom.loads.exports import FILE_ORDER, insert_file_lines
from starloom.operators.columns import derive_columns
from starloom.operators.joins import broadcast_if_small
from starloom.operators.rows import first_per_key, union_all
from starloom.reports import dashboard
from starloom.reports import files as file_reports
from starloom.schema import ORDER_LINE_KEY, REQUIRED_COLUMNS
from starloom.session import run_concurrently
from starloom.sources.deliveries import extract, parse_files
from starloom.storage.outputs import Outputs
from starloom.storage.scratch import Scratch, checkpoint
from starloom.storage.warehouse import Warehouse


def profile_load_and_report(
    warehouse: Warehouse, files: DataFrame, outputs: Outputs
) -> DataFrame:
    """Profile and load the files, overwriting the two file reports only after the load succeeds.

    Returns, per product line, warehouse sales before and after the load and file sales by outcome:
    `dropped` in cleaning, `refused` with a rejected file, `known` (already loaded), or `added`.
    """
    spark = warehouse.spark
    star_before = warehouse.star()
    parsed = parse_files(files)
    with Scratch(spark) as scratch:
        profile, (report, _), records = run_concurrently(
            spark,
            lambda: checkpoint(file_reports.quality_summary(parsed)),
            lambda: file_reports.sales_by_productline(parsed),
            lambda: scratch.table(_cast_records_with_amount(parsed)),
        )
        deduplicated = with_customer_id(
            first_per_key(records, [*ORDER_LINE_KEY, "file_id"], ["record_no"])
        )
        cleaned_lines = deduplicated.filter("orderdate IS NOT NULL")
        cleaned_lines = scratch.table(
            select_load_columns(cleaned_lines, *FILE_ORDER, "amount", "unfit")
        )
        rejected_files = broadcast_if_small(
            cleaned_lines.filter("unfit").select("file_id").distinct()
        )
        accepted_lines = cleaned_lines.join(rejected_files, "file_id", "anti")
        with warehouse.begin() as txn:
            inserted_facts = insert_file_lines(txn, accepted_lines)
        stages = {
            "file": records,
            "clean": cleaned_lines,
            "accepted": accepted_lines,
            "added": accepted_lines.join(inserted_facts, list(FILE_ORDER), "semi"),
        }
        for name, star in {
            "before": star_before,
            "after": warehouse.star(txn.draft.number),
        }.items():
            totals = dashboard.sales_by_productline(star)
            stages[name] = totals.withColumnRenamed("total_sales", "amount")
        reconciliation = checkpoint(_reconcile_stages(stages))
    outputs.overwrite_csv("eda_summary", profile)
    outputs.overwrite_csv("sales_by_productline", report)
    return reconciliation


def _cast_records_with_amount(parsed: DataFrame) -> DataFrame:
    """Cast all records, keeping sales in `amount` even when out of range for the fact table."""
    records = extract(parsed).filter("record_no > 0")
    records = derive_columns(records, {"amount": export_text.trim_whitespace("sales")})
    records_with_amount = derive_columns(
        records, {"amount": export_text.cents("amount", MONEY_TOTAL)}
    )
    return cast_records(records_with_amount).select(
        *FILE_ORDER, *REQUIRED_COLUMNS, "amount", "unfit"
    )


def _reconcile_stages(stages: dict[str, DataFrame]) -> DataFrame:
    """Compute sales by outcome from the differences between consecutive stages."""
    amounts = (
        df.selectExpr("productline", f"amount AS {name}") for name, df in stages.items()
    )
    by_product_line = union_all(amounts).groupBy("productline")
    sales = {name: money_sum(name) for name in stages}
    return by_product_line.agg(
        sales["file"].alias("file_sales"),
        cast_money_total(sales["file"] - sales["clean"]).alias("dropped_sales"),
        cast_money_total(sales["clean"] - sales["accepted"]).alias("refused_sales"),
        cast_money_total(sales["accepted"] - sales["added"]).alias("known_sales"),
        sales["added"].alias("added_sales"),
        sales["before"].alias("star_before"),
        sales["after"].alias("star_after"),
    )
