"""Tests for idempotent file ingestion and the end-to-end pipeline from files to reports."""

from __future__ import annotations

import gzip
import os
from collections import Counter, defaultdict

import pytest
from starloom.plans import loads
from starloom.sources.deliveries import as_deliveries
from tests import plain
from tests.support import read_csv_rows, values


def test_pipeline_reconciles_sales_and_overwrites_reports(
    spark, odd, odd_folder, warehouse, tmp_path
):
    star = plain.StarSchema(odd)
    sales = defaultdict(Counter)
    product_lines = {
        row["producto_key"]: row["productline"] for row in odd["dim_producto"]
    }
    for fact in odd["fact_ventas"]:
        if fact["producto_key"] in product_lines:
            amount = fact["sales"] or 0
            sales[product_lines[fact["producto_key"]]].update(
                star_before=amount, star_after=amount
            )
    for file in sorted(odd["csv_files"], key=lambda file: file["file_id"]):
        records = [
            record | {"no": i} for i, record in enumerate(plain.read_file(file).records)
        ]
        clean_ids = {line["no"] for line in plain.clean_lines(records)}
        existing_keys = set(star.tables["fact_ventas"])
        is_loaded = star.load_file(file)["outcome"] == "loaded"
        for record in records:
            line = plain.typed(record)
            status = (
                "known"
                if (line["ordernumber"], line["orderlinenumber"]) in existing_keys
                else "added"
            )
            status = (
                "dropped"
                if line["no"] not in clean_ids
                else status if is_loaded else "refused"
            )
            amount = plain.round_to_cents(plain.number(record.get("sales")), 15) or 0
            sales[line["productline"]].update(
                {"file_sales": amount, f"{status}_sales": amount}
            )
    for fact in star.new_facts():
        sales[fact["productline"]].update(star_after=fact["sales"])

    def run_pipeline():
        return loads.profile_load_and_report(
            spark, odd_folder, warehouse.location, str(tmp_path)
        )

    reconciliation_df = run_pipeline()
    expected = {
        (name, *(sales[name][col] for col in reconciliation_df.columns[1:]))
        for name in sales
    }
    assert set(values(reconciliation_df, *reconciliation_df.columns)) == expected
    assert not any(values(run_pipeline(), "added_sales"))
    readable_files = [
        file for file in odd["csv_files"] if not plain.read_file(file).problem
    ]
    assert len(read_csv_rows(tmp_path / "eda_summary")) == len(readable_files)
    reported = [
        row["productline"] for row in read_csv_rows(tmp_path / "sales_by_productline")
    ]
    assert reported and len(reported) == len(set(reported))
