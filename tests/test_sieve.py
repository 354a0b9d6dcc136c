"""Tests for the key prefilter that lets corrections avoid shuffling all order lines."""

from __future__ import annotations

import pytest

from starloom.loads import corrections
from starloom.plans import loads
from tests.odd_rows import export_record
from tests.support import values, write_tables


def test_corrections_rank_only_records_with_conflicting_keys(
    spark, tmp_path, rows_given_to
):
    records = [
        export_record(ordernumber=str(order), orderlinenumber="1") | {"row_id": row_id}
        for row_id, order in enumerate([*range(100), 7])
    ]
    facts = [(1, 5, 1, 20240229, 1, "A", 1), (2, 500, 1, 20240229, 1, "A", 1)]
    input_dir = write_tables(tmp_path, raw_ventas=records, fact_ventas=facts)
    ranked_row_counts = rows_given_to(corrections, "first_per_key")
    merged_df = loads.merge_line_corrections(spark, input_dir)
    expected = {order: (None, order, "inserted") for order in range(100)}
    expected |= {
        5: (1, 5, "updated"),
        7: (None, 100, "inserted"),
        500: (2, None, "unchanged"),
    }
    actual = values(merged_df, "ordernumber", "stored_key", "row_id", "change")
    assert actual == [(order, *rest) for order, rest in expected.items()]
    assert ranked_row_counts == [3]
