"""Tests that rejection reasons are computed without shuffling the text of accepted records."""

from __future__ import annotations

from starloom.quality import exports
from tests.odd_rows import export_record
from tests.support import create_df, values


def test_joins_only_rejection_candidates_with_conflicting_keys(spark, rows_given_to):
    records = [
        export_record(ordernumber=str(order), orderlinenumber="1") | {"row_id": row_id}
        for row_id, order in enumerate([*range(100), 7, "x", "y"])
    ]
    records[9]["orderdate"] = None
    facts_df = create_df(spark, "fact_ventas", [(1, 5, 1)])
    join_input_counts = rows_given_to(exports, "join_with_nulls")
    rejected_df = exports.find_rejected_records(
        create_df(spark, "raw_ventas", records), facts_df
    )
    assert values(rejected_df, "row_id", "reason", "first_row_id", "ordernumber") == [
        (5, "already_stored", None, "5"),
        (9, "no_date", None, "9"),
        (100, "repeated_pair", 7, "7"),
        (101, "unfit", None, "x"),
        (102, "repeated_pair", 101, "y"),
    ]
    assert join_input_counts == [6]
