"""Tests for parsing, deduplicating and filtering export and staging records."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from starloom.cleaning.exports import clean_lines, cast_records
from starloom.plans.intake import clean_order_lines, staged_typed_lines
from starloom.sources.frames import as_landed_lines
from starloom.storage.outputs import Outputs
from tests import plain
from tests.odd_rows import export_record, make_raw_rows, make_staging_row
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    create_df,
    values,
    write_tables,
)


def parse_column_values(spark, column, raw_values, result_column=None):
    """Map each raw value of `column` to its parsed value, or to that of `result_column` if given."""
    records = make_raw_rows(
        [export_record(**{column: text}, phone=text) for text in raw_values]
    )
    typed_df = cast_records(create_df(spark, "raw_ventas", records))
    return dict(values(typed_df, "phone", result_column or column))


def test_quantities_are_truncated_toward_zero_and_default_to_zero(spark):
    expected = {
        " 5 ": 5,
        "1e3": 1000,
        "+7": 7,
        ".5": 0,
        "2.9": 2,
        "-2.9": -2,
        "\u00a08\t": 8,
    }
    expected |= dict.fromkeys(
        ["1,234", "$5", "5d", "5f", "0x10", "1_000", "", "NaN", "٣", None], 0
    )
    expected |= {
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
        "2147483648": None,
    }
    expected |= {
        "2.99999999999999999": 2,
        "-.299999999999999999e1": -2,
        "12500E-2": 125,
    }
    expected |= {"-.99999999999999999999": 0, "1e-999999999": 0, "1e999999999": None}
    assert parse_column_values(spark, "quantityordered", expected) == expected


def test_money_is_rounded_from_exact_decimal_value(spark):
    expected = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1005e-3": Decimal("1.01"),
        "1.00499999999999999999": Decimal("1.00"),
        "1e-999999999": 0,
        "0e999999999": 0,
        "9999999999.994": Decimal("9999999999.99"),
        "9999999999.995": None,
        "-INF": None,
    }
    assert parse_column_values(spark, "priceeach", expected) == expected


def test_numbers_at_or_above_1e15_parse_to_null(spark):
    expected = {
        "999999999999999.99": 1e15,
        "1000000000000000": None,
        "1e15": None,
        "inf": None,
    }
    assert parse_column_values(spark, "sales", expected, "written_sales") == expected


def test_parses_keys(spark):
    expected = {"007": 7, "7.00": 7, " -7 ": -7, "9" * 18: 10**18 - 1}
    expected |= dict.fromkeys(["7.", "7.5", "1e2", "9" * 19, "", "7\n7"])
    assert parse_column_values(spark, "ordernumber", expected) == expected


def test_parses_dates(spark):
    expected = {
        "2/4/2025": datetime(2025, 2, 4),
        "02/29/2024 7:05": datetime(2024, 2, 29, 7, 5),
        "2199-12-31T23:59:59": datetime(2199, 12, 31, 23, 59, 59),
        "9/7/2025 0:30": datetime(2025, 9, 7, 0, 30),
        "1900-01-01\n": datetime(1900, 1, 1),
    }
    expected |= dict.fromkeys(
        [
            "24/2/2025",
            "2/29/2025",
            "2/4/25",
            "2/4/2025 24:00",
            "2/4/2025 1:60",
            "2/4/2025 1:00:00",
            "2025-2-4",
            "2025-02-04 10:00",
            "2025-02-04 23:59:60",
            "1899-12-31",
            "2200-01-01",
            "now",
        ]
    )
    assert parse_column_values(spark, "orderdate", expected) == expected


def test_missing_markers_require_exact_match_and_lengths_count_code_points(spark):
    expected = {
        None: "UNKNOWN",
        "": "UNKNOWN",
        "NA": "UNKNOWN",
        " NA": "NA",
        "na": "na",
        " \t": "",
    }
    assert parse_column_values(spark, "dealsize", expected) == expected
    expected_flags = {"😀" * 30: False, "😀" * 31: True, "x" * 30 + "\u3000": False}
    assert (
        parse_column_values(spark, "dealsize", expected_flags, "unfit")
        == expected_flags
    )


def test_casting_fuzzed_records_matches_reference_implementation(spark):
    rng = Random(1)

    def corrupt_text(text):
        """Apply random edits to produce deliberately corrupted, synthetic test values."""
        for _ in range(rng.randrange(4)):
            index = rng.randint(0, len(text))
            replacement = rng.choice(
                ["", "0", "9", "1", "9999", *"+-.eE/:T \t\n\x1c\u2003٣é"]
            )
            text = text[:index] + replacement + text[index + rng.randrange(2) :]
        return text

    base_records = [
        export_record(70, 2),
        export_record(orderdate="2024-02-29 10:09:08", msrp="inf"),
    ]
    records = make_raw_rows(
        [
            {
                name: corrupt_text(text)
                for name, text in rng.choice(base_records).items()
            }
            for _ in range(4000)
        ]
    )
    assert_same_rows(
        cast_records(create_df(spark, "raw_ventas", records)), map(plain.typed, records)
    )


def test_deduplicates_to_first_record_before_dropping_invalid_dates(spark):
    records = make_raw_rows(
        [
            export_record(1),
            export_record("01.0", sales="9"),
            export_record(2, orderdate="soon"),
            export_record(2),
            export_record("x"),
            export_record("y"),
            export_record("x", 2, customername=" Straße"),
        ]
    )
    cleaned_df = clean_lines(create_df(spark, "raw_ventas", reversed(records)))
    assert values(cleaned_df, "row_id", "unfit", "customer_id") == [
        (1, False, "ACME TOYS|LUND|NORLAND"),
        (5, True, "ACME TOYS|LUND|NORLAND"),
        (7, True, "STRASSE|LUND|NORLAND"),
    ]


def test_cleans_order_lines_from_arbitrary_dataframe(spark):
    rows = [(7, 1, date(2025, 2, 24), sales, "dropped") for sales in (31.5, 99.0)]
    columns = [" OrderNumber", "ORDERLINENUMBER", "OrderDate", "Sales", "x"]
    source_df = spark.createDataFrame(rows, columns)
    cleaned_df = clean_lines(as_landed_lines(source_df, "erp"))
    assert values(
        cleaned_df, "ordernumber", "orderdate", "sales", "msrp", "status", "source_file"
    ) == [(7, datetime(2025, 2, 24), Decimal("31.50"), 0, "UNKNOWN", "erp")]
    with pytest.raises(ValueError, match="sales"):
        as_landed_lines(source_df.withColumnRenamed("x", "SALES "), "erp")


def test_cleaned_csv_preserves_special_characters_and_is_overwritten_on_rerun(
    spark, tmp_path
):
    name = 'Zoë "Z", \\ and\nsons 😀'
    input_dir = write_tables(
        tmp_path, raw_ventas=make_raw_rows([export_record(customername=name)])
    )
    for _ in range(2):
        clean_order_lines(spark, input_dir, output=f"{tmp_path}/out")
    [row] = read_csv_rows(Outputs(spark, f"{tmp_path}/out").folder("sales_data_clean"))
    assert (row["customername"], row["orderdate"]) == (name, "2025-02-24 00:00:00")


def test_invalid_staging_rows_are_quarantined_with_raw_values(spark, tmp_path):
    rows = [
        make_staging_row(1, 1, 1, sales="12.345"),
        make_staging_row(2, 1, 2, sales=" abc "),
    ]
    valid_df = staged_typed_lines(
        spark, write_tables(tmp_path, stg_ventas=rows), f"{tmp_path}/out"
    )
    assert values(valid_df, "row_id", "sales") == [(1, Decimal("12.35"))]
    quarantined_df = spark.read.parquet(
        Outputs(spark, f"{tmp_path}/out").folder("quarantine/stg_ventas")
    )
    assert values(quarantined_df, "row_id", "reason", "sales") == [
        (2, "bad_sales", " abc ")
    ]
