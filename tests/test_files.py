"""Tests for CSV ingestion and reports, checked against a character-level reference parser."""

from __future__ import annotations

import gzip
import os
from codecs import BOM_UTF8
from collections import defaultdict
from random import Random

import pytest

from starloom.plans import intake
from starloom.schema import REQUIRED_COLUMNS
from starloom.sources import deliveries, large_files
from starloom.sources.inputs import CHARSET_SETTING, read_exports
from starloom.sources.listing import list_delivered_files
from starloom.storage.outputs import Outputs
from tests import plain
from tests.odd_rows import to_csv_text, make_csv_file_row, export_record
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    create_df,
    read_tables,
    get_sample_tables_dir,
    values,
)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def delivered(request, odd_folder):
    """Return an input directory and the reference parser's results, keyed by file ID."""
    input_dir = (
        odd_folder if request.param == "odd" else get_sample_tables_dir(request.param)
    )
    files = read_tables(input_dir)["csv_files"]
    return input_dir, {file["file_id"]: plain.read_file(file) for file in files}


def sales_sum(records):
    return float(sum(plain.number(record.get("sales")) or 0 for record in records))


def generate_corrupted_files(num_files, length):
    """Generate synthetic, deliberately corrupted CSV files for fuzz testing."""
    rng = Random(num_files)
    tokens = [
        "a",
        "é",
        " ",
        ",",
        ",",
        '"',
        '""',
        "\n",
        "\n",
        "\r\n",
        "\r",
        '"x\ny"',
        ',"\n\n\n",',
    ]
    headers = [
        "",
        "\ufeff\n",
        *["a,b,c,d,e,f,g,h,i,j,k,l\n"] * 4,
        '\r\n"A\n",b ,"c,d",e\r\n',
    ]
    return [
        make_csv_file_row(
            file_id, rng.choice(headers) + "".join(rng.choices(tokens, k=length)) + "z"
        )
        for file_id in range(1, num_files + 1)
    ]


def assert_parsed_matches_reference(parsed_df, files):
    expected = []
    for file in files:
        problem, header, records = plain.read_file(file)
        for record_no, cells in enumerate([list(header), *records]):
            expected.append((file["file_id"], record_no, problem, cells))
    cells = "IF(problem IS NULL, IF(record_no = 0, header, fields), array()) AS cells"
    actual_df = parsed_df.selectExpr("file_id", "record_no", "problem", cells)
    assert values(actual_df, *actual_df.columns) == expected


def parse_folder(spark, input_dir, large, charset="utf-8"):
    listing = list_delivered_files(spark, str(input_dir))
    return deliveries.parse_files(
        deliveries.as_deliveries(spark, listing, charset, large)
    )


def test_parser_matches_reference_on_corrupted_files(spark, monkeypatch):
    monkeypatch.setattr(deliveries, "BLOCK_RECORDS", 2)
    files = generate_corrupted_files(1500, length=14)
    assert_parsed_matches_reference(
        deliveries.parse_files(create_df(spark, "csv_files", files)), files
    )


def test_large_files_read_in_splits_match_reference(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(large_files, "PIECE_LINES", 2)
    configure("spark.sql.files.maxPartitionBytes", 64)
    configure("spark.sql.files.openCostInBytes", 1)
    files = [
        *generate_corrupted_files(28, length=40),
        make_csv_file_row(29, b"a\n\xff\n"),
        make_csv_file_row(30, "a\n1"),
    ]
    for file in files:
        path = tmp_path / f"sales [{file['file_id']}] 100%.CSV"
        path.write_bytes(file["content"])
        os.utime(path, (file["file_id"], file["file_id"]))
    assert_parsed_matches_reference(parse_folder(spark, tmp_path, large=3), files)


@pytest.mark.parametrize("large", [1, deliveries.LARGE_FILE_BYTES])
@pytest.mark.parametrize("charset", ["utf-8", "latin-1"])
def test_files_are_parsed_or_flagged_regardless_of_name_and_size(
    spark, tmp_path, large, charset
):
    text = "ordernumber,city\n1,São Roque\n".encode(charset)
    contents = {
        "marked.csv": BOM_UTF8 + text,
        "empty.csv": b"",
        "_a b+c%.csv": text,
        ".hidden": text,
        "notes.txt": text,
        "_old/sales 1+1": text,
        "packed.csv.gz": BOM_UTF8 + text,
        "_p.gz": text,
        "nothing.gz": b"",
    }
    # Simulate corruption: a truncated gzip file is reported the same way as undecodable bytes.
    on_disk = contents | {
        name: gzip.compress(contents[name]) for name in contents if ".gz" in name
    }
    on_disk["torn.gz"] = gzip.compress(text)[:25]
    files = [
        make_csv_file_row(n, data, charset)
        for n, data in enumerate(contents.values(), start=1)
    ]
    files.append(make_csv_file_row(len(on_disk), b"", "none"))
    (tmp_path / "_old").mkdir()
    for mtime, (name, data) in enumerate(on_disk.items(), start=1):
        (tmp_path / name).write_bytes(data)
        os.utime(tmp_path / name, (mtime, mtime))
    assert_parsed_matches_reference(
        parse_folder(spark, tmp_path, large, charset), files
    )


def test_already_ingested_files_are_not_reread(spark, tmp_path, configure):
    configure("spark.sql.sources.binaryFile.maxLength", 10)
    (tmp_path / "known.csv").write_text("too long to be read")
    (tmp_path / "new.csv").write_text("short")
    files_df = deliveries.as_deliveries(
        spark, list_delivered_files(spark, str(tmp_path)), "utf-8"
    )
    new_df = deliveries.find_new_deliveries(
        files_df, files_df.filter("file_name = 'known.csv'")
    )
    assert values(new_df, "file_name", "content") == [("new.csv", b"short")]


def test_distant_stray_quotes_do_not_force_file_into_single_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(large_files, "PIECE_LINES", 10)
    monkeypatch.setattr(large_files, "MAX_RECORD_BYTES", 500)
    (tmp_path / "sales.csv").write_text('a,b\n"stray\n' + "1,2\n" * 200 + 'stray"\n')
    assert values(parse_folder(spark, tmp_path, large=1), "problem") == ["open_quote"]


def test_long_field_is_not_truncated(spark):
    files = [make_csv_file_row(1, to_csv_text([export_record(city='x,"\n' * 200_000)]))]
    [city] = values(
        deliveries.parse_landed_lines(create_df(spark, "csv_files", files)), "city"
    )
    assert city == 'x,"\n' * 200_000


def test_extracted_records(spark, delivered):
    input_dir, files = delivered
    expected = [
        {"file_id": file_id, "record_no": record_no}
        | {name: plain.present(record.get(name)) for name in REQUIRED_COLUMNS}
        for file_id, file in files.items()
        for record_no, record in enumerate(file.records, start=1)
    ]
    assert_same_rows(intake.extract_csv_files(spark, input_dir), expected)


def test_schema_check(spark, delivered):
    input_dir, files = delivered
    expected = []
    for file_id, (problem, header, records) in files.items():
        details = {
            "absent_columns": ",".join(sorted(set(REQUIRED_COLUMNS) - set(header))),
            "extra_columns": ",".join(sorted(set(header) - set(REQUIRED_COLUMNS))),
            "short_records": sum(len(record) < len(header) for record in records),
        }
        details = dict.fromkeys(details) if problem else details
        expected.append({"file_id": file_id, "problem": problem} | details)
    assert_same_rows(intake.file_schema_check(spark, input_dir), expected)


def test_totals_report(spark, delivered):
    input_dir, files = delivered
    groups = defaultdict(list)
    for record in (record for file in files.values() for record in file.records):
        groups[None].append(record)
        groups[record.get("country") or "UNKNOWN"].append(record)
    expected = [
        {
            "is_total": country is None,
            "country": country,
            "order_lines": len(records),
            "total_sales": sales_sum(records),
            "bad_amounts": sum(
                plain.number(r["sales"]) is None for r in records if r.get("sales")
            ),
        }
        for country, records in groups.items()
    ]
    assert_same_rows(intake.file_totals_report(spark, input_dir), expected)


def test_quality_summary(spark, delivered, tmp_path):
    input_dir, files = delivered
    expected = []
    for file_id, file in files.items():
        rows = [tuple(map(plain.present, record.values())) for record in file.records]
        if not file.problem:
            expected.append(
                {
                    "file_id": file_id,
                    "rows": len(rows),
                    "columns": len(file.header),
                    "null_cells": sum(row.count(None) for row in rows),
                    "duplicate_rows": len(rows) - len(set(rows)),
                    "sales_sum": sales_sum(file.records),
                }
            )
    assert_same_rows(
        intake.file_quality_summary(spark, input_dir, str(tmp_path)), expected
    )
    assert len(
        read_csv_rows(Outputs(spark, str(tmp_path)).folder("eda_summary"))
    ) == len(expected)


def test_sales_by_productline(spark, delivered, tmp_path):
    input_dir, files = delivered
    valid_ids = {
        n for n, file in files.items() if {"productline", "sales"} <= set(file.header)
    }
    groups = defaultdict(list)
    for record in (
        record for file_id in valid_ids for record in files[file_id].records
    ):
        groups[plain.present(record["productline"])].append(record)
    expected = [
        {"productline": name, "total_sales": sales_sum(groups[name])} for name in groups
    ]
    assert_same_rows(
        intake.file_sales_by_productline(spark, input_dir, str(tmp_path)), expected
    )

    outputs = Outputs(spark, str(tmp_path))
    totals = [
        float(r["total_sales"])
        for r in read_csv_rows(outputs.folder("sales_by_productline"))
    ]
    assert len(totals) == len(groups) and totals == sorted(totals, reverse=True)
    skipped = read_csv_rows(outputs.folder("sales_by_productline_skipped_files"))
    assert {int(row["file_id"]) for row in skipped} == files.keys() - valid_ids


def test_read_exports_decodes_latin_1_only_when_configured(spark, tmp_path, configure):
    path = tmp_path / "sales.csv"
    path.write_bytes(
        to_csv_text([export_record(city="São Roque"), export_record()]).encode(
            "latin-1"
        )
    )
    with pytest.raises(Exception, match="is unreadable: charset"):
        read_exports(spark, str(path)).collect()
    configure(CHARSET_SETTING, "latin-1")
    rows = values(read_exports(spark, str(path)), "row_id", "city", "phone")
    assert [row[1:] for row in rows] == [("São Roque", None), ("Lund", None)]


@pytest.mark.parametrize("place", ["", "absent"])
def test_empty_or_missing_input_path_raises_file_not_found(spark, tmp_path, place):
    with pytest.raises(FileNotFoundError, match=str(tmp_path)):
        intake.file_totals_report(spark, str(tmp_path / place))
