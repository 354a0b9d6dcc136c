"""Test helpers for writing small tables and comparing results with expected rows or DuckDB."""

from __future__ import annotations

import csv
import math
import os
import re
from collections.abc import Iterable, Mapping, Sized
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from starloom.schema import LANDING_SCHEMAS, STAR_TABLES
from starloom.star import Star

SCHEMAS = LANDING_SCHEMAS | {table.name: table.schema for table in STAR_TABLES}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
}


class CollectedResult(list):
    """Collected DataFrame rows, with `schema` as a DDL string."""

    def __init__(self, rows: DataFrame):
        super().__init__(rows.collect())
        self.schema = ", ".join(map(" ".join, rows.dtypes))


def get_result_schemas_and_keys() -> dict[str, tuple[str, list[str]]]:
    """Map each job name to its result schema and unique key columns, if any."""
    text = Path(__file__).with_name("result_shapes.txt").read_text()
    schemas_and_keys = {}
    for job_name, body in re.findall(r"^(\w+):\n((?: .*\n)+)", text, re.MULTILINE):
        schema, _, key = " ".join(body.split()).partition(" | ")
        schemas_and_keys[job_name] = schema, re.findall(r"\w+", key)
    return schemas_and_keys


def _to_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    types = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(", "))
    }
    records = [
        row if isinstance(row, Mapping) else dict(zip(types, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(types))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame. `schema` is a DDL string or a table name; missing fields are null."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_tables(input_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Append a Parquet part file to each named table and return the input directory."""
    for name, rows in tables.items():
        table_dir = input_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_dir.iterdir()))
        pq.write_table(
            _to_arrow_table(SCHEMAS[name], rows),
            table_dir / f"part-{part_index}.parquet",
        )
    return str(input_dir)


def read_tables(input_dir: str) -> dict[str, list[dict]]:
    """Read the rows of all input tables in `input_dir`, keyed by table name."""
    return {
        name: pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def read_csv_rows(csv_dir: str) -> list[dict]:
    """Read records from the UTF-8 CSV files in `csv_dir`, in file name order."""
    rows = []
    for csv_path in sorted(Path(csv_dir).glob("*.csv")):
        with csv_path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def get_sample_tables_dir(scale_factor: str) -> str:
    """Return the sample tables directory for a scale factor such as "sf0.01"."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_duckdb_query(query: str, input_dir: str) -> list[dict]:
    """Run a DuckDB query with each Parquet table in `input_dir` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(input_dir).glob("*.parquet"):
            file_glob = (
                f"{table_path}/*.parquet" if table_path.is_dir() else str(table_path)
            )
            connection.read_parquet(file_glob).create_view(table_path.stem)
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def rows_to_dicts(rows: DataFrame | Iterable[Row | Mapping]) -> list[dict]:
    """Convert a DataFrame or an iterable of rows to a list of dicts."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return [row.asDict() if isinstance(row, Row) else dict(row) for row in rows]


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or a single column as sorted values."""
    rows = sorted(map(tuple, df.select(*columns).collect()), key=_row_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match on the columns of `expected`, ignoring row order."""
    actual, expected = rows_to_dicts(actual), rows_to_dicts(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    # Sort by non-float columns first so floating-point error does not affect how rows are paired.
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(expected[0], key=lambda name: name in float_columns)
    sorted_results = (
        sorted(
            (tuple(row[name] for name in columns) for row in rows), key=_row_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{dict(zip(columns, actual_row))} should be {expected_row}"


def assert_same_row_counts(star: Star, expected_tables: Mapping[str, Sized]) -> None:
    """Assert that each star schema table's row count matches its entry in `expected_tables`."""
    row_counts = dict(values(star.row_counts(), "tabla", "filas"))
    assert row_counts == {name: len(rows) for name, rows in expected_tables.items()}


def _row_sort_key(row: tuple) -> list:
    return [(value is None, 0 if value is None else value) for value in row]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
