"""Parse delivered CSV files, each with its own charset and header layout.

Spark's CSV reader applies one schema and charset to all files and cannot reject a single file,
so deliveries are parsed with SQL expressions instead. Files are split into blocks of records,
which are rebalanced across tasks and then parsed into fields.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starloom.functions import csv_text
from starloom.functions.export_text import null_if_missing
from starloom.operators.columns import derive_columns
from starloom.operators.rows import union_all
from starloom.schema import EXPORT_COLUMNS, REQUIRED_COLUMNS
from starloom.sources import listing
from starloom.sources.large_files import read_large_file_blocks
from starloom.storage.files import LOCAL_SCHEME, StoredFile

BLOCK_RECORDS = 1000
LARGE_FILE_BYTES = 32 << 20
# Assumed ratio of uncompressed to compressed file size.
COMPRESSION_RATIO = 16
# Approximate number of bytes per task when reading small files.
TASK_BYTES = 32 << 20

_LISTING_SCHEMA = pa.schema(
    {"file_id": "int64", "path_key": "string", "is_large": "bool"}
    | {"path": "string", "name": "string", "length": "int64", "modified": "int64"}
)


def as_deliveries(
    spark: SparkSession,
    found: Sequence[StoredFile],
    charset: str,
    large: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Convert stored files to the `csv_files` schema plus `file_name`, with IDs starting at 1.

    `origin` combines the full path and modification time, so a replaced file counts as a new run.
    Files over `large` bytes get a `path` instead of `content`, so they can be read in splits.
    """
    if charset not in csv_text.CHARSETS:
        raise ValueError(f"charset must be one of {csv_text.CHARSETS}, not {charset!r}")
    rows, small_files = [], {False: [], True: []}
    for file_id, file in enumerate(found, start=1):
        is_compressed = file.name.endswith(listing.GZIP_SUFFIX)
        is_large = file.length * (COMPRESSION_RATIO if is_compressed else 1) > large
        rows.append((file_id, listing.path_key(file.path), is_large, *file))
        if file.length and not is_large:
            small_files[is_compressed].append(
                dict(zip(_LISTING_SCHEMA.names, rows[-1]))
            )
    listing_df = spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, pa.struct(_LISTING_SCHEMA)))
    )

    large_or_empty_df = listing_df.filter("is_large OR length = 0")
    dfs = [large_or_empty_df.withColumn("content", expr("IF(is_large, NULL, X'')"))]
    dfs += [
        _with_content(listing_df, group, compressed)
        for compressed, group in small_files.items()
        if group
    ]
    return union_all(dfs).selectExpr(
        "file_id",
        "concat(name, '@', modified) AS run_id",
        "CAST(timestamp_millis(modified) AS TIMESTAMP_NTZ) AS received_at",
        f"'{charset}' AS charset",
        "content",
        "IF(is_large, path, NULL) AS path",
        "name AS file_name",
        "length",
        "path_key",
        "concat(path, '@', modified) AS origin",
    )


def _with_content(
    listing_df: DataFrame, small_files: Sequence[dict], compressed: bool
) -> DataFrame:
    """Add `content` to the listing rows in `small_files`; `compressed` applies to all of them."""
    spark = listing_df.sparkSession
    paths = [file["path"] for file in small_files]
    if all(path.startswith(LOCAL_SCHEME) for path in paths):
        estimated_bytes = sum(file["length"] for file in small_files) * (
            COMPRESSION_RATIO if compressed else 1
        )
        num_tasks = max(
            min(spark.sparkContext.defaultParallelism, len(small_files)),
            estimated_bytes // TASK_BYTES,
        )
        files_by_size = sorted(small_files, key=lambda file: file["length"])
        balanced_files = [
            file for task in range(num_tasks) for file in files_by_size[task::num_tasks]
        ]
        # If content were added to `listing_df`, Spark would underestimate its size and broadcast it.
        df = spark.createDataFrame(
            spark.sparkContext.parallelize(balanced_files, num_tasks), listing_df.schema
        )
        df = df.withColumn("content", listing.read_local_bytes(col("path")))
    else:
        binary_df = listing.scan_files(spark.read.format("binaryFile"), paths)
        df = binary_df.select(listing.source_path_key(), "content").join(
            listing_df, "path_key"
        )
    if compressed:
        return df.withColumn("content", listing.decompress_gzip(col("content")))
    return df


def with_origin(files_df: DataFrame) -> DataFrame:
    """Ensure deliveries have an `origin` column, which identifies them across job runs.

    A stored file's `file_id` is not a stable key: it is only its position in the current listing.
    """
    if "origin" in files_df.columns:
        return files_df
    return files_df.selectExpr(
        "*", "run_id AS file_name", "concat(file_id, ':', run_id) AS origin"
    )


def find_new_deliveries(
    files_df: DataFrame, known_df: DataFrame, keep_ids: bool = False
) -> DataFrame | None:
    """Return the deliveries whose `origin` is not in `known_df`, or None if there are none.

    Unless `keep_ids` is set, stored files are renumbered in order above every known `file_id`.
    """
    new_df = with_origin(files_df).join(known_df.select("origin"), "origin", "anti")
    ids_df = union_all(
        [new_df.selectExpr("file_id AS new"), known_df.selectExpr("file_id AS known")]
    )
    min_new_id, max_known_id = ids_df.agg(F.min("new"), F.max("known")).first()
    if min_new_id is None:
        return None
    # Both filters are pushed down to the scan, so the contents of known files are not read again.
    if "path" not in files_df.columns:
        return new_df.filter(col("file_id") >= min_new_id)
    if not files_df.join(known_df.select("origin"), "origin", "semi").isEmpty():
        keys = ", ".join(
            f"'{file.path_key}'" for file in new_df.select("path_key").collect()
        )
        files_df = files_df.filter(f"path_key IN ({keys})")
    id_offset = 0 if keep_ids else (max_known_id or 0) + 1 - min_new_id
    return files_df.withColumn("file_id", col("file_id") + id_offset)


def read_record_blocks(files_df: DataFrame, by_position: bool = False) -> DataFrame:
    """Read blocks of `records`, each with `first_record_no` and its file's `problem` and `header`.

    Checks against the header's contents are skipped when `by_position` is set.
    """
    if "path" not in files_df.columns:
        return _read_small_file_blocks(files_df, by_position)
    small_blocks_df = _read_small_file_blocks(
        files_df.filter("path IS NULL"), by_position
    )
    large_blocks_df = read_large_file_blocks(
        files_df.filter("path IS NOT NULL"), by_position
    )
    return (
        small_blocks_df
        if large_blocks_df is None
        else small_blocks_df.unionByName(large_blocks_df)
    )


def parse_files(files_df: DataFrame) -> DataFrame:
    """Return one row per record of each readable file, plus a `record_no` 0 row for every file.

    Each row has the file's `file_id`, `run_id`, `received_at`, `problem` (null if readable) and
    `header` (trimmed, lowercase names), and the record's `fields`.
    """
    blocks_df = read_record_blocks(files_df)
    column_indexes = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in EXPORT_COLUMNS
    )
    records_df = blocks_df.withColumn(
        "places", expr(f"array({column_indexes})")
    ).selectExpr("* EXCEPT (records)", "posexplode(records) AS (offset, record)")
    return records_df.selectExpr(
        "* EXCEPT (first_record_no, offset, record)",
        "first_record_no + offset AS record_no",
        f"{csv_text.fields('record')} AS fields",
    )


def _read_small_file_blocks(files_df: DataFrame, by_position: bool) -> DataFrame:
    has_extra_fields = csv_text.has_extra_fields("text", "size(header)")
    header_checks = csv_text.build_header_checks("header", has_extra_fields)
    steps = [
        ("content", csv_text.strip_bom("content")),
        ("text", csv_text.decode_bytes("content", "charset")),
        ("records", csv_text.records("text")),
        ("header", csv_text.parse_header("get(records, 0)")),
        (
            "problem",
            csv_text.first_failed_check(
                charset="text IS NULL",
                no_header="header IS NULL",
                open_quote=csv_text.has_unclosed_quote("try_element_at(records, -1)"),
                **{} if by_position else header_checks,
            ),
        ),
        ("records", "IF(problem IS NULL, records, array(NULL))"),
    ]
    validated_df = files_df
    for name, expression in steps:
        validated_df = derive_columns(validated_df, {name: expression})
    blocks_df = validated_df.selectExpr(
        "file_id",
        "run_id",
        "received_at",
        "problem",
        "header",
        f"""inline(transform(
            sequence(0, size(records) - 1, {BLOCK_RECORDS}),
            start -> struct(bigint(start), slice(records, start + 1, {BLOCK_RECORDS}))
        )) AS (first_record_no, records)""",
    )
    return blocks_df.hint("rebalance", "file_id", "first_record_no")


def with_export_columns(parsed_df: DataFrame, *columns: str) -> DataFrame:
    """Add the given export columns as raw text, or null where a record lacks the field."""
    column_exprs = {
        name: f"IF(record_no > 0, get(fields, places[{EXPORT_COLUMNS.index(name)}]), NULL)"
        for name in columns
    }
    return derive_columns(parsed_df, column_exprs)


def extract(
    parsed_df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Extract `columns` by header name. Absent fields and missing values become null."""
    values_df = derive_columns(
        with_export_columns(parsed_df, *columns),
        {name: null_if_missing(name) for name in columns},
    )
    return values_df.drop("header", "places", "fields")


def parse_landed_lines(files_df: DataFrame) -> DataFrame:
    """Parse delivered files into the `raw_ventas` schema.

    An unreadable file fails the job, because that schema has no column for reporting errors.
    A file with no lines simply yields no rows, since no data is lost.
    """
    raise_error_expr = "raise_error(concat(run_id, ' is unreadable: ', problem))"
    records_df = parse_files(files_df).filter(
        f"IF(problem != 'no_header', {raise_error_expr}, record_no > 0)"
    )
    return with_export_columns(records_df, *EXPORT_COLUMNS).selectExpr(
        "file_id * shiftleft(1L, 38) + record_no AS row_id",
        "run_id AS source_file",
        "received_at",
        *EXPORT_COLUMNS,
    )
