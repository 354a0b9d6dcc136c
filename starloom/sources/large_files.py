"""Read CSV files of any size in parallel, including those with newlines in quoted fields.

A task that starts mid-file cannot know whether it is inside quotes. Lines are therefore grouped
into chunks, and each chunk's final quote state is computed for both possible initial states.
Propagating these two flags through the file determines which chunks start inside quotes. Records
are then split within each chunk, and only fragments that cross a chunk boundary are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr, monotonically_increasing_id, sha2

from starloom.functions import csv_text
from starloom.operators.columns import derive_columns
from starloom.operators.joins import broadcast_if_small
from starloom.operators.rows import union_all
from starloom.sources import listing
from starloom.storage.files import normalize_scan_path
from starloom.storage.scratch import checkpoint

PIECE_LINES = 10_000
# A record must fit in one value in one task. Quotes left open past this limit count as unclosed.
MAX_RECORD_BYTES = 256 << 20

# This window only processes a few numbers per chunk: megabytes of metadata for terabytes of text.
_RUNNING_WINDOW = "OVER (PARTITION BY file_id ORDER BY piece)"
_CHUNK_KEY = ["file_id", "piece"]
_BLOCK_KEY = ["file_id", "first_record_no"]


def read_large_file_blocks(files_df: DataFrame, by_position: bool) -> DataFrame | None:
    """Read record blocks from the files in the `path` column, or return None if there are none."""
    paths = [file.path for file in files_df.select("path").collect()]
    if not paths:
        return None
    files_df = broadcast_if_small(
        files_df.drop("content").withColumn("path_key", sha2("path", 256))
    )
    chunks_df = _materialize_chunks(files_df, paths)
    states_df = broadcast_if_small(_compute_quote_states(chunks_df))
    boundaries_df = checkpoint(_split_chunks(chunks_df, states_df).drop("records"))
    offset_expr = f"sum(begun) {_RUNNING_WINDOW} - begun AS first_record_no"
    offsets_df = broadcast_if_small(
        boundaries_df.selectExpr(*states_df.columns, offset_expr)
    )
    cross_chunk_df = checkpoint(_merge_boundary_records(boundaries_df, offsets_df))

    within_chunk_df = _split_chunks(chunks_df, offsets_df).selectExpr(
        *_BLOCK_KEY, "explode(array(records)) AS records"
    )
    blocks_df = within_chunk_df.union(cross_chunk_df).filter("size(records) > 0")
    validation_df = broadcast_if_small(
        _validate_files(files_df, states_df, cross_chunk_df, blocks_df, by_position)
    )
    valid_df = blocks_df.join(validation_df.filter("problem IS NULL"), "file_id")
    invalid_df = validation_df.filter("problem IS NOT NULL").selectExpr(
        "*", "0L AS first_record_no", "array(string(NULL)) AS records"
    )
    return invalid_df.unionByName(valid_df.select(invalid_df.columns))


def _materialize_chunks(files_df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Checkpoint all chunks. A corrupt compressed file yields one empty, undecodable chunk."""
    corrupt_paths: set[str] = set()
    while True:
        dfs = [
            files_df.filter(col("path").isin(*corrupt_paths)).selectExpr(
                "file_id",
                "struct(0L AS split, 0L AS run) AS piece",
                "'' AS text",
                "true AS undecodable",
            )
        ]
        if remaining_paths := [path for path in paths if path not in corrupt_paths]:
            dfs.append(_pieces(files_df, remaining_paths))
        try:
            return checkpoint(union_all(dfs))
        except Py4JJavaError as error:
            if not (
                new_corrupt_paths := _find_corrupt_files(remaining_paths, str(error))
            ):
                raise
            corrupt_paths |= new_corrupt_paths


def _find_corrupt_files(paths: Sequence[str], error_message: str) -> set[str]:
    """Return the paths that failed to decompress, according to a Spark error message."""
    if "hadoop.io.compress" not in error_message:
        return set()
    failed_uris = {
        normalize_scan_path(uri)
        for uri in re.findall(r"while reading file (\S+?\.gz)\.\s", error_message)
    }
    return {
        path
        for path in paths
        for uri in failed_uris
        if path == uri or listing.path_key(path) in uri
    }


def _pieces(files_df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Read files as chunks of lines, each with its decoded `text` and the sort key `piece`."""

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            run_ends = (
                pc.run_end_encode(batch[name]).run_ends
                for name in ("source", "split", "run")
            )
            offsets = np.unique(np.concatenate([[0], *run_ends]))
            chunks = pa.ListArray.from_arrays(offsets, batch["content"])
            content = pc.binary_join(chunks, pa.scalar(b"", chunks.type.value_type))
            yield batch.drop_columns("content").take(offsets[:-1]).append_column(
                "content", content
            )

    reader = files_df.sparkSession.read.format("text").option("lineSep", "\n")
    lines_df = listing.scan_files(reader, paths).withColumn(
        "line", monotonically_increasing_id()
    )
    lines_df = lines_df.selectExpr(
        "* EXCEPT (value)",
        f"line div {PIECE_LINES} AS run",
        "binary(value || '\n') AS content",
    )
    # Concatenate lines in the task that reads them; a groupBy would shuffle all the text.
    chunks_df = (
        lines_df.mapInArrow(concat_lines, lines_df.schema.toNullable())
        .select(
            listing.source_path_key(),
            expr("struct(split, line AS run) AS piece"),
            "content",
        )
        .join(files_df, "path_key")
    )
    decoded_df = chunks_df.selectExpr(
        *_CHUNK_KEY, f"{csv_text.decode_bytes('content', 'charset')} AS text"
    )
    return decoded_df.selectExpr(
        *_CHUNK_KEY, "nvl(text, '') AS text", "text IS NULL AS undecodable"
    )


def _compute_quote_states(chunks_df: DataFrame) -> DataFrame:
    """Compute whether each chunk starts (`starts_open`) and ends (`ends_open`) inside quotes.

    A chunk either resets the quote state to a fixed value, preserves it or toggles it. The state
    after a chunk is therefore the last reset value, inverted once for each toggle since.
    """
    text_by_state = {"if_closed": "text", "if_open": """concat('"', text)"""}
    end_states_df = derive_columns(
        chunks_df,
        {
            state: csv_text.has_unclosed_quote(text)
            for state, text in text_by_state.items()
        },
    )
    reset_expr = "IF(if_closed = if_open, int(if_closed) + flips, NULL)"
    return (
        end_states_df.selectExpr(
            "*", f"count_if(if_closed AND NOT if_open) {_RUNNING_WINDOW} AS flips"
        )
        .selectExpr(
            "*",
            f"(nvl(last({reset_expr}, true) {_RUNNING_WINDOW}, 0) + flips) % 2 = 1 AS ends_open",
        )
        .selectExpr(
            *_CHUNK_KEY,
            "undecodable",
            "ends_open",
            f"lag(ends_open, 1, false) {_RUNNING_WINDOW} AS starts_open",
        )
    )


def _split_chunks(chunks_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Split each chunk into complete `records` and cross-chunk `head` and `tail` fragments.

    `begun` counts the records that start in the chunk.
    """
    parts_expr = csv_text.records("""concat(IF(starts_open, '"', ''), text)""")
    return (
        chunks_df.select(*_CHUNK_KEY, "text")
        .join(states_df, _CHUNK_KEY)
        .selectExpr(*states_df.columns, f"{parts_expr} AS parts")
        .selectExpr("*", "size(parts) - int(starts_open) AS begun")
        .selectExpr(
            "* EXCEPT (parts)",
            "IF(starts_open, substring(parts[0], 2), NULL) AS head",
            "IF(ends_open AND begun > 0, element_at(parts, -1), NULL) AS tail",
            "slice(parts, 1 + int(starts_open), greatest(begun - int(ends_open), 0)) AS records",
        )
    )


def _merge_boundary_records(
    boundaries_df: DataFrame, offsets_df: DataFrame
) -> DataFrame:
    """Reassemble each cross-chunk record as its own block; `records` is null if it is unclosed."""
    stack_args = """2, first_record_no - 1, head, begun > 0 OR NOT ends_open,
                  first_record_no + begun - 1, tail, false"""
    fragments_df = (
        boundaries_df.join(
            offsets_df.select(*_CHUNK_KEY, "first_record_no"), _CHUNK_KEY
        )
        .selectExpr(
            *_CHUNK_KEY, f"stack({stack_args}) AS (first_record_no, text, closes)"
        )
        .filter("text IS NOT NULL")
    )
    is_complete_expr = (
        f"bool_or(closes) AND sum(octet_length(text)) <= {MAX_RECORD_BYTES} AS is_whole"
    )
    return (
        fragments_df.join(
            broadcast_if_small(
                fragments_df.groupBy(_BLOCK_KEY).agg(expr(is_complete_expr))
            ),
            _BLOCK_KEY,
        )
        .groupBy(*_BLOCK_KEY, "is_whole")
        .agg(
            expr(
                "sort_array(collect_list((piece, text)) FILTER (WHERE is_whole)) AS parts"
            )
        )
        .selectExpr(
            *_BLOCK_KEY,
            "IF(is_whole, array(array_join(parts.text, '')), NULL) AS records",
        )
    )


def _validate_files(
    files_df: DataFrame,
    states_df: DataFrame,
    cross_chunk_df: DataFrame,
    blocks_df: DataFrame,
    by_position: bool,
) -> DataFrame:
    """Return each file's `header` and its first failed check, if any, as `problem`."""
    header_expr = f"{csv_text.parse_header('records[0]')} AS header"
    headers_df = broadcast_if_small(
        blocks_df.filter("first_record_no = 0").selectExpr("file_id", header_expr)
    )
    flag_dfs = [
        states_df.select("file_id", "undecodable"),
        cross_chunk_df.selectExpr("file_id", "records IS NULL AS open_quote"),
    ]
    checks = {
        "charset": "undecodable",
        "open_quote": "open_quote",
        "no_header": "header IS NULL",
    }
    if not by_position:
        has_extra_fields = csv_text.has_extra_fields(
            "array_join(records, '\n')", "size(header)"
        )
        flag_dfs.append(
            blocks_df.join(headers_df, "file_id").selectExpr(
                "file_id", f"{has_extra_fields} AS is_long"
            )
        )
        checks |= csv_text.build_header_checks("header", "is_long")
    file_flags_df = union_all(flag_dfs)
    flag_aggs = (bool_or(name).alias(name) for name in file_flags_df.columns[1:])
    file_flags_df = file_flags_df.groupBy("file_id").agg(*flag_aggs)
    problem_expr = f"{csv_text.first_failed_check(**checks)} AS problem"
    return (
        files_df.join(file_flags_df, "file_id", "left")
        .join(headers_df, "file_id", "left")
        .selectExpr("file_id", "run_id", "received_at", problem_expr, "header")
    )
