"""Helpers for computing many expensive columns efficiently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame


def derive_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions, all evaluated against the input columns."""
    replaced = ", ".join(name for name in df.columns if name in expressions)
    passthrough = f"* EXCEPT ({replaced})" if replaced else "*"
    return df.selectExpr(
        passthrough, *(f"{expr} AS {name}" for name, expr in expressions.items())
    )


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Apply `df.where(condition)` without predicate pushdown, for conditions on expensive columns.

    Spark pushes a plain filter below the projections it depends on, which parses the same text
    once per column reference. A filter on a generator's output is not pushed down.
    """
    flagged = df.selectExpr("*", f"explode(array({condition})) AS _kept")
    return flagged.filter("_kept").drop("_kept")


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, with the projections before and after compiled into separate methods.

    Spark fuses adjacent projections into one method. The JVM takes seconds to JIT-compile a large
    method, recompiles it whenever a rare value takes a new branch, and only interprets it beyond
    8,000 bytes. Parsing a whole record in one method runs two to three times slower.
    """
    return df.selectExpr("*", "explode(array(true)) AS _fence").drop("_fence")


def apply_in_column_batches(
    df: DataFrame,
    transform: Callable[[DataFrame, list[str]], DataFrame],
    columns: Iterable[str],
    at_a_time: int,
) -> DataFrame:
    """Apply `transform` to batches of `at_a_time` columns, with a codegen barrier before each."""
    names = list(columns)
    for start in range(0, len(names), at_a_time):
        df = transform(add_codegen_barrier(df), names[start : start + at_a_time])
    return df
