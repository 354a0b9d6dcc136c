"""Clean, validate and deduplicate exported order lines.

Only the first record for each (ordernumber, orderlinenumber) key is kept; later duplicates and
corrections are ignored. Lines without a parseable date are dropped, leaving the *clean lines*.
Unparseable numbers default to 0 and missing text to UNKNOWN. A clean line is flagged `unfit` if
it violates a star schema constraint, and is *loadable* otherwise.

Records are cast before deduplication, so the single shuffle includes only the columns used
downstream. Extra columns, such as `row_id` or `received_at`, are passed through.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from starloom.functions import export_text as text
from starloom.operators.columns import (
    derive_columns,
    add_codegen_barrier,
    apply_in_column_batches,
)
from starloom.operators.rows import first_per_key
from starloom.schema import (
    COUNTRIES,
    CUSTOMERS,
    FACTS,
    ORDER_LINE_KEY,
    PRODUCTS,
    REQUIRED_COLUMNS,
    UNKNOWN,
)

# Map each numeric and text export column to its target column in the star schema.
NUMERIC_FIELDS = {
    "quantityordered": FACTS["quantityordered"],
    "priceeach": FACTS["priceeach"],
    "sales": FACTS["sales"],
    "msrp": PRODUCTS["msrp"],
}
TEXT_FIELDS = {
    "status": FACTS["status"],
    "productline": PRODUCTS["productline"],
    "productcode": PRODUCTS["productcode"],
    "customername": CUSTOMERS["nombre"],
    "city": CUSTOMERS["ciudad"],
    "country": COUNTRIES["country_normalized"],
    "dealsize": FACTS["dealsize"],
}
CUSTOMER_KEY_COLUMNS = ("customername", "city", "country")


class ValidationRule(NamedTuple):
    """A star schema constraint and the SQL predicate matching typed records that violate it."""

    kind: str
    broken: str


# All rules that can flag a line as `unfit`, keyed by column.
STAR_VALIDATION_RULES = (
    {name: ValidationRule("not_null", f"{name} IS NULL") for name in ORDER_LINE_KEY}
    | {name: ValidationRule("range", f"{name} IS NULL") for name in NUMERIC_FIELDS}
    | {
        name: ValidationRule("length", field.too_long(name))
        for name, field in TEXT_FIELDS.items()
    }
)


def trim_columns(records: DataFrame, *columns: str) -> DataFrame:
    """Trim columns in a separate projection so parsers don't repeat the trim at each reference."""
    return derive_columns(
        records, {name: text.trim_whitespace(name) for name in columns}
    )


def parse_numeric_columns(records: DataFrame, *columns: str) -> DataFrame:
    """Parse the given columns as unrounded numbers; non-numeric values become null."""
    return derive_columns(
        trim_columns(records, *columns), {name: text.number(name) for name in columns}
    )


def parse_line_key_and_date(records: DataFrame) -> DataFrame:
    """Parse the line key as integers and `orderdate` as a timestamp; invalid values become null."""
    exprs = {name: text.key(name) for name in ORDER_LINE_KEY} | {
        "orderdate": text.parse_timestamp("orderdate")
    }
    return derive_columns(trim_columns(records, *exprs), exprs)


def cast_records(records: DataFrame) -> DataFrame:
    """Cast the required columns, apply defaults and add the `unfit` flag, keeping all records.

    Numeric columns are cast to their star schema type and are null only on overflow.
    `written_<name>` holds the unrounded number, or null if the source text is not numeric.
    """
    typed_df = derive_columns(
        parse_line_key_and_date(add_codegen_barrier(records)),
        {"unfit": _any_rule_violated(ORDER_LINE_KEY)},
    )
    typed_df = apply_in_column_batches(
        typed_df, _cast_numeric_fields, NUMERIC_FIELDS, at_a_time=2
    )
    return apply_in_column_batches(
        typed_df, _clean_text_fields, TEXT_FIELDS, at_a_time=3
    )


def _cast_numeric_fields(records: DataFrame, names: Sequence[str]) -> DataFrame:
    exprs = {
        name: _cast_to_star_type(name, NUMERIC_FIELDS[name].type) for name in names
    }
    exprs |= {f"written_{name}": text.number(name) for name in names}
    exprs["suspect"] = " OR ".join(map(text.may_reach_a_billion, names))
    return _flag_invalid(derive_columns(trim_columns(records, *names), exprs), names)


def _cast_to_star_type(name: str, star_type: str) -> str:
    cast_expr = (text.whole_part if star_type == "int" else text.cents)(name, star_type)
    return f"coalesce({cast_expr}, IF({text.is_numeric(name)}, NULL, 0))"


def _clean_text_fields(records: DataFrame, names: Sequence[str]) -> DataFrame:
    exprs = {
        n: f"IF({text.is_present(n)}, {text.trim_whitespace(n)}, '{UNKNOWN}')"
        for n in names
    }
    length_checks = (
        f"octet_length({name}) > {TEXT_FIELDS[name].max_length}" for name in names
    )
    return _flag_invalid(
        derive_columns(records, exprs | {"suspect": " OR ".join(length_checks)}), names
    )


def _flag_invalid(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Update `unfit`, validating only `suspect` records so unused columns are rarely evaluated."""
    invalid_expr = (
        f"unfit OR suspect IS TRUE AND ({_any_rule_violated(names)}) AS unfit"
    )
    return records.selectExpr("* EXCEPT (unfit, suspect)", invalid_expr)


def _any_rule_violated(columns: Sequence[str]) -> str:
    return " OR ".join(STAR_VALIDATION_RULES[name].broken for name in columns)


def deduplicate_records(
    records: DataFrame, order_by: str = "row_id", within: Sequence[str] = ()
) -> DataFrame:
    """Apply `cast_records`, keep the first record per line key and add `customer_id`.

    Null keys compare equal. `within` lists the columns that identify separate inputs.
    """
    return with_customer_id(
        first_per_key(cast_records(records), [*ORDER_LINE_KEY, *within], [order_by])
    )


def with_customer_id(df: DataFrame) -> DataFrame:
    """Derive `customer_id` from the uppercased `CUSTOMER_KEY_COLUMNS`, as exports have no id."""
    return df.selectExpr(
        "*", f"upper(concat_ws('|', {', '.join(CUSTOMER_KEY_COLUMNS)})) AS customer_id"
    )


def clean_lines(
    records: DataFrame, order_by: str = "row_id", within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate records, then drop those without a valid order date.

    A line whose first record has no date is dropped even if a later duplicate has one.
    """
    return deduplicate_records(records, order_by, within).filter(
        "orderdate IS NOT NULL"
    )


def get_loadable_lines(records: DataFrame) -> DataFrame:
    """Return the clean lines that satisfy the star schema constraints."""
    return clean_lines(records).filter("NOT unfit")


def select_load_columns(lines_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `extra_columns` and the columns that a load stores from clean lines."""
    return lines_df.selectExpr(*extra_columns, *REQUIRED_COLUMNS, "customer_id")


def select_export_columns(lines_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the same columns as `select_load_columns`, with unrounded numbers for export."""
    unrounded_exprs = {name: f"coalesce(written_{name}, 0)" for name in NUMERIC_FIELDS}
    unrounded_exprs["quantityordered"] = (
        f"nvl(quantityordered, bigint({unrounded_exprs['quantityordered']}))"
    )
    return select_load_columns(
        derive_columns(lines_df, unrounded_exprs), *extra_columns
    )
