"""Derive dimension rows from order lines and look up their keys when inserting facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from starloom.cleaning.exports import CUSTOMER_KEY_COLUMNS, with_customer_id
from starloom.functions.dates import calendar_columns, date_key
from starloom.operators.joins import broadcast_if_small, get_candidate_keys
from starloom.operators.rows import first_per_key, repeated_keys, pre_deduplicate
from starloom.operators.sieve import Sieve
from starloom.schema import (
    COUNTRIES,
    CUSTOMERS,
    DATES,
    FACTS,
    ORDER_LINE_KEY,
    PRODUCTS,
    UNKNOWN,
    Table,
)
from starloom.session import run_concurrently
from starloom.storage.warehouse import LoadTransaction

# Default attributes for a country known only by name.
PLACEHOLDER_COUNTRY = {
    "capital": UNKNOWN,
    "region": UNKNOWN,
    "subregion": UNKNOWN,
    "currency": UNKNOWN,
    "country_code2": "UN",
    "country_code3": "UNK",
}


def build_date_members(lines: DataFrame) -> DataFrame:
    """Build a date dimension row for each distinct order date."""
    days = (
        lines.selectExpr("date(orderdate) AS day").filter("day IS NOT NULL").distinct()
    )
    return days.select(calendar_columns(col("day")))


def build_product_members(lines: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Build one row per product code, using the attributes from its first order line."""
    candidates = pre_deduplicate(lines, ["productcode", *PRODUCTS.attributes], order_by)
    return first_per_key(candidates, ["productcode"], order_by).drop(*order_by)


def build_customer_members(lines: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Build one row per customer, using the spelling from its first export line."""
    candidates = with_customer_id(
        pre_deduplicate(lines, CUSTOMER_KEY_COLUMNS, order_by)
    )
    deduplicated = first_per_key(candidates, ["customer_id"], order_by)
    return deduplicated.selectExpr("customer_id", *CUSTOMER_KEY_COLUMNS).toDF(
        *CUSTOMERS.columns
    )


def build_placeholder_countries(countries: DataFrame) -> DataFrame:
    """Add placeholder attributes to rows with a `country_normalized` column."""
    return countries.withColumns(
        {name: lit(value) for name, value in PLACEHOLDER_COUNTRY.items()}
    )


def build_dimension_members(
    lines: DataFrame, order_by: Sequence[str]
) -> dict[Table, DataFrame]:
    """Build each dimension's members from loadable export lines, keeping the first occurrence."""
    countries = lines.selectExpr("country AS country_normalized").distinct()
    return {
        DATES: build_date_members(lines),
        PRODUCTS: build_product_members(lines, order_by),
        CUSTOMERS: build_customer_members(lines, order_by),
        COUNTRIES: build_placeholder_countries(countries),
    }


def find_conflicting_line_keys(facts: DataFrame, lines: DataFrame) -> Sieve:
    """Build a filter for keys duplicated in `lines` or already in `facts`. Other lines are new."""
    line_keys = lines.select(*ORDER_LINE_KEY)
    return Sieve(
        repeated_keys(
            line_keys.union(
                get_candidate_keys(facts, ORDER_LINE_KEY, sought=line_keys)
            ),
            ORDER_LINE_KEY,
        )
    )


def filter_new_lines(
    facts: DataFrame, lines: DataFrame, order_by: Sequence[str] = (), *extra_keys: str
) -> DataFrame:
    """Return the lines whose order line key is not in `facts`.

    If keys may be duplicated, pass `order_by` to keep only the first line per key. Any
    `extra_keys` columns are added to the deduplication key.
    """
    deduplicated = (
        first_per_key(lines, [*ORDER_LINE_KEY, *extra_keys], order_by)
        if order_by
        else lines
    )
    return deduplicated.join(
        get_candidate_keys(facts, ORDER_LINE_KEY, sought=lines),
        list(ORDER_LINE_KEY),
        "anti",
    )


def insert_facts(
    txn: LoadTransaction,
    lines: DataFrame,
    order_by: Sequence[str] = (),
    default_country_key: int | None = None,
    are_new: bool = False,
) -> DataFrame:
    """Insert the lines from `filter_new_lines`, looking up dimension keys within the transaction.

    `lines` must have orderdate, productcode, cliente_id and country_normalized. Returns the new
    facts with the `order_by` columns. An unmatched product, or an unmatched country with no default
    key, produces a null foreign key and fails the load. Set `are_new` to skip the check against
    existing facts when the lines are known to be new and unique by order line key.
    """
    new_lines, products, countries, _ = run_concurrently(
        lines.sparkSession,
        lambda: lines if are_new else filter_new_lines(txn[FACTS], lines, order_by),
        lambda: broadcast_if_small(txn.key_lookup(PRODUCTS)),
        lambda: broadcast_if_small(txn.key_lookup(COUNTRIES)),
        lambda: txn.highest_key(FACTS),
    )
    facts = (
        new_lines.join(products, "productcode", "left")
        .join(countries, "country_normalized", "left")
        .withColumn("fecha_key", date_key("orderdate"))
        .withColumn("pais_key", coalesce("pais_key", lit(default_country_key)))
    )
    columns = [name for name in facts.columns if name in FACTS.columns]
    return txn.append(FACTS, facts.selectExpr(*columns, *order_by))
