"""Read-only access to the five star schema tables for reporting."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starloom.operators.rows import union_all
from starloom.schema import (
    COUNTRIES,
    CUSTOMERS,
    DATES,
    FACTS,
    PRODUCTS,
    STAR_TABLES,
    Table,
)

# Partition column of the warehouse fact table: the year of `fecha_key`.
ORDER_YEAR = "order_year"


class Star:
    """A consistent snapshot of the star schema. Each table is loaded lazily through `read`."""

    def __init__(self, read: Callable[[Table], DataFrame]):
        self._read = cache(read)

    def __getitem__(self, table: Table) -> DataFrame:
        return self._read(table).drop(ORDER_YEAR)

    @property
    def facts(self) -> DataFrame:
        return self[FACTS]

    @property
    def dates(self) -> DataFrame:
        return self[DATES]

    @property
    def products(self) -> DataFrame:
        return self[PRODUCTS]

    @property
    def customers(self) -> DataFrame:
        return self[CUSTOMERS]

    @property
    def countries(self) -> DataFrame:
        return self[COUNTRIES]

    def filtered(
        self,
        status: str | None = None,
        first_day: date | str | None = None,
        last_day: date | str | None = None,
    ) -> Star:
        """Return a snapshot with facts filtered by status and date range, usable by any report.

        The date range is also applied as a range of date keys, which enables partition pruning and
        row group skipping; a join with the date dimension alone would scan the whole fact table.
        """
        filtered_tables = {FACTS: self._read(FACTS)}
        if status is not None:
            filtered_tables[FACTS] = filtered_tables[FACTS].filter(
                col("status") == status
            )
        if first_day or last_day:
            bounds = (first_day or date.min, last_day or date.max)
            dates_df = self.dates.filter(
                col("fecha").between(*(_to_date_literal(bound) for bound in bounds))
            )
            filtered_tables = {
                DATES: dates_df,
                FACTS: _filter_facts_by_dates(filtered_tables[FACTS], dates_df),
            }
        return Star(
            lambda table: (
                filtered_tables[table]
                if table in filtered_tables
                else self._read(table)
            )
        )

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query against the five tables of this snapshot.

        The table names are bound as CTEs, so no temp views remain in the session and DDL and DML
        statements are rejected.
        """
        tables = {table.name: self[table] for table in STAR_TABLES}
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        body = query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        return self.facts.sparkSession.sql(f"WITH {ctes} (\n{body}\n)", **tables)

    def row_counts(self) -> DataFrame:
        """Count the rows (`filas`) in each table (`tabla`) to reconcile a load with its input."""
        return union_all(
            self[table].selectExpr(f"'{table.name}' AS tabla", "count(*) AS filas")
            for table in STAR_TABLES
        )


def _to_date_literal(day: date | str) -> Column:
    return lit(date.fromisoformat(str(day)).isoformat()).cast("date")


def _filter_facts_by_dates(facts_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    min_key, max_key = dates_df.agg(F.min("fecha_key"), F.max("fecha_key")).first()
    if min_key is None:
        return facts_df.limit(0)
    if ORDER_YEAR in facts_df.columns:
        facts_df = facts_df.filter(
            col(ORDER_YEAR).between(min_key // 10_000, max_key // 10_000)
        )
    in_range_df = facts_df.filter(col("fecha_key").between(min_key, max_key))
    return in_range_df.join(dates_df, "fecha_key", "semi").select(facts_df.columns)
