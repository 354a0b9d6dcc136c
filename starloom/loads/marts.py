"""Data marts derived from the star schema for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from starloom.functions.measures import MONEY_TOTAL, money_sum
from starloom.operators.joins import broadcast_if_small, join_lookups
from starloom.operators.rows import union_all
from starloom.schema import (
    CUSTOMERS,
    DIMENSIONS,
    FACTS,
    ORDER_LINE_KEY,
    PRODUCTS,
    Table,
)
from starloom.star import Star
from starloom.storage.scratch import checkpoint
from starloom.storage.versions import Draft, Version
from starloom.storage.warehouse import Warehouse

WIDE_COLUMNS = (
    "venta_key",
    "ordernumber",
    "orderlinenumber",
    "fecha",
    "anio",
    "mes",
    "productcode",
    "productline",
    "cliente_id",
    "nombre",
    "ciudad",
    "country_normalized",
    "region",
    "quantityordered",
    "priceeach",
    "sales",
    "status",
    "dealsize",
)

# Auxiliary table recording the dates whose existing facts were updated by each version.
CORRECTED_DAYS_TABLE = "corrected_days"

_CORRECTED_DAYS_SCHEMA = "fecha_key bigint, star_version int"
_MONTH_COLUMNS = ["anio", "mes"]
_SUMMARY_SCHEMA = (
    "anio int, mes int, productline string, order_lines bigint, "
    f"total_sales {MONEY_TOTAL}, added_lines bigint, star_version int"
)


def join_dimensions(facts: DataFrame, star: Star, *dimensions: Table) -> DataFrame:
    """Left join facts to the given dimensions, leaving nulls where there is no match.

    Customers and products may be too large to broadcast, and their join keys may be heavily skewed.
    """
    large_dimensions = {
        table.key: star[table] for table in (PRODUCTS, CUSTOMERS) if table in dimensions
    }
    facts = join_lookups(facts, large_dimensions, spread_by=ORDER_LINE_KEY)
    for dimension in dimensions:
        if dimension.key not in large_dimensions:
            facts = facts.join(star[dimension], dimension.key, "left")
    return facts


def build_wide_sales(star: Star) -> DataFrame:
    """Build a denormalized table with one row per fact, so dashboards can slice without joins."""
    return join_dimensions(star.facts, star, *DIMENSIONS).select(*WIDE_COLUMNS)


class MonthlySummary:
    """Incrementally refreshed line counts and sales by month and product line, at `location`.

    The summary tracks its source warehouse version and a fact key high-water mark. A refresh adds
    facts above that mark to their months. A month is recomputed only if its existing facts were
    corrected, gained a late-arriving date row, or had their product moved to another product line.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location

    def read(self) -> DataFrame:
        """Read the summary. `added_lines` counts lines added by refreshes since the first build."""
        return _get_latest_month_rows(Version(self._spark, self._location))

    def refresh(self, warehouse: Warehouse) -> None:
        """Update the summary to the latest warehouse version. No-op if it is already current."""
        txn = warehouse.begin()
        latest_version = txn.draft.number
        star = warehouse.star(txn.draft.number)
        with Draft(self._spark, self._location) as summary:
            watermarks = summary.marks
            if watermarks.get("star_version", 0) == latest_version:
                return
            max_fact_key = txn.highest_key(FACTS)
            version_column = {"star_version": lit(latest_version)}
            if "built_up_to" in watermarks:
                changed_months = _recompute_changed_months(
                    warehouse, latest_version, summary
                )
                summary.append("months", changed_months.withColumns(version_column))
            else:
                summary.replace(
                    "months",
                    _summarise(star.facts, star, max_fact_key).withColumns(
                        version_column
                    ),
                )
                watermarks["built_up_to"] = max_fact_key
            watermarks |= {"star_version": latest_version, "shown_up_to": max_fact_key}
            summary.publish()


def _recompute_changed_months(
    warehouse: Warehouse, latest_version: int, summary: Version
) -> DataFrame:
    """Return updated aggregates for every month that changed since the last refresh."""
    star = warehouse.star(latest_version)
    watermarks = summary.marks
    processed_facts = star.facts.filter(col(FACTS.key) <= watermarks["shown_up_to"])
    stale_days = _find_stale_days(
        warehouse, watermarks["star_version"], latest_version, processed_facts
    )
    stale_months = checkpoint(
        star.dates.join(stale_days, "fecha_key", "semi")
        .select(_MONTH_COLUMNS)
        .distinct()
    )
    stale_month_facts = _filter_by_days(
        processed_facts, star.dates.join(stale_months, _MONTH_COLUMNS)
    )
    new_facts = star.facts.filter(col(FACTS.key) > watermarks["shown_up_to"])
    new_totals = checkpoint(
        _summarise(new_facts.union(stale_month_facts), star, watermarks["built_up_to"])
    )
    return (
        _get_latest_month_rows(summary)
        .join(new_totals, _MONTH_COLUMNS, "semi")
        .join(stale_months, _MONTH_COLUMNS, "anti")
        .unionByName(new_totals)
        .groupBy(*_MONTH_COLUMNS, "productline")
        .agg(
            F.sum("order_lines").alias("order_lines"),
            money_sum("total_sales").alias("total_sales"),
            F.sum("added_lines").alias("added_lines"),
        )
    )


def _find_stale_days(
    warehouse: Warehouse, previous_version: int, latest_version: int, facts: DataFrame
) -> DataFrame:
    """Return the dates whose facts aggregate differently than they did in `previous_version`."""
    before = warehouse.star(previous_version)
    after = warehouse.star(latest_version)
    snapshot = warehouse.version(latest_version)
    affected = [
        _filter_by_days(facts, after.dates.join(before.dates, "fecha_key", "anti")),
        snapshot.read(CORRECTED_DAYS_TABLE, _CORRECTED_DAYS_SCHEMA).filter(
            col("star_version") > previous_version
        ),
    ]
    if (
        warehouse.added_between(PRODUCTS, warehouse.version(previous_version), snapshot)
        is None
    ):
        old_products, new_products = (
            star.products.select("producto_key", "productline")
            for star in (before, after)
        )
        if not (
            changed_products := broadcast_if_small(old_products.subtract(new_products))
        ).isEmpty():
            affected.append(facts.join(changed_products, "producto_key", "semi"))
    return union_all(df.select("fecha_key") for df in affected).distinct()


def _filter_by_days(facts: DataFrame, days: DataFrame) -> DataFrame:
    """Filter facts to the given days. The keys are few, so collect them for predicate pushdown."""
    date_keys = [day.fecha_key for day in days.select("fecha_key").collect()]
    return facts.filter(col("fecha_key").isin(date_keys))


def _summarise(facts: DataFrame, star: Star, initial_max_key: int) -> DataFrame:
    return (
        facts.join(star.dates, "fecha_key")
        .join(star.products, "producto_key")
        .groupBy(*_MONTH_COLUMNS, "productline")
        .agg(
            count("*").alias("order_lines"),
            money_sum("sales").alias("total_sales"),
            count_if(col(FACTS.key) > initial_max_key).alias("added_lines"),
        )
    )


def _get_latest_month_rows(summary: Version) -> DataFrame:
    """Return the most recently written rows for each month."""
    latest_version = F.max("star_version").over(Window.partitionBy(*_MONTH_COLUMNS))
    months = summary.read("months", _SUMMARY_SCHEMA).withColumn(
        "newest", latest_version
    )
    return months.filter("star_version = newest").drop("star_version", "newest")
