"""Calendar arithmetic that doesn't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    expr,
    floor,
    month,
    pmod,
    quarter,
    weekday,
    year,
)


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return (year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)).cast(
        "bigint"
    )


def year_and_month(date_col: Column | str) -> list[Column]:
    """Extract the year (`anio`) and month (`mes`) columns from a date or timestamp."""
    return [year(date_col).alias("anio"), month(date_col).alias("mes")]


def arrival_delay_days() -> Column:
    """Return the number of calendar days from a line's `orderdate` to its `received_at`."""
    return expr("datediff(date(received_at), date(orderdate))")


def month_number() -> Column:
    """Combine `anio` and `mes` into a month index in which consecutive months differ by 1."""
    return col("anio") * 12 + col("mes") - 1


def split_month_number(month_index: Column) -> list[Column]:
    """Split a `month_number` index into `anio` and `mes` columns."""
    return [
        floor(month_index / 12).cast("int").alias("anio"),
        (pmod(month_index, 12) + 1).alias("mes"),
    ]


def calendar_columns(date_col: Column) -> list[Column]:
    """Build the date dimension columns, with English month and day names and Monday as day 1."""
    return [
        date_key(date_col).alias("fecha_key"),
        date_col.alias("fecha"),
        year(date_col).alias("anio"),
        quarter(date_col).alias("trimestre"),
        month(date_col).alias("mes"),
        date_format(date_col, "MMMM").alias("nombre_mes"),
        dayofmonth(date_col).alias("dia"),
        (weekday(date_col) + 1).alias("dia_semana_num"),
        date_format(date_col, "EEEE").alias("nombre_dia_semana"),
    ]
