"""Streaming metrics over raw records.

The state has one row per country or per day, so it needs no watermark and never drops late data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, greatest, isnull
from pyspark.sql.streaming import DataStreamWriter

from starloom.cleaning.exports import parse_numeric_columns, parse_line_key_and_date
from starloom.functions.measures import zero_if_null, order_lines
from starloom.reports.files import raw_country
from starloom.session import with_settings
from starloom.storage.versions import Draft, Version
from starloom.streaming.runner import write_exactly_once, read_stream

MAX_STATE_STORES = 8

_COUNTRY_TOTALS_SCHEMA = "country string, order_lines bigint, total_sales double, last_received timestamp_ntz"
_QUALITY_RATES_SCHEMA = (
    "period_start date, rows_in bigint, bad_keys bigint, bad_dates bigint, bad_amounts bigint, "
    "bad_share double"
)


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """Read the landed records as a stream with a capped number of state stores.

    Spark opens and commits one state store per shuffle partition in every micro-batch. The scan,
    which does nearly all the aggregation, still runs on all cores.
    """
    if int(spark.conf.get("spark.sql.shuffle.partitions")) > MAX_STATE_STORES:
        spark = with_settings(
            spark, {"spark.sql.shuffle.partitions": str(MAX_STATE_STORES)}
        )
    return read_stream(spark, location, "raw_ventas")


def write_country_totals(records_df: DataFrame, location: str) -> DataStreamWriter:
    """Maintain the record count, total sales and latest arrival time per raw country value."""
    totals_df = (
        parse_numeric_columns(records_df, "sales")
        .groupBy(raw_country())
        .agg(
            order_lines(),
            zero_if_null(F.sum("sales")).alias("total_sales"),
            F.max("received_at").alias("last_received"),
        )
    )
    writer = write_exactly_once(
        totals_df,
        location,
        lambda batch_df, draft: draft.replace("countries", batch_df),
    )
    return writer.outputMode("complete")


def read_country_totals(spark: SparkSession, location: str) -> DataFrame:
    """Read the table maintained by `write_country_totals`."""
    return Version(spark, location).read("countries", _COUNTRY_TOTALS_SCHEMA)


def write_quality_rates(
    records_df: DataFrame, location: str, window_days: int = 7
) -> DataStreamWriter:
    """Track unparseable keys, dates and amounts per sliding window of `window_days` by arrival.

    The stream aggregates by day and only the daily counts are exploded into windows; Spark's
    built-in sliding window would duplicate every record for each window it falls in.
    """
    error_flags = {
        "bad_keys": expr("ordernumber IS NULL OR orderlinenumber IS NULL"),
        "bad_dates": isnull("orderdate"),
        "bad_amounts": isnull("sales"),
    }
    daily_df = (
        parse_numeric_columns(parse_line_key_and_date(records_df), "sales")
        .withColumns(error_flags)
        .groupBy(expr("date(received_at) AS day"))
        .agg(
            count("*").alias("rows_in"),
            count_if(greatest(*error_flags)).alias("bad_rows"),
            *(count_if(name).alias(name) for name in error_flags),
        )
    )

    def overwrite_periods(counts_df: DataFrame, draft: Draft) -> None:
        periods_df = (
            counts_df.selectExpr(
                "*", f"explode(sequence(0, {window_days - 1})) AS back"
            )
            .groupBy(expr("date_sub(day, back) AS period_start"))
            .agg(
                *(F.sum(name).alias(name) for name in ("rows_in", *error_flags)),
                expr("sum(bad_rows) / sum(rows_in) AS bad_share"),
            )
        )
        draft.replace("periods", periods_df)

    return write_exactly_once(daily_df, location, overwrite_periods).outputMode(
        "complete"
    )


def read_quality_rates(spark: SparkSession, location: str) -> DataFrame:
    """Read the table maintained by `write_quality_rates`."""
    return Version(spark, location).read("periods", _QUALITY_RATES_SCHEMA)
