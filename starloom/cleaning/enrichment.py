"""Lookup joins that enrich exported order lines for staging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, isnotnull, upper

from starloom.cleaning.staging import sound, typed_countries, typed_customers
from starloom.operators.joins import broadcast_if_small
from starloom.operators.rows import first_per_key


def enrich_lines(
    lines_df: DataFrame, customer_list: DataFrame, country_list: DataFrame
) -> DataFrame:
    """Left join clean lines to the country and customer lookups on case-insensitive keys.

    Each lookup is deduplicated by join key to prevent fan-out, keeping the latest batch and
    breaking ties by the lowest lookup values.
    Adds country_normalized, region, currency and cliente_id, and the two match flags.
    """
    lookup_columns = ["country_normalized", "region", "currency"]
    countries_df = first_per_key(
        sound(typed_countries(country_list)).withColumn(
            "_country", upper("country_normalized")
        ),
        ["_country"],
        ["batch_no DESC", *(f"{name} NULLS LAST" for name in lookup_columns)],
    )
    customers_df = sound(typed_customers(customer_list)).dropna(
        subset=["ciudad", "pais"]
    )
    customers_df = first_per_key(
        customers_df.withColumn(
            "_customer", _build_join_key("nombre", "ciudad", "pais")
        ),
        ["_customer"],
        ["batch_no DESC", "bigint(cliente_id)"],
    )
    return (
        lines_df.withColumn("_country", upper("country"))
        .withColumn("_customer", _build_join_key("customername", "city", "country"))
        .join(
            broadcast_if_small(countries_df.select("_country", *lookup_columns)),
            "_country",
            "left",
        )
        .join(
            broadcast_if_small(customers_df.select("_customer", "cliente_id")),
            "_customer",
            "left",
        )
        .withColumn("region_match", isnotnull("country_normalized"))
        .withColumn("cliente_match", isnotnull("cliente_id"))
        .drop("_country", "_customer")
    )


def _build_join_key(*columns: str) -> Column:
    return array(*map(upper, columns))
