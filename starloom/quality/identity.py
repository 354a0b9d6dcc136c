"""Entity resolution for customer IDs that refer to the same business.

Export customer IDs are derived from name, city and country, so a typo or relocation creates a new
customer. The staging feed also assigns its own IDs to the same businesses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lower, regexp_replace

from starloom.cleaning.exports import CUSTOMER_KEY_COLUMNS, with_customer_id
from starloom.operators.components import find_connected_components
from starloom.operators.joins import broadcast_if_small
from starloom.operators.similarity import find_similar_pairs
from starloom.schema import UNKNOWN
from starloom.storage.scratch import checkpoint

MIN_PHONE_DIGITS = 7


def find_similar_names(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find customer pairs in the same city whose lowercased names are within `max_edits` edits."""
    match_columns = ("nombre", "ciudad", "pais")
    known_customers = customers.filter(
        " AND ".join(f"{name} NOT IN ('', '{UNKNOWN}')" for name in match_columns)
    )
    names = known_customers.select("cliente_id", *map(lower, match_columns)).toDF(
        "id", "text", "ciudad", "pais"
    )
    pairs = find_similar_pairs(names, ["ciudad", "pais"], max_edits)
    return pairs.toDF("cliente_a", "cliente_b", "edits")


def group_by_shared_phone(lines: DataFrame) -> DataFrame:
    """Group named customers in loadable lines into connected components by shared phone number.

    Phone numbers are compared by digits only. Short or all-zero values are ignored as placeholders.
    """
    is_valid_phone = f"length(digits) >= {MIN_PHONE_DIGITS} AND digits RLIKE '[1-9]'"
    has_name = f"customername NOT IN ('', '{UNKNOWN}') AS named"
    phones = checkpoint(
        with_customer_id(lines.select(*CUSTOMER_KEY_COLUMNS, "phone").distinct())
        .withColumn("digits", regexp_replace("phone", "[^0-9]+", ""))
        .selectExpr(
            "customer_id", has_name, f"IF({is_valid_phone}, digits, NULL) AS phone"
        )
    ).filter("named")
    components = find_connected_components(
        phones.filter("phone IS NOT NULL"), "customer_id", "phone"
    )
    group_sizes = components.groupBy(col("root").alias("group_id")).agg(
        (count("*") + 1).alias("size")
    )
    return (
        phones.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("group_id", coalesce("root", "customer_id"))
        .join(broadcast_if_small(group_sizes), "group_id", "left")
        .selectExpr("customer_id", "group_id", "nvl(size, 1) AS group_size")
    )
