"""Queries that validate the star schema's constraints, since Parquet tables enforce none."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starloom.operators.joins import broadcast_if_small
from starloom.operators.rows import union_all
from starloom.schema import Field, Table


def check_constraints(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return `filas` (row count), `repeated_keys`, `bad_rows` and `highest_key` per non-empty `tabla`.

    A row is bad if it has a null in a required field, an overlong string or a number out of range.
    """
    key_columns = [name for table in tables for name in table.natural_key]
    checked_rows = union_all(
        df.selectExpr(
            f"'{table.name}' AS tabla",
            *table.natural_key,
            f"{_row_violation_predicate(table)} AS bad",
            f"bigint({table.key if table.has_surrogate_key else 'NULL'}) AS surrogate",
        )
        for table, df in tables.items()
    )
    key_aggs = [
        "count(*) AS copies",
        "count_if(bad) AS bad",
        "max(surrogate) AS surrogate",
    ]
    table_aggs = [
        "sum(copies) AS filas",
        "sum(copies - 1) AS repeated_keys",
        "sum(bad) AS bad_rows",
        "max(surrogate) AS highest_key",
    ]
    key_stats = checked_rows.groupBy("tabla", *key_columns).agg(*map(expr, key_aggs))
    return key_stats.groupBy("tabla").agg(*map(expr, table_aggs))


def _row_violation_predicate(table: Table) -> str:
    return " OR ".join(
        predicate
        for field in table.fields
        for predicate in _field_violation_predicates(field)
    )


def _field_violation_predicates(field: Field) -> Iterator[str]:
    if field.required:
        yield f"{field.name} IS NULL"
    if field.max_length:
        yield field.too_long(field.name)
    if field.between:
        yield f"{field.name} NOT BETWEEN {field.between[0]} AND {field.between[1]}"


def check_references(
    facts: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """For each dimension as `tabla`: its `orphan_facts`, `unused_rows` and `default_facts`.

    Facts and members meet in one aggregation instead of a join for each dimension, so a key
    that most facts hold is one row per task. `default_facts` is null without a default member.
    """
    key_dfs = []
    for table, members in dimensions.items():
        key_exprs = (f"'{table.name}' AS tabla", table.key)
        default = table.default_member
        is_default = f"{table.natural_key[0]} <=> '{default}'" if default else "false"
        key_dfs += [
            facts.selectExpr(*key_exprs),
            members.selectExpr(*key_exprs, f"{is_default} AS is_default"),
        ]
    key_aggs = [
        "count_if(is_default IS NULL) AS facts",
        "bool_or(is_default) AS is_default",
    ]
    table_aggs = [
        "sum(IF(is_default IS NULL, facts, 0)) AS orphan_facts",
        "count_if(facts = 0) AS unused_rows",
        "sum(facts) FILTER (WHERE is_default) AS default_facts",
    ]
    grouped_by_key = union_all(key_dfs).groupBy(
        "tabla", *(table.key for table in dimensions)
    )
    return (
        grouped_by_key.agg(*map(expr, key_aggs))
        .groupBy("tabla")
        .agg(*map(expr, table_aggs))
    )


def orphan_facts(facts: DataFrame, dimensions: Mapping[Table, DataFrame]) -> DataFrame:
    """The `orphan_facts` of `check_references` alone, for few facts and large dimensions.

    The dimensions are searched for the distinct keys of the facts instead of being shuffled.
    """
    join_keys = ["tabla", "key"]
    map_entries = ", ".join(
        f"'{table.name}', string({table.key})" for table in dimensions
    )
    fact_keys = (
        facts.selectExpr(f"explode(map({map_entries})) AS (tabla, key)")
        .groupBy(join_keys)
        .count()
    )
    fact_keys = broadcast_if_small(fact_keys)
    dimension_keys = union_all(
        df.selectExpr(
            f"'{table.name}' AS tabla", f"string({table.key}) AS key", "0L AS count"
        )
        for table, df in dimensions.items()
    )
    orphan_counts = (
        dimension_keys.join(fact_keys, join_keys, "semi")
        .union(fact_keys)
        .groupBy(join_keys)
        .agg(F.min("count"))
    )
    return orphan_counts.groupBy("tabla").agg(F.sum("min(count)").alias("orphan_facts"))
