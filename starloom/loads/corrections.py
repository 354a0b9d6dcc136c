"""Loads that update existing facts: order line corrections and dimension member deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    struct,
    upper,
    when,
)

from starloom.cleaning.exports import (
    cast_records,
    with_customer_id,
    parse_line_key_and_date,
)
from starloom.functions.measures import cast_money_total, zero_if_null
from starloom.loads.exports import ROW_ORDER, STAR_COLUMN_MAPPING, insert_members
from starloom.loads.marts import CORRECTED_DAYS_TABLE, join_dimensions
from starloom.loads.members import find_conflicting_line_keys, insert_facts
from starloom.operators.columns import filter_without_pushdown
from starloom.operators.constraints import check_constraints
from starloom.operators.joins import (
    broadcast_if_small,
    prune_by_key_ranges,
    anti_join_keys,
)
from starloom.operators.rows import first_per_key, union_all
from starloom.operators.sieve import with_rare_matches
from starloom.schema import (
    COUNTRIES,
    CUSTOMERS,
    FACTS,
    MEASURES,
    ORDER_LINE_KEY,
    REQUIRED_COLUMNS,
    UNKNOWN,
    Table,
)
from starloom.storage.scratch import Scratch, checkpoint
from starloom.storage.warehouse import LoadTransaction, LoadRefused, Warehouse

_MERGED_TABLE = "merged_members"
_MERGED_SCHEMA = "tabla string, removed_key string, survivor_key string"


def merge_corrections(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Upsert the latest loadable record for each order line key and return all facts.

    Matched facts keep their keys and take the record's measures; unmatched records are inserted.
    Only files containing a changed fact are rewritten. Each fact is returned with its `stored_key`,
    the record's `row_id`, its `change` and its `sales_change`.

    Only records and facts with a conflicting order line key are shuffled for comparison.
    """
    valid_records = filter_without_pushdown(
        cast_records(records), "orderdate IS NOT NULL AND NOT unfit"
    )
    with Scratch(warehouse.spark) as scratch, warehouse.begin() as txn:
        conflict_filter = find_conflicting_line_keys(
            txn[FACTS], parse_line_key_and_date(records)
        )
        valid_records = scratch.table(
            conflict_filter.flag(valid_records.select("row_id", *REQUIRED_COLUMNS))
        )
        latest = checkpoint(
            first_per_key(
                valid_records.filter("caught"), ORDER_LINE_KEY, ["row_id DESC"]
            )
        )
        existing = prune_by_key_ranges(
            conflict_filter.caught(txn.located(FACTS)), ORDER_LINE_KEY, sought=latest
        ).select(
            *ORDER_LINE_KEY,
            "venta_key",
            "fecha_key",
            "file",
            struct(*MEASURES).alias("old"),
        )
        incoming = latest.select(
            *ORDER_LINE_KEY, "row_id", struct(*MEASURES).alias("new")
        )
        matches = checkpoint(
            existing.join(incoming.hint("merge"), list(ORDER_LINE_KEY))
        )
        _apply_corrections(txn, matches.filter("old != new"))
        retained_facts = txn[FACTS]
        unmatched = anti_join_keys(latest, matches.select(*ORDER_LINE_KEY))
        new_lines = with_customer_id(
            valid_records.filter("NOT caught").unionByName(unmatched)
        )
        insert_members(txn, new_lines)
        new_lines = new_lines.withColumnsRenamed(STAR_COLUMN_MAPPING)
        inserted_facts = insert_facts(txn, new_lines, ROW_ORDER, are_new=True)

    # The published table is `retained_facts` plus `inserted_facts`, whose files include `row_id`.
    comparisons = matches.select("venta_key", "row_id", "old", "new")
    facts = union_all(
        [with_rare_matches(retained_facts, comparisons, "venta_key"), inserted_facts]
    )
    is_new = expr("row_id IS NOT NULL AND old IS NULL")
    change_type = (
        when(is_new, "inserted")
        .when(expr("old != new"), "updated")
        .otherwise("unchanged")
    )
    sales_delta = when(
        isnotnull("row_id"), zero_if_null("sales") - zero_if_null("old.sales")
    )
    return facts.select(
        *ORDER_LINE_KEY,
        when(~is_new, col("venta_key")).alias("stored_key"),
        "row_id",
        "fecha_key",
        "cliente_id",
        *MEASURES,
        change_type.alias("change"),
        cast_money_total(sales_delta).alias("sales_change"),
    )


def _apply_corrections(txn: LoadTransaction, updates: DataFrame) -> None:
    """Rewrite affected fact files with the `new` measures and log the dates for summary refresh."""

    def update_measures(facts: DataFrame) -> DataFrame:
        measures = {
            name: expr(f"IF(new IS NULL, {name}, new.{name})") for name in MEASURES
        }
        df = with_rare_matches(facts, updates.select("venta_key", "new"), "venta_key")
        df = df.withColumns(measures)
        if (
            bad_rows := check_constraints({FACTS: df.filter("new IS NOT NULL")})
            .first()
            .bad_rows
        ):
            raise LoadRefused(f"{FACTS.name}: {bad_rows} bad_rows")
        return df

    if not updates.isEmpty():
        txn.rewrite(FACTS, updates, update_measures)
        corrected_days = updates.select(
            "fecha_key", lit(txn.draft.number + 1).alias("star_version")
        )
        txn.draft.append(CORRECTED_DAYS_TABLE, corrected_days.distinct())


def merge_duplicate_members(warehouse: Warehouse) -> DataFrame:
    """Deduplicate customers and countries case-insensitively and remap the facts' foreign keys.

    The two feeds name members differently, so one business may be stored twice. Among duplicate
    customers, a numeric staging ID takes precedence over a composite ID; among countries, the
    oldest survives. Default members and customers with an unknown name or location are never
    merged. Returns all facts with their members and flags showing which keys were remapped.
    """
    has_known_attributes = " AND ".join(
        f"upper({name}) NOT IN ('', '{UNKNOWN}')" for name in CUSTOMERS.attributes
    )
    with warehouse.begin() as txn:
        original_facts = txn[FACTS]
        customers = txn.located(CUSTOMERS).filter(has_known_attributes)
        countries = txn.located(COUNTRIES)
        duplicates = {
            CUSTOMERS: _find_duplicates(
                CUSTOMERS,
                customers,
                CUSTOMERS.attributes,
                r"cliente_id NOT RLIKE r'\A\d+\z'",
            ),
            COUNTRIES: _find_duplicates(
                COUNTRIES, countries, ["country_normalized"], "false"
            ),
        }
        if not all(members.isEmpty() for members in duplicates.values()):
            _remove_members(txn, duplicates)

    star = warehouse.star(txn.draft.number)
    old_keys = _find_referencing_facts(original_facts, duplicates).selectExpr(
        "venta_key", "cliente_id AS old_customer", "pais_key AS old_country"
    )
    facts = join_dimensions(
        star.facts.join(old_keys, "venta_key", "left"), star, *duplicates
    )
    return facts.selectExpr(
        "venta_key",
        "sales",
        "cliente_id",
        "nombre",
        "pais_key",
        "country_normalized",
        "(cliente_id != old_customer) IS TRUE AS customer_moved",
        "(pais_key != old_country) IS TRUE AS country_moved",
    )


def merged_members(warehouse: Warehouse) -> DataFrame:
    """Return every key removed by a merge, with its table and surviving key."""
    return warehouse.version().read(_MERGED_TABLE, _MERGED_SCHEMA)


def _find_duplicates(
    table: Table, members: DataFrame, match_columns: list[str], sort_expr: str
) -> DataFrame:
    """Return the key, `survivor` key and file of each duplicate member by `match_columns`."""
    candidates = members.filter(
        col(table.natural_key[0]) != table.default_member
    ).select(table.key, "file", array(*map(upper, match_columns)).alias("texts"))
    groups = candidates.groupBy("texts").agg(
        expr(f"min(struct({sort_expr}, {table.key})).{table.key} AS survivor"),
        count("*").alias("members"),
    )
    matches = candidates.join(broadcast_if_small(groups.filter("members > 1")), "texts")
    return broadcast_if_small(
        matches.filter(f"{table.key} != survivor").select(table.key, "survivor", "file")
    )


def _remap_to_survivors(
    facts: DataFrame, duplicates: dict[Table, DataFrame]
) -> DataFrame:
    for table, members in duplicates.items():
        survivors = members.selectExpr(table.key, f"survivor AS new_{table.key}")
        facts = facts.join(survivors, table.key, "left")
    return facts


def _find_referencing_facts(
    facts: DataFrame, duplicates: dict[Table, DataFrame]
) -> DataFrame:
    """Return the facts that reference a duplicate member."""
    needs_remap = " OR ".join(f"new_{table.key} IS NOT NULL" for table in duplicates)
    return _remap_to_survivors(facts, duplicates).filter(needs_remap)


def _remove_members(txn: LoadTransaction, duplicates: dict[Table, DataFrame]) -> None:
    # Record the high-water mark first so that deleted surrogate keys are never reused.
    txn.highest_key(COUNTRIES)
    remapped_keys = {
        table.key: coalesce(f"new_{table.key}", table.key) for table in duplicates
    }
    affected_facts = _find_referencing_facts(txn.located(FACTS), duplicates)
    txn.rewrite(
        FACTS,
        affected_facts,
        lambda facts: _remap_to_survivors(facts, duplicates).withColumns(remapped_keys),
    )
    for table, members in duplicates.items():
        txn.remove(table, members)
    if not _find_referencing_facts(txn[FACTS], duplicates).isEmpty():
        raise LoadRefused(f"{FACTS.name} would still point to a removed member")
    merge_logs = (
        members.selectExpr(
            f"'{table.name}' AS tabla",
            f"string({table.key}) AS removed_key",
            "string(survivor) AS survivor_key",
        )
        for table, members in duplicates.items()
    )
    txn.draft.append(_MERGED_TABLE, union_all(merge_logs))
