"""Data profiling for source feeds and quality audits for the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.cleaning.exports import get_loadable_lines
from starloom.cleaning.staging import typed_sales
from starloom.quality import (
    exports,
    identity,
    profiles,
    reconciliation,
    staging,
    stored,
)
from starloom.schema import EXPORT_COLUMNS
from starloom.sources.inputs import read_exports, read_staged, read_staging, read_star
from starloom.storage.outputs import Outputs
from starloom.storage.scratch import checkpoint


def _read_loadable_lines(spark: SparkSession, location: str) -> DataFrame:
    return get_loadable_lines(read_exports(spark, location))


def raw_quality_summary(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Overwrite `raw_summary` with raw row, column, null and duplicate counts and total sales."""
    summary = checkpoint(profiles.summarize_quality(read_exports(spark, location)))
    Outputs(spark, output).overwrite_csv("raw_summary", summary)
    return summary


def raw_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile missing values, padding, cardinality and length for each export column."""
    return profiles.profile_columns(read_exports(spark, location))


def raw_value_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return value counts for the business columns, without normalizing spelling."""
    return profiles.compute_value_shares(read_exports(spark, location))


def raw_numeric_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile numeric export columns, including exact quartiles, spread and parse failures."""
    return profiles.profile_numeric_columns(read_exports(spark, location))


def approx_frequent_values(
    spark: SparkSession, location: str, share: float = 0.01
) -> DataFrame:
    """Find the most frequent customers, products and cities using approximate counts."""
    return profiles.find_frequent_values(read_exports(spark, location), share=share)


def cleaning_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows dropped and values replaced during cleaning, per source file."""
    return exports.build_cleaning_funnel(read_exports(spark, location))


def load_gate_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count the cleaned lines that would violate each star schema constraint if loaded."""
    return exports.count_constraint_violations(read_exports(spark, location))


def rejected_lines(
    spark: SparkSession,
    location: str,
    warehouse: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write rejected records with their raw values and return the rejection reason for each."""
    facts = read_star(spark, warehouse or location).facts
    rejected = exports.find_rejected_records(read_exports(spark, location), facts)
    return (
        Outputs(spark, output)
        .overwrite_table("rejected_lines", rejected)
        .drop(*EXPORT_COLUMNS)
    )


def duplicate_line_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate order lines and flag those lost by keeping only the first record."""
    return exports.find_duplicate_lines(read_exports(spark, location))


def product_attribute_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Find products with conflicting attributes in the exports and flag the first version."""
    return exports.find_product_conflicts(read_exports(spark, location))


def late_arrival_profile(
    spark: SparkSession, location: str, late_after_days: int = 7
) -> DataFrame:
    """Profile the delay from order date to arrival, to help decide when a period is complete."""
    return exports.compute_arrival_delays(
        read_exports(spark, location), late_after_days
    )


def source_star_reconciliation(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Reconcile monthly line counts and sales between the source and the fact table."""
    star = read_star(spark, warehouse or location)
    return reconciliation.reconcile_by_month(
        _read_loadable_lines(spark, location), star
    )


def ignored_changes_audit(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Find updates to existing order lines, which an insert-only load ignores."""
    star = read_star(spark, warehouse or location)
    return reconciliation.find_ignored_changes(
        _read_loadable_lines(spark, location), star
    )


def incoming_distribution_drift(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Measure distribution drift between each month's incoming lines and the stored facts."""
    star = read_star(spark, warehouse or location)
    return reconciliation.compute_distribution_drift(
        _read_loadable_lines(spark, location), star
    )


def staged_batch_gate(spark: SparkSession, location: str) -> DataFrame:
    """Report validation failures that would abort a strict load of each staged batch."""
    return staging.batch_gate(read_staging(spark, location).typed())


def staged_orphan_keys(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Find customer and country keys in staged lines with no staged or stored dimension row yet."""
    star = read_star(spark, warehouse or location)
    return staging.orphan_keys(read_staging(spark, location).typed(), star)


def staged_match_rates(spark: SparkSession, location: str) -> DataFrame:
    """Report upstream lookup match rates and period/date consistency for each batch."""
    return staging.match_rates(typed_sales(read_staged(spark, location, "stg_ventas")))


def star_constraint_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count rows, constraint violations, orphan facts, unused dimension rows and default usage."""
    return stored.audit_constraints(read_star(spark, location))


def order_consistency_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find stored orders with missing lines, conflicting attributes or mismatched amounts."""
    return stored.find_inconsistent_orders(read_star(spark, location))


def price_outlier_lines(
    spark: SparkSession, location: str, factor: int = 3
) -> DataFrame:
    """Find facts priced far from their product's median, e.g. due to a misplaced decimal point."""
    return stored.find_price_outliers(read_star(spark, location), factor)


def stratified_audit_sample(
    spark: SparkSession,
    location: str,
    one_in: int = 100,
    at_least: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible sample of facts, stratified by country and deal size, with weights."""
    return stored.draw_audit_sample(read_star(spark, location), one_in, at_least, seed)


def similar_customer_names(
    spark: SparkSession, location: str, max_edits: int = 2
) -> DataFrame:
    """Find likely duplicate customers caused by typos or the two feeds' different ID schemes."""
    return identity.find_similar_names(read_star(spark, location).customers, max_edits)


def customer_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group export customer IDs that are transitively linked by shared phone numbers."""
    return identity.group_by_shared_phone(_read_loadable_lines(spark, location))
