"""Tests for the briefing metrics on long and short sales histories."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from starloom.plans.reports import sales_findings_story
from tests import plain
from tests.odd_rows import make_date_row
from tests.support import run_duckdb_query, write_tables

METRICS_SQL = """
    WITH dated AS (
        SELECT sales, max(anio * 12 + mes) OVER () - (anio * 12 + mes) AS age
        FROM fact_ventas JOIN dim_fecha USING (fecha_key)
    ),
    members AS (
        SELECT 'product' AS kind, productline AS id, productline AS name, sales
        FROM fact_ventas JOIN dim_producto USING (producto_key)
        UNION ALL SELECT 'country', country_normalized, country_normalized, sales
        FROM fact_ventas JOIN dim_pais_region USING (pais_key)
        UNION ALL SELECT 'customer', cliente_id, nombre, sales
        FROM fact_ventas JOIN dim_cliente USING (cliente_id)
    ),
    shares AS (
        SELECT kind, id, name, sum(sales) / sum(sum(sales)) OVER (PARTITION BY kind) AS share
        FROM members GROUP BY kind, id, name
        QUALIFY id != '-1' AND name NOT IN ('', 'UNKNOWN')
    )
    SELECT sum(sales)::DOUBLE AS sales,
           count(*) FILTER (status IN ('Cancelled', 'Returned')) / count(*) AS lost,
           (SELECT sum(sales) FILTER (age < 12) / sum(sales) FILTER (age BETWEEN 12 AND 23) - 1
            FROM dated) AS growth,
           (SELECT max(share) FROM shares WHERE kind = 'product') AS product,
           (SELECT max(share) FROM shares WHERE kind = 'country') AS country,
           (SELECT max(share) FROM shares WHERE kind = 'customer') AS customer
    FROM fact_ventas
"""


def test_briefing_has_expected_section_order_and_metrics(spark, odd, odd_folder):
    rows = sales_findings_story(spark, odd_folder).collect()
    assert [row.section for row in rows] == [
        "business",
        "business",
        "data_quality",
        "time",
        "product",
        "geography",
        "customers",
    ]
    assert all(row.finding and row.decision for row in rows)
    assert (
        f"{sum(fact['sales'] or 0 for fact in odd['fact_ventas']):,.2f}"
        in rows[0].finding
    )

    records = sorted(odd["raw_ventas"], key=lambda record: record["row_id"])
    valid_rate = sum(not line["unfit"] for line in plain.clean_lines(records)) / len(
        records
    )
    sales, cancel_return_rate, *other_metrics = run_duckdb_query(
        METRICS_SQL, odd_folder
    )[0].values()
    assert [row.figure for row in rows] == pytest.approx(
        [sales, cancel_return_rate, valid_rate, *other_metrics]
    )


@pytest.mark.parametrize(
    "months, growth, peak", [(12, 57 / 21 - 1, "December"), (1, 0, "January")]
)
def test_short_history_reports_growth_and_excludes_default_members_from_rankings(
    spark, tmp_path, months, growth, peak
):
    date_rows = [make_date_row(date(2024, month + 1, 1)) for month in range(months)]
    facts = [
        {"fecha_key": date_row["fecha_key"], "sales": Decimal(date_row["mes"] * factor)}
        | {"cliente_id": customer_id, "pais_key": factor, "producto_key": factor}
        for date_row in date_rows
        for customer_id, factor in (("-1", 9), ("7", 1))
    ]
    input_dir = write_tables(
        tmp_path,
        raw_ventas=[],
        fact_ventas=facts,
        dim_fecha=date_rows,
        dim_cliente=[("-1", "Nobody"), ("7", "Ana")],
        dim_pais_region=[(9, "UNKNOWN"), (1, "Norland")],
        dim_producto=[(9, "P9", "UNKNOWN"), (1, "P1", "Trains")],
    )
    findings = {
        row.section: row for row in sales_findings_story(spark, input_dir).collect()
    }
    assert (
        findings["time"].figure == pytest.approx(growth)
        and peak in findings["time"].decision
    )
    for section, name in {
        "product": "Trains",
        "geography": "Norland",
        "customers": "Ana",
    }.items():
        assert name in findings[section].decision and findings[
            section
        ].figure == pytest.approx(0.1)
