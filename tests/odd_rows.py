"""Small test tables covering edge cases in the source feeds and the stored star schema.

All names, phone numbers and corrupted values are synthetic test data.
"""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from starloom.schema import EXPORT_COLUMNS, REQUIRED_COLUMNS

INGESTED_AT = datetime(2025, 8, 25, 23, 30)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    " NA",
    "null",
    "\tTab\u00a0",
    "UNKNOWN",
    'a "b", c\nd\\',
    "😀é",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "n/a",
    " 5 ",
    "1e3",
    "+7",
    ".5",
    "-2.9",
    "1.005",
    "1,234",
    "$5",
    "5d",
]
OVERFLOW_NUMBERS = ["inf", "-Infinity", "1e15", "999999999999.995"]
EDGE_CASE_DATES = [
    None,
    "",
    "soon",
    "2/30/2025",
    "13/1/2025",
    "1/1/1899",
    "2025-9-7",
    "1/2/2025 25:00",
]
CUSTOMER_NAMES = [
    "Acme Toys",
    "ACME TOYS",
    "Acme Toy",
    "Akme Toyz",
    "Große Straße",
    "GROSSE STRASSE",
    "Zoë",
]
CITIES = ["Lund", "LUND", "São Roque"]
COUNTRIES = ["Norland", "NORLAND", "Côte Verte", "Sudia"]
PRODUCT_LINES = ["Trains", "Bed, Bath", "Ships"]
STATUSES = ["Delivered", "Delivered", "Open", "Cancelled", "Returned"]
DEAL_SIZES = ["Small", "Medium", "Large"]


def export_record(order: object = 1, line: object = 1, **changes: object) -> dict:
    """Build a valid export record, with optional field overrides."""
    default_values = (
        str(order),
        str(line),
        "2/24/2025 0:00",
        "3",
        "10.50",
        "31.50",
        "Open",
        "Trains",
        "12",
        "P1",
        "Acme Toys",
        "Lund",
        "Norland",
        "Small",
    )
    return dict(zip(REQUIRED_COLUMNS, default_values)) | changes


def make_raw_rows(records: list[dict], first_row_id: int = 1) -> list[dict]:
    """Build `raw_ventas` rows by adding ingestion metadata to export records."""
    return [
        {"row_id": row_id, "source_file": "a.csv", "received_at": INGESTED_AT} | record
        for row_id, record in enumerate(records, first_row_id)
    ]


def to_csv_text(
    records: list[dict], columns=REQUIRED_COLUMNS, **csv_options: object
) -> str:
    """Serialize export records to CSV text with a header row."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **csv_options)
    writer.writerow(f" {name.upper()}" for name in columns)
    writer.writerows([record.get(name) for name in columns] for record in records)
    return buffer.getvalue()


def make_csv_file_row(
    file_id: int, content: str | bytes, charset: str = "utf-8"
) -> dict:
    """Build a `csv_files` row."""
    return {
        "file_id": file_id,
        "run_id": f"run{file_id}T10:00+01:00",
        "received_at": INGESTED_AT,
        "charset": charset,
        "content": (
            content
            if isinstance(content, bytes)
            else content.encode(charset, "replace")
        ),
    }


def make_staging_row(
    row_id: int, batch_no: int, order: object, **changes: object
) -> dict:
    """Build a valid `stg_ventas` row, with optional field overrides."""
    lookup_keys = {"cliente_id": "1", "country_normalized": "Norland"}
    flags = {"region_match": "True", "cliente_match": "True"}
    period = {"qtr_id": "1", "month_id": "2", "year_id": "2025"}
    row = export_record(
        order, row_id=row_id, batch_no=batch_no, **lookup_keys, **flags, **period
    )
    return row | changes


class _RandomDataGenerator(Random):
    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.12
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def text(self, valid_values: list[str]) -> object:
        return self.mostly(self.choice(valid_values), EDGE_CASE_TEXTS)

    def money(self) -> Decimal:
        return Decimal(self.randint(100, 9000)).scaleb(-2)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all ten input tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    return (
        _generate_raw_tables(rng)
        | _generate_staging_tables(rng)
        | _generate_star_tables(rng)
    )


def _generate_record(rng: _RandomDataGenerator, unfit: float) -> dict:
    order_date = rng.choice([date(2023, 7, 1), date(2025, 9, 1)]) + timedelta(
        rng.randrange(40)
    )
    us_date = f"{order_date.month}/{order_date.day}/{order_date.year}"
    date_strings = [
        us_date,
        f" {us_date} 0:00",
        f"{order_date}",
        f"{order_date}T23:59:59",
    ]
    order_number = rng.choice(["{}", "{}", "00{}", " {}.0"]).format(
        rng.randint(100, 170)
    )
    record = {
        "ordernumber": rng.mostly(order_number, [None, "x", "1.5", "1" * 19], unfit),
        "orderlinenumber": rng.mostly(str(rng.randint(1, 6)), ["", "1e0"], unfit),
        "orderdate": rng.mostly(rng.choice(date_strings), EDGE_CASE_DATES),
        "productcode": rng.text([f"P{code}" for code in range(16)]),
        "phone": rng.mostly(
            f"+0 555-01{rng.randrange(99):02}", ["000-0000", "555", None], 0.7
        ),
    }
    for column in ("quantityordered", "priceeach", "sales", "msrp"):
        record[column] = rng.mostly(
            rng.mostly(str(rng.money()), EDGE_CASE_NUMBERS), OVERFLOW_NUMBERS, unfit
        )
    choices_by_column = {
        "status": STATUSES,
        "productline": PRODUCT_LINES,
        "customername": CUSTOMER_NAMES,
        "city": CITIES,
        "country": COUNTRIES,
        "dealsize": DEAL_SIZES,
        "territory": ["NA", "EMEA"],
    }
    for column, choices in choices_by_column.items():
        record[column] = rng.mostly(
            rng.text(choices), ["é" * 30, "é" * 31, "é" * 201], unfit
        )
    return record


def _generate_raw_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    records = [_generate_record(rng, unfit=0.02) for _ in range(400)]
    raw_rows = make_raw_rows(records + records[:20], first_row_id=-5)
    for index, row in enumerate(raw_rows):
        row |= {
            "source_file": f"{index // 70}.csv",
            "received_at": INGESTED_AT + timedelta(index // 9),
        }
    contents = [
        (b"", "utf-8"),
        (b"\r\n\n", "utf-8"),
        (b"sales\n\xff", "utf-8"),
        (b"sales\n1", "utf-16"),
        ('sales\n"1', "utf-8"),
        ("Sales, sales\n1,2", "utf-8"),
        ("sales\n1,2", "utf-8"),
        (to_csv_text([]), "latin-1"),
        ('\ufeff"Sales",x,country\n\n5\n"5"\r\n7,"",NA', "utf-8"),
    ]
    for _ in range(14):
        records = [
            _generate_record(rng, unfit=0.002) for _ in range(rng.randint(1, 25))
        ]
        csv_text = to_csv_text(
            records + records[:1],
            rng.sample(EXPORT_COLUMNS, 17),
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator=rng.choice(["\n", "\r\n"]),
        )
        contents.append((csv_text, rng.choice(["utf-8", "latin-1"])))
    files = [
        make_csv_file_row(3 * index, *file)
        for index, file in enumerate(contents + contents[-2:])
    ]
    return {
        "raw_ventas": rng.sample(raw_rows, len(raw_rows)),
        "csv_files": rng.sample(files, len(files)),
    }


def _generate_staging_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    """Generate six staging batches.

    Batches 1 and 6 are valid, 2 has invalid values, 3 has duplicate keys, 4 references an
    unknown customer and 5 has no sales.
    """
    customers = [
        {
            "batch_no": batch_no,
            "cliente_id": rng.choice(["{}", " +0{}"]).format(customer_id),
            "nombre": rng.choice(CUSTOMER_NAMES),
            "ciudad": rng.text(CITIES),
            "pais": rng.text(COUNTRIES),
        }
        for batch_no in range(1, 7)
        for customer_id in range(batch_no, batch_no + 8)
    ]
    customers += [
        {"batch_no": batch_no, "cliente_id": customer_id, "nombre": name}
        for batch_no, customer_id, name in [
            (1, "  ", "x" * 300),
            (1, None, None),
            (2, "7x", "Bad"),
            (2, "70", " "),
            (2, "71", "é" * 201),
            (3, "03", "Twice"),
            (3, "72", "Same"),
            (3, "72", "Same"),
        ]
    ]
    countries = [
        {
            "batch_no": batch_no,
            "country_normalized": f" {name}",
            "capital": rng.text(CITIES),
            "region": rng.text(["North", "South"]),
            "currency": "Crown",
            "country_code2": "XX",
        }
        for batch_no in (1, 2, 3, 5)
        for name in rng.sample([*COUNTRIES, "Estmark"], 3)
    ]
    countries += [
        {"batch_no": 1, "country_normalized": "", "country_code2": "skipped"},
        {"batch_no": 2, "country_normalized": "Longland", "country_code2": "XXX"},
        countries[6],
    ]
    sales = []
    for row_id in rng.sample(range(1000), 200):
        batch_no, product_id = rng.choice([1, 2, 3, 4, 6]), rng.randrange(8, 20)
        row = make_staging_row(
            row_id,
            batch_no,
            rng.mostly(rng.randint(110, 160), ["", " +120 "]),
            orderlinenumber=str(rng.randint(1, 3)),
            orderdate=rng.mostly(
                f"{rng.randint(1, 3)}/{rng.randint(1, 9)}/2025", [None, " "]
            ),
            productcode=rng.mostly(f"P{product_id}", [None, " "]),
            msrp=rng.choice(
                [f"{product_id}.{batch_no}", f" {product_id}.{batch_no}01"]
            ),
            sales=rng.mostly(str(rng.money()), [None, "", "-1.005", "1e2"]),
            status=rng.text(STATUSES),
            cliente_id=rng.mostly(str(rng.randint(1, 8)), [None, " +07"]),
            country_normalized=rng.text([*COUNTRIES, "Estmark", "Nowhere"]),
            region_match=rng.text(["True", " TRUE", "False"]),
        )
        if batch_no == 2:
            column = rng.choice(
                ["cliente_id", "sales", "orderdate", "qtr_id", "dealsize"]
            )
            row[column] = rng.choice(
                [" ", "\t5", "5.0", "2147483648", "2025-01-02", "é" * 31]
            )
        if batch_no == 3:
            row["productline"] = rng.text(PRODUCT_LINES)
        if batch_no == 4:
            row["cliente_id"] = rng.mostly("1", ["13", "99"], 0.3)
        sales.append(row)
    return {"stg_clientes": customers, "stg_regiones": countries, "stg_ventas": sales}


def make_date_row(day: date) -> dict:
    """Build a date dimension row."""
    return {
        "fecha_key": int(f"{day:%Y%m%d}"),
        "fecha": day,
        "anio": day.year,
        "trimestre": (day.month + 2) // 3,
        "mes": day.month,
        "nombre_mes": f"{day:%B}",
        "dia": day.day,
        "dia_semana_num": day.isoweekday(),
        "nombre_dia_semana": f"{day:%A}",
    }


def _generate_star_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    """Generate the star schema tables.

    Includes nulls, months without sales, oversized strings, unreferenced dimension rows and
    orphan facts.
    """
    dates = [
        make_date_row(date(2022, 11, 1) + timedelta(11 * step)) for step in range(70)
    ]
    products = [
        {
            "producto_key": 2 * code,
            "productcode": f"P{code}",
            "productline": rng.text(PRODUCT_LINES),
            "msrp": rng.mostly(rng.money(), [None, Decimal(0)]),
        }
        for code in range(12)
    ]
    products[1]["productline"], products[2]["productline"] = None, "x" * 101
    customer_ids = [
        "-1",
        "1",
        "2",
        "3",
        "",
        "ACME TOYS|LUND|NORLAND",
        *(f"C{n}" for n in range(30)),
    ]
    customers = [
        {
            "cliente_id": id_,
            "nombre": rng.text(CUSTOMER_NAMES) or "",
            "ciudad": rng.text(CITIES),
            "pais": rng.text(COUNTRIES[:2]),
        }
        for id_ in customer_ids
    ]
    countries = [
        {
            "pais_key": key,
            "country_normalized": name,
            "region": region,
            "subregion": subregion,
        }
        for key, name, region, subregion in [
            (1, "UNKNOWN", "UNKNOWN", "UNKNOWN"),
            (3, "Norland", "North", "Far"),
            (4, "NORLAND", "North", None),
            (7, "", None, None),
            (8, "Unused", "South", "Near"),
        ]
    ]
    sales_date_keys = [
        date_row["fecha_key"] for date_row in dates if date_row["mes"] not in (2, 3)
    ]
    facts = []
    for order_number in range(1, 126):
        date_key = rng.choice(sales_date_keys)
        customer_id = rng.mostly(rng.choice(customer_ids[:30]), ["1"], 0.3)
        country_key = rng.choice([1, 3, 3, 4, 7])
        for line_number in rng.sample(range(-1, 9), rng.randint(1, 7)):
            price = rng.mostly(rng.money(), [None, Decimal(0), Decimal(9000)])
            facts.append(
                {
                    "venta_key": 3 * len(facts),
                    "ordernumber": order_number,
                    "orderlinenumber": line_number,
                    "fecha_key": rng.mostly(
                        date_key, [19990101, sales_date_keys[0]], 0.05
                    ),
                    "producto_key": rng.mostly(2 * rng.randrange(8), [16, 23], 0.05),
                    "cliente_id": rng.mostly(customer_id, ["stranger", "-1"], 0.05),
                    "pais_key": rng.mostly(country_key, [3, 9], 0.05),
                    "quantityordered": rng.mostly(2, [None, 0, -2, 2**31 - 1]),
                    "priceeach": price,
                    "sales": rng.mostly(price and 2 * price, [None, Decimal("-10.01")]),
                    "status": rng.text(STATUSES),
                    "dealsize": rng.text(DEAL_SIZES),
                }
            )
    return {
        "dim_fecha": dates,
        "dim_producto": products,
        "dim_cliente": customers,
        "dim_pais_region": countries,
        "fact_ventas": facts,
    }
