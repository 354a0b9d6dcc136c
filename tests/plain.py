"""Pure-Python, row-by-row reference implementation of the parsing and load rules for both feeds.

This module does not use Spark, so it can serve as an independent test oracle for the jobs.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from copy import deepcopy
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

from starloom.functions.export_text import MISSING_MARKERS
from starloom.schema import STAR_TABLES

WHITESPACE_CHARS = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
MAX_TEXT_LENGTHS = {
    "status": 50,
    "productline": 100,
    "productcode": 50,
    "customername": 200,
    "city": 120,
    "country": 120,
    "dealsize": 30,
}
MONEY_DIGITS = {"priceeach": 10, "sales": 12, "msrp": 10}
MEASURES = ("quantityordered", "priceeach", "sales", "status", "dealsize")


def present(text):
    return None if text in MISSING_MARKERS else text


def key(text):
    match = re.fullmatch(
        r"([+-]?[0-9]{1,18})(\.0+)?", (text or "").strip(WHITESPACE_CHARS)
    )
    return int(match[1]) if match else None


def parse_exact_number(text):
    """Parse text as an exact Decimal of any magnitude, or return None if it is not numeric."""
    text = (text or "").strip(WHITESPACE_CHARS)
    pattern = r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)"
    return (
        Decimal(text) if re.fullmatch(pattern, text, re.ASCII | re.IGNORECASE) else None
    )


def number(text):
    value = parse_exact_number(text)
    return value if value is not None and value.copy_abs() < 10**15 else None


def round_to_cents(value, max_integer_digits):
    """Round an amount to cents, or return None if it overflows `max_integer_digits`."""
    if value is None or value.copy_abs() >= 10**15:
        return None
    rounded = value.quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**max_integer_digits else None


def parse_timestamp(text):
    text = (text or "").strip(WHITESPACE_CHARS)
    if match := re.fullmatch(
        r"(\d\d?)/(\d\d?)/(\d{4})(?: (\d\d?):(\d\d))?", text, re.ASCII
    ):
        month, day, year, *time_parts = match.groups(0)
    elif match := re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)(?:[ T](\d\d):(\d\d):(\d\d))?", text, re.A
    ):
        year, month, day, *time_parts = match.groups(0)
    else:
        return None
    try:
        value = datetime(*map(int, (year, month, day, *time_parts)))
    except ValueError:
        return None
    return value if 1900 <= value.year <= 2199 else None


def typed(record):
    """Cast an export record to star schema types, setting `unfit` if it fails validation."""
    line = dict(record, orderdate=parse_timestamp(record.get("orderdate")))
    line |= {name: key(record.get(name)) for name in ("ordernumber", "orderlinenumber")}
    quantity = parse_exact_number(record.get("quantityordered")) or 0
    line["quantityordered"] = int(quantity) if -(2**31) - 1 < quantity < 2**31 else None
    for name, digits in MONEY_DIGITS.items():
        line[name] = round_to_cents(
            parse_exact_number(record.get(name)) or Decimal(0), digits
        )
    for name in MAX_TEXT_LENGTHS:
        text = present(record.get(name))
        line[name] = "UNKNOWN" if text is None else text.strip(WHITESPACE_CHARS)
    required_columns = (
        "ordernumber",
        "orderlinenumber",
        "quantityordered",
        *MONEY_DIGITS,
    )
    too_long = any(len(line[name]) > limit for name, limit in MAX_TEXT_LENGTHS.items())
    line["unfit"] = too_long or any(line[name] is None for name in required_columns)
    return line


def clean_lines(records):
    first_line_by_key = {}
    for line in map(typed, records):
        line["customer_id"] = (
            f"{line['customername']}|{line['city']}|{line['country']}".upper()
        )
        first_line_by_key.setdefault(
            (line["ordernumber"], line["orderlinenumber"]), line
        )
    return [line for line in first_line_by_key.values() if line["orderdate"]]


class File(NamedTuple):
    problem: str | None
    header: tuple = ()
    fields: tuple = ()

    @property
    def records(self):
        return [
            dict.fromkeys(self.header) | dict(zip(self.header, row))
            for row in self.fields
        ]


def _parse_csv_records(text):
    """Parse CSV text character by character, returning None on an unterminated quote."""
    rows, row, state = [], [], "start"
    for index, char in enumerate(text + "\n"):
        if state == "quoted":
            row[-1] += char.strip('"')
            state = "closed" if char == '"' else state
        elif char == "\n":
            rows = rows + [row] if row else rows
            row = []
            state = "start"
        elif text[index : index + 2] != "\r\n":
            row = row or [""]
            if char == ",":
                row, state = [*row, ""], "start"
            elif char == '"' and state != "plain":
                row[-1] += char if state == "closed" else ""
                state = "quoted"
            else:
                row[-1] += char
                state = "plain"
    return None if state == "quoted" else rows


def read_file(file_row):
    if file_row["charset"] not in ("utf-8", "latin-1"):
        return File("charset")
    try:
        rows = _parse_csv_records(
            file_row["content"].removeprefix(BOM_UTF8).decode(file_row["charset"])
        )
    except UnicodeDecodeError:
        return File("charset")
    if not rows:
        return File("open_quote" if rows is None else "no_header")
    header = tuple(name.strip(WHITESPACE_CHARS).lower() for name in rows[0])
    if len(set(header)) < len(header):
        return File("repeated_name")
    if max(map(len, rows)) > len(header):
        return File("long_record")
    return File(None, header, tuple(rows[1:]))


class Refused(Exception):
    """Raised when a staging batch fails validation and cannot be loaded."""


def _require(condition):
    if not condition:
        raise Refused


def _validate_staging_row(row, **max_lengths):
    """Return a staging row's trimmed, non-blank string fields, enforcing `max_lengths`."""
    string_fields = {name: text for name, text in row.items() if isinstance(text, str)}
    row = {
        name: text.strip(" ") for name, text in string_fields.items() if text.strip(" ")
    }
    _require(
        all(len(row.get(name, "")) <= limit for name, limit in max_lengths.items())
    )
    return row


def _parse_integer(text, bits=64):
    _require(re.fullmatch("[+-]?[0-9]{1,18}", text))
    _require(-(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1))
    return int(text)


def _parse_staging_line(row):
    line = _validate_staging_row(
        row, status=50, dealsize=30, productcode=50, productline=100
    )
    for name, text in line.items():
        if name in ("ordernumber", "orderlinenumber"):
            line[name] = _parse_integer(text)
        elif name in ("quantityordered", "qtr_id", "month_id", "year_id"):
            line[name] = _parse_integer(text, 32)
        elif name in MONEY_DIGITS:
            line[name] = round_to_cents(number(text), MONEY_DIGITS[name])
            _require(line[name] is not None and text == text.strip(WHITESPACE_CHARS))
        elif name == "orderdate":
            line[name] = parse_timestamp(text)
            _require(
                line[name] and "/" in text and text == text.strip(WHITESPACE_CHARS)
            )
    unmatched = row.get("cliente_id") is None
    line["cliente_id"] = (
        "-1" if unmatched else str(_parse_integer(line.get("cliente_id", "")))
    )
    return line


class StarSchema:
    """In-memory star schema that stores the five tables as dicts keyed by natural key.

    New fact rows also reference their dimension rows by natural key.
    """

    def __init__(self, tables):
        self.tables = {
            table.name: {
                tuple(row[name] for name in table.natural_key): row
                for row in tables.get(table.name, [])
            }
            for table in STAR_TABLES
        }

    def _insert(self, table_name, *natural_key, **row):
        return self.tables[table_name].setdefault(natural_key, row)

    def _insert_fact(self, line, **attributes):
        fact_key = {name: line[name] for name in ("ordernumber", "orderlinenumber")}
        attributes |= {name: line.get(name) for name in (*MEASURES, "productcode")}
        date_key = int(line["orderdate"].strftime("%Y%m%d"))
        self._insert(
            "fact_ventas",
            *fact_key.values(),
            **fact_key,
            **attributes,
            fecha_key=date_key,
        )

    def new_facts(self):
        return [
            fact
            for fact in self.tables["fact_ventas"].values()
            if "venta_key" not in fact
        ]

    def load_file(self, file_row):
        """Load one file and return its run log entry."""
        file = read_file(file_row)
        lines = clean_lines(file.records)
        initial_fact_count = len(self.tables["fact_ventas"])
        outcome = "refused" if any(line["unfit"] for line in lines) else "loaded"
        for line in lines if outcome == "loaded" else []:
            self._insert("dim_fecha", line["orderdate"].date())
            self._insert("dim_pais_region", line["country"])
            product = self._insert(
                "dim_producto",
                line["productcode"],
                productline=line["productline"],
                msrp=line["msrp"],
            )
            customer = self._insert(
                "dim_cliente", line["customer_id"], nombre=line["customername"]
            )
            self._insert_fact(
                line,
                file_id=file_row["file_id"],
                cliente_id=line["customer_id"],
                nombre=customer["nombre"],
                country_normalized=line["country"],
                productline=product["productline"],
                msrp=product["msrp"],
            )
        return {
            "file_id": file_row["file_id"],
            "run_folder": "tmp/" + re.sub("[:+]", "-", file_row["run_id"]),
            "outcome": "unreadable" if file.problem else outcome if lines else "empty",
            "extracted": None if file.problem else len(file.fields),
            "cleaned": None if file.problem else len(lines),
            "facts_added": len(self.tables["fact_ventas"]) - initial_fact_count,
        }

    def load_files(self, file_rows):
        return [
            self.load_file(file_row)
            for file_row in sorted(file_rows, key=lambda f: f["file_id"])
        ]

    def load_batch(self, staging_tables, batch_no):
        """Load one staging batch in strict mode. Return True if loaded, False if rolled back."""
        snapshot = deepcopy(self.tables)
        table_names = ("stg_clientes", "stg_regiones", "stg_ventas")
        try:
            self._apply(
                *(
                    [r for r in staging_tables[n] if r["batch_no"] == batch_no]
                    for n in table_names
                )
            )
        except Refused:
            self.tables = snapshot
            return False
        return True

    def _upsert(self, table_name, key_column, rows):
        _require(len({row[key_column] for row in rows}) == len(rows))
        self.tables[table_name] |= {(row[key_column],): row for row in rows}

    def _apply(self, customers, countries, sales):
        customers = [
            _validate_staging_row(row, nombre=200, ciudad=120, pais=120)
            for row in customers
            if "cliente_id" in _validate_staging_row(row)
        ]
        for customer in customers:
            _require("nombre" in customer)
            customer["cliente_id"] = str(_parse_integer(customer["cliente_id"]))
        max_lengths = dict.fromkeys(
            ("country_normalized", "capital", "subregion", "currency"), 120
        )
        countries = [
            _validate_staging_row(
                row, region=80, country_code2=2, country_code3=3, **max_lengths
            )
            for row in countries
            if "country_normalized" in _validate_staging_row(row)
        ]
        lines = [
            _parse_staging_line(row)
            for row in sorted(sales, key=lambda row: row["row_id"])
        ]
        columns = ("productcode", "productline", "msrp")
        products = {
            tuple(map(line.get, columns)) for line in lines if "productcode" in line
        }
        self._upsert("dim_cliente", "cliente_id", customers)
        self._upsert("dim_pais_region", "country_normalized", countries)
        self._upsert(
            "dim_producto", "productcode", [dict(zip(columns, row)) for row in products]
        )
        country_dim = self.tables["dim_pais_region"]
        _require(("UNKNOWN",) in country_dim)
        for line in lines:
            if "orderdate" in line:
                self._insert("dim_fecha", line["orderdate"].date())
            if {
                "ordernumber",
                "orderlinenumber",
                "orderdate",
                "productcode",
            } <= line.keys():
                country = line.get("country_normalized")
                attributes = {
                    n: line.get(n)
                    for n in ("cliente_id", "qtr_id", "month_id", "year_id")
                }
                attributes["country_normalized"] = (
                    country if (country,) in country_dim else "UNKNOWN"
                )
                self._insert_fact(line, **attributes)
        _require(
            all(
                (f["cliente_id"],) in self.tables["dim_cliente"]
                for f in self.new_facts()
            )
        )
