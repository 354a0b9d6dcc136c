"""Definitions of the two source feeds and the star schema, with constraints loads must satisfy."""

from __future__ import annotations

from dataclasses import dataclass

UNKNOWN = "UNKNOWN"
DEFAULT_CUSTOMER = "-1"
DEFAULT_COUNTRY = UNKNOWN
LOST_STATUSES = ("Cancelled", "Returned")

# Composite key of an order line, in every feed and in the fact table.
ORDER_LINE_KEY = ("ordernumber", "orderlinenumber")

# Non-key fact columns that describe an order line.
MEASURES = ("quantityordered", "priceeach", "sales", "status", "dealsize")

# Required and optional columns of a sales export.
REQUIRED_COLUMNS = (
    "ordernumber",
    "orderlinenumber",
    "orderdate",
    "quantityordered",
    "priceeach",
    "sales",
    "status",
    "productline",
    "msrp",
    "productcode",
    "customername",
    "city",
    "country",
    "dealsize",
)
OPTIONAL_COLUMNS = ("phone", "addressline1", "postalcode", "territory")
EXPORT_COLUMNS = REQUIRED_COLUMNS + OPTIONAL_COLUMNS

# The columns of the three staging files, in file order.
STAGING_COLUMNS = {
    "stg_clientes": ("cliente_id", "nombre", "ciudad", "pais"),
    "stg_regiones": (
        "country_normalized",
        "capital",
        "region",
        "subregion",
        "currency",
        "country_code2",
        "country_code3",
    ),
    "stg_ventas": (
        "ordernumber",
        "quantityordered",
        "priceeach",
        "orderlinenumber",
        "sales",
        "orderdate",
        "status",
        "qtr_id",
        "month_id",
        "year_id",
        "productline",
        "msrp",
        "productcode",
        "customername",
        "phone",
        "addressline1",
        "city",
        "postalcode",
        "country",
        "contactlastname",
        "contactfirstname",
        "dealsize",
        "country_normalized",
        "capital",
        "region",
        "subregion",
        "currency",
        "country_code2",
        "country_code3",
        "region_match",
        "cliente_id",
        "nombre",
        "ciudad",
        "pais",
        "pais_normalized",
        "cliente_match",
    ),
}


def build_string_schema(columns: tuple[str, ...]) -> str:
    """Build a DDL schema with every column typed as string."""
    return ", ".join(f"{name} string" for name in columns)


LANDING_SCHEMAS = {
    "raw_ventas": "row_id bigint, source_file string, received_at timestamp_ntz, "
    + build_string_schema(EXPORT_COLUMNS),
    "csv_files": "file_id bigint, run_id string, received_at timestamp_ntz, charset string, "
    "content binary",
    "stg_ventas": "row_id bigint, batch_no int, "
    + build_string_schema(STAGING_COLUMNS["stg_ventas"]),
    "stg_clientes": "batch_no int, "
    + build_string_schema(STAGING_COLUMNS["stg_clientes"]),
    "stg_regiones": "batch_no int, "
    + build_string_schema(STAGING_COLUMNS["stg_regiones"]),
}


@dataclass(frozen=True)
class Field:
    """A star schema column with its data type and constraints."""

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    between: tuple[int, int] | None = None

    def too_long(self, value_sql: str) -> str:
        """Return a SQL predicate testing whether `value_sql` exceeds `max_length` code points."""
        return f"length({value_sql}) > {self.max_length}"


@dataclass(frozen=True)
class Table:
    """A star schema table. The first field is the primary key; feeds identify rows by `natural_key`."""

    name: str
    natural_key: tuple[str, ...]
    fields: tuple[Field, ...]
    has_surrogate_key: bool = False
    default_member: str | None = None

    def __getitem__(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """The columns that are not part of the primary or natural key."""
        return [name for name in self.columns[1:] if name not in self.natural_key]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


DATES = Table(
    "dim_fecha",
    natural_key=("fecha",),
    fields=(
        Field("fecha_key", "bigint", required=True),
        Field("fecha", "date", required=True),
        Field("anio", "int", required=True),
        Field("trimestre", "int", required=True, between=(1, 4)),
        Field("mes", "int", required=True, between=(1, 12)),
        Field("nombre_mes", required=True, max_length=20),
        Field("dia", "int", required=True, between=(1, 31)),
        Field("dia_semana_num", "int", required=True, between=(1, 7)),
        Field("nombre_dia_semana", required=True, max_length=20),
    ),
)

PRODUCTS = Table(
    "dim_producto",
    natural_key=("productcode",),
    has_surrogate_key=True,
    fields=(
        Field("producto_key", "bigint", required=True),
        Field("productcode", required=True, max_length=50),
        Field("productline", max_length=100),
        Field("msrp", "decimal(12,2)"),
    ),
)

CUSTOMERS = Table(
    "dim_cliente",
    natural_key=("cliente_id",),
    default_member=DEFAULT_CUSTOMER,
    fields=(
        Field("cliente_id", required=True),
        Field("nombre", required=True, max_length=200),
        Field("ciudad", max_length=120),
        Field("pais", max_length=120),
    ),
)

COUNTRIES = Table(
    "dim_pais_region",
    natural_key=("country_normalized",),
    has_surrogate_key=True,
    default_member=DEFAULT_COUNTRY,
    fields=(
        Field("pais_key", "bigint", required=True),
        Field("country_normalized", required=True, max_length=120),
        Field("capital", max_length=120),
        Field("region", max_length=80),
        Field("subregion", max_length=120),
        Field("currency", max_length=120),
        Field("country_code2", max_length=2),
        Field("country_code3", max_length=3),
    ),
)

FACTS = Table(
    "fact_ventas",
    natural_key=ORDER_LINE_KEY,
    has_surrogate_key=True,
    fields=(
        Field("venta_key", "bigint", required=True),
        Field("ordernumber", "bigint", required=True),
        Field("orderlinenumber", "bigint", required=True),
        Field("fecha_key", "bigint", required=True),
        Field("producto_key", "bigint", required=True),
        Field("cliente_id", required=True),
        Field("pais_key", "bigint", required=True),
        Field("quantityordered", "int"),
        Field("priceeach", "decimal(12,2)"),
        Field("sales", "decimal(14,2)"),
        Field("status", max_length=50),
        Field("dealsize", max_length=30),
        # Only the staging feed supplies these three columns.
        Field("qtr_id", "int"),
        Field("month_id", "int"),
        Field("year_id", "int"),
    ),
)

DIMENSIONS = (DATES, PRODUCTS, CUSTOMERS, COUNTRIES)
STAR_TABLES = (*DIMENSIONS, FACTS)
