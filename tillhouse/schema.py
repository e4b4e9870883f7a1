"""Warehouse schema definitions: landing columns, star schema tables, keys and string widths."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

AMOUNT_TYPE = "decimal(10,2)"
RATING_TYPE = "decimal(3,2)"
TOTAL_TYPE = "decimal(20,2)"

# Columns of a raw sales record, in point-of-sale export order.
LANDING_COLUMNS = tuple("""
    id
    customer_first_name customer_last_name customer_age customer_email customer_country
    customer_postal_code customer_pet_type customer_pet_name customer_pet_breed
    seller_first_name seller_last_name seller_email seller_country seller_postal_code
    product_name product_category product_price product_quantity
    sale_date sale_customer_id sale_seller_id sale_product_id sale_quantity sale_total_price
    store_name store_location store_city store_state store_country store_phone store_email
    pet_category product_weight product_color product_size product_brand product_material
    product_description product_rating product_reviews product_release_date product_expiry_date
    supplier_name supplier_contact supplier_email supplier_phone supplier_address supplier_city
    supplier_country
    """.split())

LANDING_TABLE = "raw_sales"
RECORD_SCHEMA = ", ".join(f"{name} string" for name in LANDING_COLUMNS)
LOAD_METADATA_SCHEMA = "load_id bigint, loaded_at timestamp_ntz"
LANDING_SCHEMA = f"{RECORD_SCHEMA}, {LOAD_METADATA_SCHEMA}"

# Column widths for the database landing table. The product description is unbounded.
_SHORT_TEXT_COLUMNS = """
    customer_age product_price product_quantity product_weight product_rating product_reviews
    product_release_date product_expiry_date
""".split()
LANDING_WIDTHS = {
    name: 50 if name in _SHORT_TEXT_COLUMNS or name.startswith("sale_") else 255
    for name in LANDING_COLUMNS
    if name != "product_description"
}

# Holds the load metadata of rows purged from the landing table.
JOURNAL_TABLE = "load_journal"

ARCHIVE_TABLE = "csv_files"
ARCHIVE_SCHEMA = (
    "file_id bigint, file_name string, arrived_at timestamp_ntz, csv_text string"
)


class Field(NamedTuple):
    """A star schema column, its source column in the typed sales, and its width if it is a string."""

    name: str
    source: str
    type: str = "string"
    width: int | None = None


@dataclass(frozen=True, eq=False)
class Table:
    """A fact or dimension table in the star schema.

    `name` is used during the build and `stored_name` in warehouse exports.
    Rows are identified by `natural_key`, using null-safe equality. A sale whose `required`
    source column is null produces no row in the table. `unique` declares the natural key as a
    unique constraint. The table has a foreign key to the `key` of each of its `parents`.
    """

    name: str
    stored_name: str
    key: str
    fields: tuple[Field, ...]
    natural_key: tuple[str, ...] = ()
    required: str | None = None
    unique: bool = False
    parents: tuple[Table, ...] = ()

    def __repr__(self) -> str:
        return self.name

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column name to declared type, with the primary key first."""
        return (
            {self.key: "bigint"}
            | {field.name: field.type for field in self.fields}
            | {parent.key: "bigint" for parent in self.parents}
        )

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.types.items()
        )

    @property
    def sources(self) -> dict[str, str]:
        """Mapping of attribute name to its source column in the typed sales."""
        return {field.name: field.source for field in self.fields}

    @property
    def source_key(self) -> list[str]:
        """The source column names of the natural key in the typed sales."""
        return [self.sources[name] for name in self.natural_key]


_CUSTOMER_FIELDS = (
    Field("first_name", "customer_first_name", width=50),
    Field("last_name", "customer_last_name", width=50),
    Field("age", "customer_age", "int"),
    Field("email", "customer_email", width=100),
    Field("country", "customer_country", width=50),
    Field("postal_code", "customer_postal_code", width=20),
    Field("pet_type", "customer_pet_type", width=20),
    Field("pet_name", "customer_pet_name", width=50),
    Field("pet_breed", "customer_pet_breed", width=50),
)

CUSTOMER = Table(
    "dim_customer",
    "wh_customer",
    "customer_id",
    _CUSTOMER_FIELDS,
    natural_key=tuple(field.name for field in _CUSTOMER_FIELDS),
)

# Source columns that identify a customer. The other five distinguish variants of that customer.
CUSTOMER_MATCH_COLUMNS = (
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_age",
)

SELLER = Table(
    "dim_seller",
    "wh_seller",
    "seller_id",
    (
        Field("first_name", "seller_first_name", width=50),
        Field("last_name", "seller_last_name", width=50),
        Field("email", "seller_email", width=100),
        Field("country", "seller_country", width=50),
        Field("postal_code", "seller_postal_code", width=20),
    ),
    natural_key=("email",),
)

SUPPLIER = Table(
    "dim_supplier",
    "wh_supplier",
    "supplier_id",
    (
        Field("name", "supplier_name", width=100),
        Field("contact_person", "supplier_contact", width=100),
        Field("email", "supplier_email", width=100),
        Field("phone", "supplier_phone", width=20),
        Field("address", "supplier_address", width=255),
        Field("city", "supplier_city", width=100),
        Field("country", "supplier_country", width=50),
    ),
    natural_key=("name",),
)

LOCATION = Table(
    "dim_location",
    "wh_location",
    "location_id",
    (
        Field("store_city", "store_city", width=100),
        Field("store_state", "store_state", width=50),
        Field("store_country", "store_country", width=50),
    ),
    natural_key=("store_city", "store_state", "store_country"),
    required="store_city",
    unique=True,
)

STORE = Table(
    "dim_store",
    "wh_store",
    "store_id",
    (
        Field("store_name", "store_name", width=100),
        Field("store_address", "store_location", width=255),
        Field("store_phone", "store_phone", width=20),
        Field("store_email", "store_email", width=100),
    ),
    natural_key=("store_name", "store_address"),
    required="store_name",
    unique=True,
    parents=(LOCATION,),
)

BRAND = Table(
    "dim_brand",
    "wh_brand",
    "brand_id",
    (Field("brand_name", "product_brand", width=100),),
    natural_key=("brand_name",),
    required="product_brand",
    unique=True,
)

CATEGORY = Table(
    "dim_product_category",
    "wh_category",
    "category_id",
    (Field("category_name", "product_category", width=50),),
    natural_key=("category_name",),
    required="product_category",
    unique=True,
)

PRODUCT = Table(
    "dim_product",
    "wh_product",
    "product_id",
    (
        Field("product_name", "product_name", width=100),
        Field("product_price", "product_price", AMOUNT_TYPE),
        Field("product_weight", "product_weight", AMOUNT_TYPE),
        Field("product_color", "product_color", width=30),
        Field("product_size", "product_size", width=20),
        Field("product_material", "product_material", width=50),
        Field("product_description", "product_description"),
        Field("product_rating", "product_rating", RATING_TYPE),
        Field("product_reviews", "product_reviews", "int"),
        Field("product_release_date", "product_release_date", "date"),
        Field("product_expiry_date", "product_expiry_date", "date"),
        Field("pet_category", "pet_category", width=30),
    ),
    natural_key=("product_name", "product_price", "product_color", "product_size"),
    required="product_name",
    unique=True,
    parents=(BRAND, CATEGORY),
)

DATE = Table(
    "dim_date",
    "wh_date",
    "date",
    (
        Field("date", "sale_date", "date"),
        Field("month", "sale_month", "int"),
        Field("year", "sale_year", "int"),
    ),
    natural_key=("date",),
    required="sale_date",
)

FACT = Table(
    "fact_sales",
    "wh_fact",
    "sale_id",
    (
        Field("sale_date", "sale_date", "date"),
        Field("quantity", "sale_quantity", "int"),
        Field("total_price", "total_price", AMOUNT_TYPE),
    ),
    parents=(CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER),
)

# Fact columns that group line items into a single store visit.
VISIT_KEY = ("customer_id", "store_id", "sale_date")

# Tables only reference earlier stages, so the tables within a stage can load in parallel.
LOAD_STAGES = (
    (LOCATION, BRAND, CATEGORY, DATE, SUPPLIER),
    (PRODUCT, CUSTOMER, SELLER, STORE),
    (FACT,),
)
STAR_TABLES = tuple(table for stage in LOAD_STAGES for table in stage)
SURROGATE_KEY_TABLES = tuple(table for table in STAR_TABLES if table is not DATE)
UNIQUE_TABLES = tuple(table for table in STAR_TABLES if table.unique)

_LANDED_FIELDS = [
    field
    for table in STAR_TABLES
    for field in table.fields
    if field.source in LANDING_COLUMNS
]
STAR_SOURCE_COLUMNS = tuple(dict.fromkeys(field.source for field in _LANDED_FIELDS))
TYPED_COLUMNS = {
    field.source: field.type for field in _LANDED_FIELDS if field.type != "string"
}
TEXT_WIDTHS = {field.source: field.width for field in _LANDED_FIELDS if field.width}


def resolve_load_stages(tables: Iterable[Table]) -> list[list[Table]]:
    """Return the given tables and their transitive dependencies, grouped into ordered load stages."""
    required_tables = set(tables)
    for table in reversed(STAR_TABLES):
        if table in required_tables:
            required_tables.update(table.parents)
    stages = [
        [table for table in stage if table in required_tables] for stage in LOAD_STAGES
    ]
    return [stage for stage in stages if stage]
