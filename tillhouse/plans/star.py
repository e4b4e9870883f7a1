"""Build the star schema from the landing table, in full or one table at a time.

Dimension ids and attributes depend only on the landing values, and sale ids on each row's position
in the landing table. Builds are therefore deterministic: a rerun or restart writes the same tables,
and tables built by separate runs have consistent keys.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.numbering import DERIVED_IDS, INT_IDS, IdSpace
from tillhouse.plans.cleaning import accepted_sales
from tillhouse.quality.constraints import validate_star
from tillhouse.schema import (
    BRAND,
    CATEGORY,
    CUSTOMER,
    DATE,
    FACT,
    LOCATION,
    PRODUCT,
    SELLER,
    STAR_TABLES,
    STORE,
    SUPPLIER,
    Table,
    resolve_load_stages,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import resolve_output_folder
from tillhouse.sources.tables import Source, Star, materialize_if_jdbc, read_landing
from tillhouse.warehouse.cleaning import parse_sales
from tillhouse.warehouse.dimensions import (
    build_dimension_rows,
    get_source_columns,
    members,
)
from tillhouse.warehouse.facts import (
    get_products_with_brand_and_category,
    denormalize_sales,
    build_fact_rows,
    get_stores_with_location,
)
from tillhouse.warehouse.links import (
    Resolver,
    make_customer_variant_resolver,
    make_hash_resolver,
)


def write_star(
    sales: DataFrame,
    target: Folder,
    tables: Iterable[Table] = STAR_TABLES,
    *,
    exact_customers: bool = False,
    ids: IdSpace = DERIVED_IDS,
) -> Star:
    """Write `tables` from typed sales, dependencies first, and return all tables as read back.

    Each sale produces one fact row per variant of its customer, or only one for the exactly
    matching variant if `exact_customers` is set. `ids` is the dimensions' surrogate key range.
    """
    stages = resolve_load_stages(tables)
    parent_tables = {
        parent for stage in stages for table in stage for parent in table.parents
    }
    resolvers: dict[Table, Resolver] = {}

    def write_table(table: Table) -> DataFrame:
        if table is FACT:
            return target.replace(
                table.name, build_fact_rows(sales, resolvers, IdSpace(last=ids.last))
            )
        dimension_df = build_dimension_rows(
            members(sales, table), table, resolvers, ids
        )
        written = target.replace(table.name, dimension_df)
        if table is CUSTOMER and not exact_customers:
            resolvers[table] = make_customer_variant_resolver(written)
        elif table in parent_tables:
            resolvers[table] = make_hash_resolver(table, written, ids)
        return written

    target.mark_unfinished(*(table.name for stage in stages for table in stage))
    star: dict[Table, DataFrame] = {}
    for stage in stages:
        star |= run_concurrently(target.spark, write_table, stage)
    return star


def build_star_schema(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    exact_customers: bool = False,
    compact_ids: bool = False,
    accepted_only: bool = False,
) -> DataFrame:
    """Write the nine dimensions and the fact table, validate keys, and return a row per table.

    `exact_customers` writes one fact row per sale instead of one per variant of its customer.
    `compact_ids` keeps ids small enough for 32-bit key columns, at the cost of joining every
    sale to its dimensions. `accepted_only` builds from the rows that `quarantine_raw_sales`
    accepted and wrote to `source`, so that every value fits its declared column type.
    """
    star = write_star(
        (
            accepted_sales(spark, source)
            if accepted_only
            else read_typed_sales(spark, source)
        ),
        resolve_output_folder(spark, out_dir),
        exact_customers=exact_customers,
        ids=INT_IDS if compact_ids else DERIVED_IDS,
    )
    return validate_star(star)


def read_typed_sales(
    spark: SparkSession, source: Source, tables: Iterable[Table] = STAR_TABLES
) -> DataFrame:
    """Read typed sales, selecting only the columns needed for `tables` and their dependencies."""
    sales = parse_sales(read_landing(spark, source))
    required_cols = {
        name
        for table in chain(*resolve_load_stages(tables))
        for name in get_source_columns(table)
    }
    return materialize_if_jdbc(
        source, sales.select([name for name in sales.columns if name in required_cols])
    )


def _build_table(
    spark: SparkSession,
    source: Source,
    out_dir: str | None,
    table: Table,
    exact: bool = False,
) -> Star:
    target = resolve_output_folder(spark, out_dir)
    return write_star(
        read_typed_sales(spark, source, [table]), target, [table], exact_customers=exact
    )


def build_dim_customer(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the customer dimension: one row per variant of a customer, their address and pet."""
    return _build_table(spark, source, out_dir, CUSTOMER)[CUSTOMER]


def build_dim_seller(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the seller dimension: one row per email, plus one for sellers with no email."""
    return _build_table(spark, source, out_dir, SELLER)[SELLER]


def build_dim_supplier(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the supplier dimension: one row per name, plus one for suppliers with no name."""
    return _build_table(spark, source, out_dir, SUPPLIER)[SUPPLIER]


def build_dim_location(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the location dimension: one row per named city with its state and country."""
    return _build_table(spark, source, out_dir, LOCATION)[LOCATION]


def build_dim_store(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the location and store dimensions, and return each store with its location."""
    return get_stores_with_location(_build_table(spark, source, out_dir, STORE))


def build_dim_brand(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the brand dimension: one row per brand name."""
    return _build_table(spark, source, out_dir, BRAND)[BRAND]


def build_dim_product_category(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the product category dimension: one row per category name."""
    return _build_table(spark, source, out_dir, CATEGORY)[CATEGORY]


def build_dim_product(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write brands, categories and products; return products with brand and category names."""
    return get_products_with_brand_and_category(
        _build_table(spark, source, out_dir, PRODUCT)
    )


def build_dim_date(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the date dimension: one row per distinct sale date."""
    return _build_table(spark, source, out_dir, DATE)[DATE]


def build_fact_sales(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the fact table with one row per sale and customer variant; return it denormalized."""
    return denormalize_sales(_build_table(spark, source, out_dir, FACT))


def build_fact_sales_exact(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the fact table with exactly one row per landing row; return it denormalized."""
    return denormalize_sales(_build_table(spark, source, out_dir, FACT, exact=True))
