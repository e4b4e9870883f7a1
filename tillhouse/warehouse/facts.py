"""Build the sales fact table and look up dimension attributes by foreign key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.operators.numbering import (
    INT_IDS,
    IdSpace,
    assign_row_ids,
    with_line_numbers,
)
from tillhouse.schema import (
    BRAND,
    CATEGORY,
    CUSTOMER,
    DATE,
    FACT,
    LOCATION,
    PRODUCT,
    SELLER,
    STORE,
    SUPPLIER,
    Table,
)
from tillhouse.sources.tables import Star
from tillhouse.warehouse.dimensions import conform_to_schema, get_source_columns
from tillhouse.warehouse.links import VARIANT_COLUMN, Resolver, resolve_foreign_keys


def build_fact_rows(
    sales: DataFrame,
    resolvers: Mapping[Table, Resolver],
    id_space: IdSpace,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build fact rows from typed sales, with a sale id, five foreign keys and any `extra_columns`.

    The sale id is derived from the line number in the landing files and the customer variant, which
    avoids a shuffle. That leaves gaps, so 32-bit ids are assigned from row values instead, as are
    the ids of sales that are not backed by files.
    """
    columns = [*get_source_columns(FACT), *extra_columns]
    numbered_df = with_line_numbers(sales) if id_space.last > INT_IDS.last else None
    if numbered_df is None:
        resolved_df = resolve_foreign_keys(sales.select(columns), FACT, resolvers)
        return conform_to_schema(
            assign_row_ids(resolved_df.drop(VARIANT_COLUMN), FACT.key, id_space),
            FACT,
            *extra_columns,
        )
    resolved_df = resolve_foreign_keys(
        numbered_df.select(*columns, "_line", "_lines"), FACT, resolvers, sales
    )
    variant = (
        F.col(VARIANT_COLUMN) if VARIANT_COLUMN in resolved_df.columns else F.lit(0)
    )
    sale_id = id_space.at(
        F.try_add("_line", F.lit(id_space.first)), variant, F.col("_lines")
    )
    return conform_to_schema(
        resolved_df.withColumn(FACT.key, sale_id), FACT, *extra_columns
    )


def join_dimensions(df: DataFrame, *dimensions: DataFrame) -> DataFrame:
    """Join each dimension on its first column, without dropping or duplicating rows."""
    joined_df = df
    for dimension in dimensions:
        joined_df = skew_join(joined_df, dimension, dimension.columns[0], census=df)
    attribute_columns = [
        name for dimension in dimensions for name in dimension.columns[1:]
    ]
    return joined_df.select(*df.columns, *attribute_columns)


def get_stores_with_location(star: Star) -> DataFrame:
    """Return all stores with their city, state and country, or nulls if the location is unknown."""
    return join_dimensions(star[STORE], star[LOCATION])


def get_products_with_brand_and_category(star: Star) -> DataFrame:
    """Return all products with their brand and category names, or nulls where missing."""
    return join_dimensions(star[PRODUCT], star[BRAND], star[CATEGORY])


def select_dimension_attributes(
    star: Star, table: Table, *attributes: str
) -> DataFrame:
    """Select a dimension's id and `attributes`, aliased to their landing names to avoid clashes."""
    aliased_columns = [F.col(name).alias(table.sources[name]) for name in attributes]
    return star[table].select(table.key, *aliased_columns)


def get_date_dimension(star: Star) -> DataFrame:
    """Return the date dimension with its key renamed to match the fact table's `sale_date`."""
    return star[DATE].select(F.col("date").alias("sale_date"), "year", "month")


def denormalize_sales(star: Star) -> DataFrame:
    """Join every sale to the identifying attributes of its dimensions."""
    return join_dimensions(
        star[FACT],
        select_dimension_attributes(
            star, CUSTOMER, "email", "age", "postal_code", "pet_name"
        ),
        select_dimension_attributes(star, SELLER, "email"),
        star[PRODUCT].select(PRODUCT.key, *PRODUCT.natural_key),
        star[STORE].select(STORE.key, *STORE.natural_key),
        select_dimension_attributes(star, SUPPLIER, "name"),
    )
