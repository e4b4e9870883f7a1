"""Build the nine dimensions from typed sales using the table definitions in `schema`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.numbering import IdSpace, assign_surrogate_keys
from tillhouse.operators.picking import get_most_complete_row_per_key
from tillhouse.schema import DATE, Table
from tillhouse.warehouse.links import Resolver, resolve_foreign_keys


def get_source_columns(table: Table) -> list[str]:
    """Return the sales columns that populate a table, plus the natural keys of its parents."""
    return [
        *table.sources.values(),
        *(name for p in table.parents for name in p.source_key),
    ]


def filter_sales_with_member(sales: DataFrame, table: Table) -> DataFrame:
    """Keep the sales in which the dimension's required column, if it has one, is not null."""
    return sales.filter(F.isnotnull(table.required)) if table.required else sales


def members(sales: DataFrame, table: Table) -> DataFrame:
    """Return one dimension member per natural key, with the columns from `get_source_columns`.

    When sales have conflicting values for a member, all attributes come from the most complete row.
    """
    if table is DATE:
        dates_df = filter_sales_with_member(sales, table).select("sale_date").distinct()
        sale_date = F.col("sale_date")
        return dates_df.withColumns(
            {"sale_month": F.month(sale_date), "sale_year": F.year(sale_date)}
        )
    return get_most_complete_row_per_key(
        filter_sales_with_member(sales, table).select(get_source_columns(table)),
        table.source_key,
    )


def build_dimension_rows(
    members_df: DataFrame,
    table: Table,
    resolvers: Mapping[Table, Resolver],
    id_space: IdSpace,
) -> DataFrame:
    """Build dimension rows from `members` by resolving foreign keys and assigning surrogate keys."""
    if table is not DATE:
        resolved_df = resolve_foreign_keys(members_df, table, resolvers)
        members_df = assign_surrogate_keys(
            resolved_df, table.source_key, table.key, id_space
        )
    return conform_to_schema(members_df, table)


def conform_to_schema(df: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Rename, cast and order columns to match the table's schema, then append `extra_columns`."""
    cast_exprs = [
        f"CAST({table.sources.get(name, name)} AS {data_type}) AS `{name}`"
        for name, data_type in table.types.items()
    ]
    return df.selectExpr(*cast_exprs, *extra_columns)
