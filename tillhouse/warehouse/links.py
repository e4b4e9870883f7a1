"""Resolve the foreign keys from sales, stores and products to their dimensions.

A resolver adds one dimension's surrogate key to rows that contain its natural key. Its second
argument is a cheap-to-compute DataFrame with the same keys, used to detect skewed join keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.operators.numbering import IdSpace
from tillhouse.schema import CUSTOMER_MATCH_COLUMNS, CUSTOMER, FACT, Table

Resolver = Callable[[DataFrame, DataFrame], DataFrame]

# Zero-based index of the rows that one sale fans out to in `make_customer_variant_resolver`.
VARIANT_COLUMN = "_variant"


def build_key_lookup(table: Table, dimension: DataFrame) -> DataFrame:
    """Select a dimension's natural key, aliased to the sales column names, and its surrogate key."""
    key_exprs = [f"`{name}` AS {table.sources[name]}" for name in table.natural_key]
    return dimension.selectExpr(*key_exprs, f"`{table.key}`")


def deduplicate_key_lookup(table: Table, lookup_df: DataFrame) -> DataFrame:
    """Deduplicate a `build_key_lookup` result by natural key, keeping the lowest id."""
    return lookup_df.groupBy(table.source_key).agg(F.min(table.key).alias(table.key))


def make_join_resolver(table: Table, lookup_df: DataFrame) -> Resolver:
    """Create a resolver using a null-safe join on the natural key. Lookup keys must be unique."""
    join_key = table.source_key
    return lambda df, keys_df: skew_join(
        df, lookup_df, join_key, null_safe=True, census=keys_df
    )


def make_hash_resolver(
    table: Table, dimension: DataFrame, id_space: IdSpace
) -> Resolver:
    """Create a resolver that computes the id by hashing the natural key.

    The dimension must have been built from the same rows, with ids from `id_space`. Only members
    reassigned after a hash collision need a lookup. With derived ids there are none until a
    dimension nears a billion rows, and few after that, so sales are not shuffled.
    """
    collisions_df = build_key_lookup(
        table, dimension.filter(id_space.is_displaced(F.col(table.key)))
    )
    hash_id = id_space.home(table.source_key)
    if collisions_df.isEmpty():
        return lambda df, keys_df: df.withColumn(table.key, hash_id)
    resolve_collisions = make_join_resolver(table, collisions_df)
    resolved_id = F.coalesce(table.key, hash_id)
    return lambda df, keys_df: resolve_collisions(df, keys_df).withColumn(
        table.key, resolved_id
    )


def make_customer_variant_resolver(customers: DataFrame) -> Resolver:
    """Create a resolver that joins on names, email and age only, giving a row per customer variant."""
    variant_index = (
        F.row_number().over(
            Window.partitionBy(*CUSTOMER_MATCH_COLUMNS).orderBy(CUSTOMER.key)
        )
        - 1
    )
    variants = build_key_lookup(CUSTOMER, customers).select(
        *CUSTOMER_MATCH_COLUMNS, CUSTOMER.key
    )
    variants = variants.withColumn(VARIANT_COLUMN, variant_index)
    return lambda df, keys_df: skew_join(
        df, variants, CUSTOMER_MATCH_COLUMNS, null_safe=True, census=keys_df
    )


def resolve_foreign_keys(
    df: DataFrame,
    table: Table,
    resolvers: Mapping[Table, Resolver],
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Replace the natural key of each parent of `table` with that parent's surrogate key.

    A sale that specifies no product or store gets a null foreign key. A dimension references its
    parent only if the whole natural key is non-null, so a store with no state has no location.
    """
    resolved_df = df
    # Resolve customers last: only their resolver can fan out rows, which are narrowest by then.
    for parent in reversed(table.parents):
        resolved_df = resolvers[parent](resolved_df, df if keys_df is None else keys_df)
        required_columns = [parent.required] if table is FACT else parent.source_key
        if not_null_condition := " AND ".join(
            f"{name} IS NOT NULL" for name in required_columns if name
        ):
            resolved_df = resolved_df.withColumn(
                parent.key, F.expr(f"if({not_null_condition}, {parent.key}, NULL)")
            )
        resolved_df = resolved_df.drop(*parent.source_key)
    return resolved_df
