"""Table maintenance jobs: product upserts, address history and sequential sale ids."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import with_row_number
from tillhouse.operators.picking import get_max_row_per_key
from tillhouse.schema import FACT, PRODUCT
from tillhouse.sources.folders import create_empty_df
from tillhouse.sources.scratch import resolve_output_folder, passing_folder
from tillhouse.sources.tables import (
    Source,
    Star,
    StoredStar,
    read_landing,
    require_no_path_overlap,
)
from tillhouse.warehouse.cleaning import parse_sales
from tillhouse.warehouse.dimensions import (
    build_dimension_rows,
    get_source_columns,
    filter_sales_with_member,
)
from tillhouse.warehouse.free_ids import find_free_id_ranges
from tillhouse.warehouse.links import (
    make_join_resolver,
    build_key_lookup,
    deduplicate_key_lookup,
)

ADDRESS_HISTORY_TABLE = "customer_address_history"
SALE_ID_MAP_TABLE = "sale_id_map"

_REVIEW_COLUMNS = ["product_reviews", "product_rating"]


def upsert_dim_product(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    landing: Source | None = None,
) -> DataFrame:
    """Insert new products into a copy of the product dimension, and update ratings and reviews.

    The first run starts from the dimension at `source` and later runs from the copy. Both values
    come from the product's most recently loaded row. Other columns of existing rows are unchanged
    and no rows are deleted. `stored_id` and `outcome` compare the copy with the dimension at
    `source`, so the result is idempotent.
    """
    star = StoredStar(spark, source)
    target = resolve_output_folder(spark, out_dir)
    require_no_path_overlap(source, target)
    original = star[PRODUCT].select(
        "product_id", F.struct(_REVIEW_COLUMNS).alias("before")
    )
    previous_output = target.set_aside(PRODUCT.name, PRODUCT.schema)
    if previous_output is not None:
        star = ChainMap({PRODUCT: previous_output}, star)
    sales = filter_sales_with_member(
        parse_sales(read_landing(spark, landing or source)), PRODUCT
    )
    versions = sales.select(*get_source_columns(PRODUCT), "loaded_at")
    with passing_folder(spark) as scratch:
        latest = get_max_row_per_key(
            versions, PRODUCT.source_key, ["loaded_at", *_REVIEW_COLUMNS]
        )
        latest = scratch.replace("newest", latest.drop("loaded_at"))
        merged = _update_products(star[PRODUCT], latest).unionByName(
            _build_new_products(star, latest)
        )
        written = target.replace(PRODUCT.name, merged)

    before = F.col("before")
    outcome = F.when(before.isNull(), "inserted").when(
        before == F.struct(_REVIEW_COLUMNS), "unchanged"
    )
    return written.join(original, "product_id", "left").select(
        "product_id",
        F.when(before.isNotNull(), F.col("product_id")).alias("stored_id"),
        *PRODUCT.natural_key,
        "product_rating",
        "product_reviews",
        outcome.otherwise("updated").alias("outcome"),
    )


def _update_products(existing: DataFrame, latest: DataFrame) -> DataFrame:
    updates = latest.select(
        *PRODUCT.natural_key, F.struct(_REVIEW_COLUMNS).alias("news")
    )
    new_values = F.coalesce("news", F.struct(_REVIEW_COLUMNS))
    joined = skew_join(existing, updates, PRODUCT.natural_key, null_safe=True)
    return joined.withColumns(
        {name: new_values[name] for name in _REVIEW_COLUMNS}
    ).drop("news")


def _build_new_products(star: Star, latest: DataFrame) -> DataFrame:
    """Build dimension rows for new products, with foreign keys to existing brands and categories."""
    existing_keys = star[PRODUCT].select(*PRODUCT.natural_key).distinct()
    new_products = skew_join(
        latest, existing_keys, PRODUCT.natural_key, "anti", null_safe=True
    )
    resolvers = {}
    for table in PRODUCT.parents:
        parent_df = (
            star[table]
            if table in star
            else create_empty_df(latest.sparkSession, table.schema)
        )
        resolvers[table] = make_join_resolver(
            table, deduplicate_key_lookup(table, build_key_lookup(table, parent_df))
        )
    return build_dimension_rows(
        new_products, PRODUCT, resolvers, find_free_id_ranges(star, [PRODUCT])[PRODUCT]
    )


def customer_address_history(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of customer addresses, keyed by email.

    A version starts on a sale date whose address differs from the previous sale date's, and is
    valid until the next version starts. If a day has several addresses, the maximum is used. Sales
    are first aggregated per customer and day, so window size is bounded by the number of days.
    """
    address = F.struct(
        F.col("customer_country").alias("country"),
        F.col("customer_postal_code").alias("postal_code"),
    )
    daily_addresses = (
        parse_sales(read_landing(spark, source))
        .filter((F.col("customer_email") != "") & F.col("sale_date").isNotNull())
        .groupBy(F.col("customer_email").alias("email"), "sale_date")
        .agg(F.max(address).alias("address"))
    )
    customer_window = Window.partitionBy("email").orderBy("sale_date")
    is_unchanged = F.col("address").eqNullSafe(F.lag("address").over(customer_window))
    versions = (
        daily_addresses.withColumn("stayed", is_unchanged)
        .filter(~F.col("stayed"))
        .select(
            "email",
            F.row_number().over(customer_window).alias("version"),
            "address.*",
            F.col("sale_date").alias("valid_from"),
            F.lead("sale_date").over(customer_window).alias("valid_to"),
        )
    )
    return resolve_output_folder(spark, out_dir).replace(
        ADDRESS_HISTORY_TABLE, versions
    )


def renumber_sale_ids(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write a mapping from sale ids to sequential ids 1 to n, ordered by date with nulls last."""
    sales = StoredStar(spark, source)[FACT].select("sale_id", "sale_date")
    numbered = with_row_number(
        sales, [F.asc_nulls_last("sale_date"), "sale_id"], "serial_id"
    )
    return resolve_output_folder(spark, out_dir).replace(SALE_ID_MAP_TABLE, numbered)
