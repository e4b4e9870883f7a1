"""Landing table checks for data the star schema build would null, reject, merge or double-count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import SKETCH_BITS, sum_counts
from tillhouse.functions.parsing import parse_as, parse_decimal
from tillhouse.functions.text import normalise_text, stored_length
from tillhouse.operators.joins import skew_join
from tillhouse.operators.stacking import (
    explode_records,
    create_literal_df,
    union_all,
    aggregate_to_rows,
)
from tillhouse.schema import (
    CUSTOMER_MATCH_COLUMNS,
    CUSTOMER,
    LANDING_COLUMNS,
    PRODUCT,
    SELLER,
    STORE,
    SUPPLIER,
    TEXT_WIDTHS,
    TOTAL_TYPE,
    TYPED_COLUMNS,
    Table,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Source, read_landing
from tillhouse.warehouse.cleaning import parse_sales
from tillhouse.warehouse.dimensions import get_source_columns, filter_sales_with_member

# String columns that identify dimension members.
IDENTIFYING_COLUMNS = (
    "seller_email",
    "supplier_name",
    "store_name",
    "store_city",
    "product_name",
    "product_brand",
    "product_category",
)


def check_bad_values(spark: SparkSession, source: Source) -> DataFrame:
    """Count each value that cannot be parsed as its column's date, integer or decimal type."""

    def value_if_invalid(name: str) -> Column:
        return F.when(parse_as(F.col(name), TYPED_COLUMNS[name]).isNull(), F.col(name))

    candidates = explode_records(
        {"column_name": n, "bad_value": value_if_invalid(n)} for n in TYPED_COLUMNS
    )
    invalid = (
        read_landing(spark, source)
        .select(candidates)
        .filter(F.col("bad_value").isNotNull())
    )
    return invalid.groupBy("column_name", "bad_value").agg(
        F.count("*").alias("row_count")
    )


def check_text_widths(spark: SparkSession, source: Source) -> DataFrame:
    """Report each string column's width limit, how many landing values exceed it, and max length."""
    lengths = read_landing(spark, source).select(
        [stored_length(n).alias(n) for n in TEXT_WIDTHS]
    )
    return aggregate_to_rows(
        lengths,
        (
            {
                "column_name": name,
                "width": width,
                "too_long": F.count_if(F.col(name) > width),
                "longest": F.max(name),
            }
            for name, width in TEXT_WIDTHS.items()
        ),
    )


def check_source_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return sale lines whose source total differs from quantity times price, with the difference."""
    source_total = parse_decimal(F.col("sale_total_price")).alias("source_total")
    totals = parse_sales(read_landing(spark, source)).select(
        "load_id", "id", source_total, "total_price"
    )
    # Block predicate pushdown, which would make Spark parse every total several times.
    parsed = totals.select(F.inline(F.array(F.struct("*"))))
    difference = (F.col("source_total") - F.col("total_price")).cast(TOTAL_TYPE)
    return parsed.withColumn("difference", difference).filter(difference != 0)


def check_customer_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Report customers with multiple variants, and the rows and revenue added by join fan-out."""
    variants = (
        parse_sales(read_landing(spark, source))
        .groupBy(CUSTOMER.source_key)
        .agg(F.count("*").alias("lines"), F.sum("total_price").alias("revenue"))
    )
    extra_variants = F.count("*") - 1
    match_key = [
        F.col(name).alias(name.removeprefix("customer_"))
        for name in CUSTOMER_MATCH_COLUMNS
    ]
    customers = variants.groupBy(match_key).agg(
        F.count("*").alias("variants"),
        F.sum("lines").alias("raw_rows"),
        (F.sum("lines") * extra_variants).alias("extra_rows"),
        (F.sum("revenue") * extra_variants).cast(TOTAL_TYPE).alias("extra_revenue"),
    )
    return customers.filter(F.col("variants") > 1)


def check_attribute_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Count keys with conflicting values, and the landing rows affected, per dimension attribute.

    Deduplicating on these keys loses information. Null is treated as a distinct value.
    """
    sales = parse_sales(read_landing(spark, source))
    return union_all(
        _count_attribute_conflicts(sales, table)
        for table in (SELLER, SUPPLIER, STORE, PRODUCT)
    )


def _count_attribute_conflicts(sales: DataFrame, table: Table) -> DataFrame:
    columns = get_source_columns(table)
    attributes = [name for name in columns if name not in table.source_key]
    versions = filter_sales_with_member(sales, table).groupBy(columns).count()

    def has_conflict(name: str) -> Column:
        partly_null = f"count({name}) NOT IN (0, count(*))"
        return F.expr(f"{partly_null} OR min({name}) <> max({name})").alias(name)

    conflicts_by_key = versions.groupBy(table.source_key).agg(
        F.sum("count").alias("lines"), *map(has_conflict, attributes)
    )
    return aggregate_to_rows(
        conflicts_by_key,
        (
            {
                "dimension": table.name.removeprefix("dim_"),
                "attribute": name,
                "total_keys": F.count("*"),
                "conflicting_keys": F.count_if(name),
                "affected_rows": sum_counts(F.expr(f"if({name}, lines, 0)")),
            }
            for name in attributes
        ),
    )


def check_spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find names that differ only in case or spaces, with counts and the most common spelling.

    Dimension keys are matched exactly, so each spelling becomes a separate dimension member.
    """
    unpivoted = read_landing(spark, source).unpivot(
        [], list(IDENTIFYING_COLUMNS), "column_name", "spelling"
    )
    spellings = materialize(
        unpivoted.filter(F.col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("plain", normalise_text(F.regexp_replace("spelling", " {2,}", " ")))
    )
    group_keys = ["column_name", "plain"]
    most_common = F.min(F.struct(-F.col("row_count"), "spelling"))["spelling"]
    canonical_spellings = (
        spellings.groupBy(group_keys)
        .agg(F.count("*").alias("spellings"), most_common.alias("usual_spelling"))
        .filter(F.col("spellings") > 1)
    )
    variants = skew_join(spellings, canonical_spellings, group_keys, "inner")
    return variants.select("column_name", "spelling", "row_count", "usual_spelling")


def profile_raw_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each landing column: null and empty counts, max length and approximate cardinality."""
    value = F.col("value")
    unpivoted = read_landing(spark, source).unpivot(
        [], list(LANDING_COLUMNS), "column_name", "value"
    )
    # The HLL sketch ignores empty strings, so add one distinct value if any are present.
    approx_distinct = F.hll_sketch_estimate(
        F.hll_sketch_agg(value, SKETCH_BITS)
    ) + F.least(F.count_if(value == ""), F.lit(1))
    profile = unpivoted.groupBy("column_name").agg(
        F.count_if(value.isNull()).alias("null_count"),
        F.count_if(value == "").alias("empty_count"),
        F.max(F.length(value)).alias("longest"),
        approx_distinct.alias("approx_distinct"),
    )
    column_names = create_literal_df(spark, zip(LANDING_COLUMNS), "column_name string")
    count_columns = ["null_count", "empty_count", "approx_distinct"]
    return column_names.join(profile, "column_name", "left").fillna(0, count_columns)
