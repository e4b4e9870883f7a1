"""Parse raw landing rows into typed sales and detect values that violate the star schema."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import line_total, parse_as
from tillhouse.functions.text import exceeds_width
from tillhouse.schema import LANDING_COLUMNS, TEXT_WIDTHS, TYPED_COLUMNS


def parse_sales(landing_df: DataFrame) -> DataFrame:
    """Parse the date and numeric columns and compute each line's `total_price`.

    Unparseable values become null. The point-of-sale total is not trusted and stays a string.
    """
    total = line_total(
        F.col("sale_quantity"), F.col("product_price"), F.col("_price_text")
    )
    return (
        landing_df.withColumns(
            {"_price_text": F.col("product_price")} | _parse_typed_columns()
        )
        .withColumn("total_price", total)
        .drop("_price_text")
    )


def split_valid_and_invalid(landing_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the parsed valid rows, and the raw invalid rows with `faults` and `bad_columns`."""
    checks = _build_violation_checks()
    bad_columns = F.concat_ws(
        ",", *[F.when(checks[name], name) for name in sorted(checks)]
    )
    invalid_df = (
        landing_df.withColumn("bad_columns", bad_columns)
        .filter(F.col("bad_columns") != "")
        .withColumn("faults", F.size(F.split("bad_columns", ",")))
    )
    return parse_sales(landing_df.filter(bad_columns == "")), invalid_df


def without_copies(landing_df: DataFrame) -> DataFrame:
    """Deduplicate records, keeping the earliest load metadata and an occurrence count in `copies`."""
    # If the aggregation spills, the leading hash distinguishes rows without comparing 50 strings.
    return (
        landing_df.groupBy(
            F.xxhash64(*LANDING_COLUMNS).alias("_hash"), *LANDING_COLUMNS
        )
        .agg(
            F.min_by("load_id", _arrival_order()).alias("load_id"),
            F.min("loaded_at").alias("loaded_at"),
            F.count("*").alias("copies"),
        )
        .drop("_hash")
    )


def _arrival_order() -> Column:
    """Encode load time, then load id, as one number. A struct would force a sort of the wide rows."""
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', loaded_at)")
    return micros.cast("decimal(19,0)") * Decimal(2**64) + F.col("load_id")


def _parse_typed_columns() -> dict[str, Column]:
    return {
        name: parse_as(F.col(name), data_type)
        for name, data_type in TYPED_COLUMNS.items()
    }


def _build_violation_checks() -> dict[str, Column]:
    """Build per-column predicates for unparseable values, overlong strings and total overflow.

    A null input is never a violation.
    """
    parsed_columns = _parse_typed_columns()
    quantity = parsed_columns["sale_quantity"]
    price = parsed_columns["product_price"]
    is_total_null = line_total(quantity, price, F.col("product_price")).isNull()
    return (
        {
            name: F.col(name).isNotNull() & value.isNull()
            for name, value in parsed_columns.items()
        }
        | {name: exceeds_width(name, width) for name, width in TEXT_WIDTHS.items()}
        | {"total_price": is_total_null & quantity.isNotNull() & price.isNotNull()}
    )
