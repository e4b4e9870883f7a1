"""Strict parsers for date and numeric strings.

Malformed or out-of-range input returns null, regardless of ANSI mode.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import AMOUNT_TYPE

# The point-of-sale systems format dates as M/d/yyyy.
_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/(?!0000)\d{4}\z"
_INTEGER_PATTERN = r"^\s*+[+-]?\d++\s*+\z"
_DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,4})?\s*+\z"
# Zero or underflowing values that a cast would reject or parse slowly, e.g. 0e99 and 1e-99999999.
_ZERO_OR_UNDERFLOW_PATTERN = (
    r"^\s*+[+-]?(?:(?:0++\.?0*+|\.0++)[eE][+-]?\d++"
    r"|(?:\d++\.?\d*+|\.\d++)[eE]-0*+\d{5,})\s*+\z"
)


def parse_date(text: Column) -> Column:
    """Parse a valid M/d/yyyy date, requiring a four-digit year and no surrounding characters."""
    # Use a cast because `to_date` with a format depends on the session time zone.
    month_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    iso_date = F.concat_ws("-", F.substring_index(text, "/", -1), month_day)
    return F.when(text.rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def parse_int(text: Column) -> Column:
    """Parse an optional sign and digits as a 32-bit integer. `3.7` returns null rather than 3."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column, data_type: str = AMOUNT_TYPE) -> Column:
    """Parse a decimal with optional exponent, rounding half away from zero to fit `data_type`."""
    return F.coalesce(
        F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type)),
        F.when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), F.lit(0).cast(data_type)),
    )


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string as the declared type: `date`, `int` or `decimal(p,s)`."""
    if data_type == "date":
        return parse_date(text)
    if data_type == "int":
        return parse_int(text)
    return parse_decimal(text, data_type)


def line_total(quantity: Column, price: Column, price_text: Column) -> Column:
    """Multiply quantity by the unrounded price, then round once to cents. Return null on overflow.

    `price` is `price_text` parsed to two decimal places, which is sufficient for most rows.
    """
    needs_full_precision = price_text.rlike(r"\.\d{3}|[eE]") & price_text.rlike(
        _DECIMAL_PATTERN
    )
    precise_total = F.when(
        needs_full_precision & price.isNotNull(), _long_multiply(quantity, price_text)
    )
    return F.coalesce(precise_total, quantity * price).try_cast(AMOUNT_TYPE)


def _long_multiply(quantity: Column, decimal_text: Column) -> Column:
    """Perform arbitrary-precision long multiplication, truncating to three decimal places."""
    integer_part, fractional_part, exponent = (
        F.regexp_extract(
            decimal_text, r"(?=[\d.])(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?", group
        )
        for group in (1, 2, 3)
    )
    # Position of the decimal point after scaling the value by 1000.
    point_pos = (
        F.length(integer_part) + F.coalesce(exponent.try_cast("int"), F.lit(0)) + 3
    )
    digits = F.concat(F.repeat(F.lit("0"), -point_pos), integer_part, fractional_part)
    thousandths = F.concat(F.lit("0"), F.rpad(digits, point_pos, "0")).try_cast(
        "decimal(12,0)"
    )
    remaining_digits = F.substr(digits, F.greatest(point_pos, F.lit(0)) + 1)

    abs_quantity = F.abs(quantity.cast("bigint"))
    carry = F.aggregate(
        F.regexp_extract_all(F.reverse(remaining_digits), F.lit(r"\d"), 0),
        F.lit(0).cast("bigint"),
        lambda acc, digit: F.floor((acc + digit.cast("int") * abs_quantity) / 10),
    )
    magnitude = (thousandths * abs_quantity + carry) * Decimal("0.001")
    return F.when(decimal_text.rlike(r"^\s*-") != (quantity < 0), -magnitude).otherwise(
        magnitude
    )
