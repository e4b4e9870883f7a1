"""Tests comparing the parsers with pure-Python references. The malformed inputs are synthetic."""

from __future__ import annotations

import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import settings
from tillhouse.functions.parsing import line_total, parse_date, parse_decimal, parse_int
from tillhouse.schema import RATING_TYPE

HIGH_PRECISION_CONTEXT = Context(prec=500, rounding=ROUND_HALF_UP)
CENT = Decimal("0.01")


def reference_parse_date(text):
    match = re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4})", text or "", re.ASCII)
    try:
        return date(int(match[3]), int(match[1]), int(match[2])) if match else None
    except ValueError:
        return None


def reference_parse_int(text):
    match = re.fullmatch(r"\s*[+-]?\d+\s*", text or "", re.ASCII)
    return int(text) if match and -(2**31) <= int(text) < 2**31 else None


def round_to_cents(value, limit=10**8):
    if value.copy_abs() >= limit:
        return None
    rounded = value.quantize(CENT, context=HIGH_PRECISION_CONTEXT)
    return rounded if abs(rounded) < limit else None


def reference_parse_decimal(text, limit=10**8):
    match = re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text or "", re.ASCII
    )
    return round_to_cents(Decimal(text), limit) if match else None


def reference_line_total(quantity, price):
    if reference_parse_int(quantity) is None or reference_parse_decimal(price) is None:
        return None
    return round_to_cents(
        HIGH_PRECISION_CONTEXT.multiply(int(quantity), Decimal(price))
    )


def random_strings(alphabet: str, count: int, max_length: int) -> list[str]:
    rng = Random(alphabet)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(count)
    ]


NUMERIC_STRINGS = [
    *awkward.INTEGER_STRINGS,
    *awkward.DECIMAL_STRINGS,
    *"-2147483648 -2147483649 1e1 1E+2 1e 0e99 -.0e999999".split(),
    *"1e-99999999999 1e99999999999 1e-400".split(),
    *"Infinity 0x10 1d 1f 1L 1_000 . - 1.e2 12.495 0.0049 1.005 2.675 0.3333333333333333".split(),
    "12.494999999999999999999999",
    "0.001666666666666666666666667",
    "12.494" + "9" * 57,
    "-0.001" + "6" * 57,
    "0.001" + "6" * 56 + "7",
    "1" + "6" * 80 + "7e-84",
    "0." + "0" * 11 + "25" + "0" * 7 + "125" + "0" * 7 + "6" + "3" * 40,
    "0" * 60 + "12",
    "1" + "0" * 60 + "e-59",
    "\x0b12\x0c",
    "\x0012",
    "\u00a012",
    "\u0661\u0662",
    *random_strings("0011559.e+- ", 3000, 8),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_date_accepts_only_valid_month_day_year_dates(spark, any_ansi_mode):
    date_strings = [
        f"{m}/{d}/{y}"
        for m in range(14)
        for d in range(33)
        for y in (1582, 1900, 2000, 2011)
    ]
    edge_cases = ["1/1/0001", "12/31/9999", "1/1/+2024", "1/1/20245", "001/1/2024"]
    inputs = [*awkward.DATE_STRINGS, *date_strings, *edge_cases]
    df = spark.createDataFrame(zip(inputs), "text string")
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        parsed_dates = dict(df.select("text", parse_date(F.col("text"))).collect())
    assert parsed_dates == {text: reference_parse_date(text) for text in inputs}


def test_numbers_are_parsed_strictly_and_rounded_half_away_from_zero(
    spark, any_ansi_mode
):
    text = F.col("text")
    df = spark.createDataFrame(zip(NUMERIC_STRINGS), "text string")
    parsed_df = df.select(
        text, parse_int(text), parse_decimal(text), parse_decimal(text, RATING_TYPE)
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == {
        t: (
            reference_parse_int(t),
            reference_parse_decimal(t),
            reference_parse_decimal(t, 10),
        )
        for t in NUMERIC_STRINGS
    }


def test_line_total_uses_raw_price_and_rounds_once(spark, any_ansi_mode):
    quantities = [None, "0", "1", "3", "-7", "1999999999", "-2147483648"]
    lines = [(quantity, price) for quantity in quantities for price in NUMERIC_STRINGS]
    quantity = F.col("quantity")
    price = F.col("price")
    total = line_total(parse_int(quantity), parse_decimal(price), price)
    totals_df = spark.createDataFrame(lines, "quantity string, price string").select(
        "*", total
    )
    expected = {line: reference_line_total(*line) for line in lines}
    assert {row[:2]: row[2] for row in totals_df.collect()} == expected
