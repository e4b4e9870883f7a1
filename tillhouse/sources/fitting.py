"""Validate a DataFrame against a database table's column definitions before writing any rows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType

# Type codes from java.sql.Types. Integer types map to their bit widths.
_JDBC_INTEGER_BITS = {-6: 8, 5: 16, 4: 32, -5: 64}
_JDBC_DECIMAL_TYPES = {2, 3}
_JDBC_FLOAT_TYPES = {6, 7, 8}
_JDBC_BOUNDED_TEXT_TYPES = {1, 12, -15, -9}
_JDBC_DATETIME_TYPES = {91, 93, 2014}


class JdbcColumn(NamedTuple):
    """Column metadata reported by JDBC."""

    name: str
    type_code: int
    precision: int
    scale: int
    nullable: bool

    @property
    def has_width(self) -> bool:
        return self.type_code in _JDBC_BOUNDED_TEXT_TYPES and self.precision > 0


def find_schema_violations(
    df: DataFrame, target_columns: Mapping[str, JdbcColumn], use_utf16: bool
) -> list[str]:
    """Find schema violations in a single pass. `use_utf16` measures widths in UTF-16 code units."""
    count_exprs = {
        f"{target_column.name} {message}": F.count_if(condition)
        for field in df.schema
        if (target_column := target_columns.get(field.name))
        for message, condition in _build_column_checks(
            F.col(field.name), field.dataType, target_column, use_utf16
        )
    }
    counts = df.agg(*count_exprs.values()).first() if count_exprs else ()
    missing_column_errors = [
        f"it has no column {name}" for name in df.columns if name not in target_columns
    ]
    return missing_column_errors + [
        f"{violation} in {count} rows"
        for violation, count in zip(count_exprs, counts)
        if count
    ]


def _build_column_checks(
    value: Column, data_type: DataType, target_column: JdbcColumn, use_utf16: bool
) -> Iterator[tuple[str, Column]]:
    type_code = target_column.type_code
    expects_numeric = type_code in {
        *_JDBC_INTEGER_BITS,
        *_JDBC_DECIMAL_TYPES,
        *_JDBC_FLOAT_TYPES,
    }
    expects_datetime = type_code in _JDBC_DATETIME_TYPES
    if not target_column.nullable:
        yield "is null", value.isNull()
    if (expects_numeric and isinstance(data_type, (StringType, DateType))) or (
        expects_datetime and isinstance(data_type, (StringType, NumericType))
    ):
        yield "is of another type", value.isNotNull()
    elif target_column.has_width:
        text = value.cast("string")
        length = F.length(
            F.regexp_replace(text, r"[^\x00-\uffff]", "..") if use_utf16 else text
        )
        yield f"is longer than {target_column.precision}", length > target_column.precision
    elif type_code in _JDBC_INTEGER_BITS:
        limit = 2 ** (_JDBC_INTEGER_BITS[type_code] - 1)
        yield "is out of range", ~value.between(-limit, limit - 1) | (
            value != F.floor(value)
        )
    elif (
        type_code in _JDBC_DECIMAL_TYPES
        and 0 < target_column.precision < 38
        and target_column.scale >= 0
    ):
        limit = Decimal(10 ** (target_column.precision - target_column.scale))
        exceeds_scale = value != F.round(value, target_column.scale)
        yield "is out of range", (value <= -limit) | (value >= limit) | exceeds_scale
