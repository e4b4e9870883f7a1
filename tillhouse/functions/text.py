"""String expressions for report formatting and data quality checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for null strings in marts and reports.
UNKNOWN = "Unknown"


def coalesce_unknown(column: str) -> Column:
    """Replace nulls in a string column with `Unknown`."""
    return F.coalesce(column, F.lit(UNKNOWN)).alias(column)


def normalise_text(text: Column | str) -> Column:
    """Lowercase text and trim leading and trailing spaces."""
    return F.lower(F.trim(text))


def stored_length(column: str) -> Column:
    """Count code points, excluding trailing spaces, which databases silently truncate to fit."""
    return F.length(F.rtrim(column))


def exceeds_width(column: str, width: int) -> Column:
    """Check whether `stored_length` exceeds `width`, short-circuiting if the byte length fits."""
    return F.expr(
        f"octet_length({column}) > {width} AND length(rtrim({column})) > {width}"
    )


def first_oversized_column(widths: Mapping[str, int]) -> Column:
    """Return the name of the first column for which `exceeds_width` is true, or null."""
    return F.coalesce(
        *[
            F.when(exceeds_width(column, width), column)
            for column, width in widths.items()
        ]
    )


def truncate_to_widths(widths: Mapping[str, int]) -> dict[str, Column]:
    """Truncate columns to their widths, assuming any excess consists of trailing spaces."""
    return {column: F.substring(column, 1, width) for column, width in widths.items()}
