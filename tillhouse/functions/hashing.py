"""Null-safe multi-column hashes that account for the position of each null."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(columns: Iterable[str]) -> Column:
    """Return a fast 64-bit hash for partitioning rows. Collisions are possible."""
    quoted_columns = [f"`{name}`" for name in columns]
    null_flags = [f"{column} IS NULL" for column in quoted_columns]
    return F.expr(f"xxhash64({', '.join(quoted_columns + null_flags)})")


def fingerprint(columns: Iterable[str]) -> Column:
    """Return a 32-byte SHA-256 digest that can replace the values in equality comparisons."""
    return F.unhex(F.sha2(F.to_json(F.array(*columns)), 256))
