"""Salted joins between a large DataFrame with skewed keys and a table of any size."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.hashing import key_hash
from tillhouse.operators.sizing import fits_broadcast
from tillhouse.session import get_shuffle_parallelism

KEY_SAMPLE_FRACTION = 0.01
# A key is hot if this many keys of its size would fill an average task.
HOT_KEYS_PER_TASK = 4
# Salt buckets are sized so that this many fit in an average task.
SALT_BUCKETS_PER_TASK = 16
_MIN_SAMPLE_COUNT = 10


def find_hot_keys(
    df: DataFrame, on: Sequence[str], weight: str | None = None
) -> dict[int, int]:
    """Map the hash of each key that fills at least a quarter of a task to its salt bucket count.

    Key sizes are summed from the `weight` column if given, otherwise counted in a sample. There are
    at most four hot keys per task, so the collected result scales with the cluster, not the data.
    """
    num_tasks = get_shuffle_parallelism(df.sparkSession)
    keys_df = df if weight else df.select(*on).sample(KEY_SAMPLE_FRACTION, seed=0)
    top_counts = (
        keys_df.rollup(key_hash(on).alias("key"))
        .agg(F.sum(weight or F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), F.asc_nulls_first("key"))
        .take(HOT_KEYS_PER_TASK * num_tasks + 1)
    )
    if not top_counts:
        return {}
    grand_total, *key_counts = top_counts
    rows_per_task = grand_total.rows / num_tasks
    return {
        key_count.key: ceil(key_count.rows / rows_per_task * SALT_BUCKETS_PER_TASK)
        for key_count in key_counts
        if key_count.rows >= max(rows_per_task / HOT_KEYS_PER_TASK, _MIN_SAMPLE_COUNT)
    }


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    census: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Run `left.join(right, on, how)` as a left, inner, semi or anti join, salting hot keys.

    If `right` is small enough, Spark is left to broadcast it. Otherwise each hot key's rows are
    split into salt buckets and the matching `right` rows are replicated to every bucket. The choice
    of hot keys affects only partitioning, never the result.

    Hot keys are detected in `left`, or in `census`, a DataFrame with the same key distribution that
    is cheaper to compute. If it has a row count column, pass its name as `weight`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(
            f"{keys} must have the same types on both sides in order to hash alike."
        )
    hot_keys = {}
    if not fits_broadcast(right):
        hot_keys = find_hot_keys(left if census is None else census, keys, weight)
    if not hot_keys:
        return _join(left, right, keys, how, null_safe)

    num_buckets = _salt_bucket_count(key_hash(keys), hot_keys)
    # The partition id spreads duplicate rows and, unlike a random number, is stable across retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *left.columns), num_buckets)
    return _join(
        left.withColumn("_salt", salt),
        right.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))),
        [*keys, "_salt"],
        how,
        null_safe,
    ).drop("_salt")


def _salt_bucket_count(hashed_key: Column, hot_keys: Mapping[int, int]) -> Column:
    """Return a key's salt bucket count, rounded up to a power of two to need few set lookups."""
    keys_by_bucket_count = defaultdict(list)
    for key, count in hot_keys.items():
        keys_by_bucket_count[1 << (count - 1).bit_length()].append(key)
    return F.coalesce(
        *[F.when(hashed_key.isin(keys), n) for n, keys in keys_by_bucket_count.items()],
        F.lit(1),
    )


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, null_safe: bool
) -> DataFrame:
    if not null_safe:
        return left.join(right, keys, how)
    right_aliases = {key: f"_matched_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
