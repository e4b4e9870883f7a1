"""Helpers for running NumPy in Spark tasks with bounded memory and storing intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tillhouse.llm.arrays import pack_arrays, unpack_arrays
from tillhouse.session import use_default_settings, get_shuffle_parallelism
from tillhouse.sources.scratch import passing_folder

# Processing allocates tens of bytes of arrays per byte of text, so texts are handled in small chunks.
CHUNK_BYTES = 2**19
CHUNK_ROWS = 2**14
# Maximum number of 64-bit IDs to broadcast when filtering documents.
MAX_BROADCAST_IDS = 2_000_000

_OUTPUT_BYTES = 2**22
_OUTPUT_ROWS = 2**12
_COUNTERS_PER_SLICE = 2**16

# Several copies of each Arrow batch are held off-heap, where executor memory is limited.
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Shuffle files are no longer needed once the downstream table is written.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to a shared scratch folder, cleaned up on exit."""
    with passing_folder(spark) as folder, use_default_settings(
        spark, _LOW_DISK_USAGE_CONF
    ):
        yield lambda df: folder.replace(uuid4().hex, df)


def _set_default_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size if unset. It is not restored, as DataFrames are evaluated lazily."""
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, "8m")


def sanitise_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias(column)


def chunk_slices(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of up to `CHUNK_ROWS` texts, each exceeding `target_bytes` by at most one text."""
    weights = (
        pc.binary_length(texts).to_numpy().astype(np.int64) + target_bytes // CHUNK_ROWS
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(weights) - weights) // target_bytes, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def map_text_chunks(func: Callable[[pa.Array], Sequence], return_type: str) -> Column:
    """Apply `func` to chunks of the `text` column as an Arrow UDF returning `return_type`."""
    _set_default_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_chunks(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(texts[chunk]), arrow_type) for chunk in chunk_slices(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return F.arrow_udf(process_chunks, return_type).asNondeterministic()(
        sanitise_text()
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches and return its tuples as rows of `schema`."""
    _set_default_batch_size(df.sparkSession)
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_weight(func(batches), _estimate_row_bytes, _OUTPUT_BYTES):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return df.mapInArrow(process_partition, schema)


def _estimate_row_bytes(row: tuple) -> int:
    payload_size = sum(
        len(value) for value in row if isinstance(value, (bytes, np.ndarray))
    )
    return payload_size + _OUTPUT_BYTES // _OUTPUT_ROWS


def batch_by_weight(
    items: Iterable, weight_func: Callable[..., int], target_weight: int
) -> Iterator[list]:
    """Batch consecutive items, yielding each batch once its total weight reaches `target_weight`."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += weight_func(item)
        if batch_weight >= target_weight:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as Python tuples, converting a small slice at a time."""
    for batch in batches:
        step = max(1, len(batch) * CHUNK_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def fold_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call `func(key, rows)` for each group, where `rows` holds the non-key columns.

    Rows are streamed, so a group is never fully loaded into memory.
    """
    num_keys = len(keys)

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, group in groupby(iter_rows(batches), lambda row: row[:num_keys]):
            yield from func(key, (row[num_keys:] for row in group))

    sorted_df = (
        df.select(*keys, *[name for name in df.columns if name not in keys])
        .repartition(get_shuffle_parallelism(df.sparkSession), *keys)
        .sortWithinPartitions(*keys, *order)
    )
    return map_batches(sorted_df, process_groups, schema)


def count_buckets(
    df: DataFrame,
    bucket_func: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    num_buckets: int,
) -> np.ndarray:
    """Count how often `bucket_func` yields each index below `num_buckets`, across all rows.

    Each task computes partial counts, which are summed slice by slice across the cluster. The
    driver collects at most `num_buckets` values, regardless of the number of rows or tasks.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for buckets in bucket_func(batch):
                np.add.at(counts, buckets, 1)
        for start in range(0, num_buckets, _COUNTERS_PER_SLICE):
            if (slice_counts := counts[start : start + _COUNTERS_PER_SLICE]).any():
                yield start, pack_arrays(slice_counts)

    def merge_counts(key: tuple, partial_counts: Iterator[tuple]) -> Iterator[tuple]:
        yield *key, pack_arrays(
            sum(unpack_arrays(packed)[0] for (packed,) in partial_counts)
        )

    schema = "start int, counts binary"
    slices = fold_groups(
        map_batches(df, count_partition, schema), ["start"], merge_counts, schema
    )
    totals = np.zeros(num_buckets, np.int64)
    for start, counts in slices.collect():
        totals[start : start + _COUNTERS_PER_SLICE] = unpack_arrays(counts)[0]
    return totals


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
