"""Unique, deterministic surrogate ids.

Each row hashes to one of a fixed number of slots, and rows within a slot are ordered by value:

    id = first + slot + slots * (index within the slot)

This needs no global sort or counter, and a hash collision only adds a row to a slot. With few
slots the ids are nearly consecutive. With very many, almost every row is alone in its slot, so its
id can be computed from its values without a join.

Rows read from Parquet can instead be numbered by file position, which avoids a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.hashing import key_hash
from tillhouse.sources import filesystem

MAX_ID = 2**63 - 1
DUPLICATES_PER_CHUNK = 50_000
# Limit on input files, as their offsets (one row per file) are sorted in one task and broadcast.
MAX_NUMBERED_FILES = 1_000_000


@dataclass(frozen=True)
class IdSpace:
    """The id range from `first` to `last`, interleaved across `slots` hash slots."""

    first: int = 1
    last: int = MAX_ID
    slots: int = 2**16

    def above(self, max_used_id: int | None) -> IdSpace:
        """Return the id space after `max_used_id`, or this one if it is None or out of range."""
        in_range = max_used_id is not None and self.first <= max_used_id <= self.last
        return replace(self, first=max_used_id + 1) if in_range else self

    def home(self, key_cols: Sequence[str]) -> Column:
        """Return a row's base id: the first id of the slot that it hashes to."""
        return F.pmod(key_hash(key_cols), F.lit(self.slots)) + self.first

    def is_displaced(self, assigned_id: Column) -> Column:
        """Check whether an id belongs to a row that was not first in its slot."""
        return assigned_id >= self.first + self.slots

    def at(self, base_id: Column, index: Column, slots: Column | None = None) -> Column:
        """Return the id at `index` within a slot. Fails the job if the id range is exhausted."""
        slots = F.lit(self.slots) if slots is None else slots
        assigned_id = F.try_add(base_id, F.try_multiply(index.cast("bigint"), slots))
        exhausted_error = F.raise_error(
            f"No ids are left between {self.first} and {self.last}."
        )
        return F.when(assigned_id <= self.last, assigned_id).otherwise(exhausted_error)


COMPACT_IDS = IdSpace()
INT_IDS = IdSpace(last=2**31 - 1)
DERIVED_IDS = IdSpace(slots=2**59)


def assign_surrogate_keys(
    df: DataFrame, key_cols: Sequence[str], id_col: str, id_space: IdSpace
) -> DataFrame:
    """Assign a surrogate key to each row of a DataFrame that is unique on `key_cols`.

    If an earlier call already populated `id_col` for some rows, those rows sort first within their
    slots and so keep their ids.
    """
    existing_first = [F.asc_nulls_last(id_col)] if id_col in df.columns else []
    slot_window = Window.partitionBy("_home").orderBy(*existing_first, *key_cols)
    return (
        df.withColumn("_home", id_space.home(key_cols))
        .withColumn("_place", F.row_number().over(slot_window) - 1)
        .withColumn(id_col, id_space.at(F.col("_home"), F.col("_place")))
        .drop("_home", "_place")
    )


def assign_row_ids(
    df: DataFrame,
    id_col: str,
    id_space: IdSpace = COMPACT_IDS,
    run_length: int = DUPLICATES_PER_CHUNK,
) -> DataFrame:
    """Assign a unique id to every row, including duplicates.

    Duplicates are shuffled as one row with a count. A large count is split into chunks that hash
    to different slots, so no task has to write out all copies of a row.
    """
    # Cap the chunk size so that, in a small id space, a chunk uses only a fraction of a slot's ids.
    run_length = max(
        1, min(run_length, (id_space.last - id_space.first) // id_space.slots // 128)
    )
    copies = F.col("_copies")
    chunk_start = F.col("_run")
    key_cols = [*df.columns, "_run"]
    chunks = (
        df.groupBy(df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_run", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(run_length)))
        )
        .withColumns(
            {
                "_copies": F.least(copies - chunk_start, F.lit(run_length)),
                "_home": id_space.home(key_cols),
            }
        )
    )
    slot_window = (
        Window.partitionBy("_home")
        .orderBy(key_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        chunks.withColumn("_end", F.sum(copies).over(slot_window))
        .withColumn(
            "_place", F.explode(F.sequence(F.col("_end") - copies, F.col("_end") - 1))
        )
        .select(id_space.at(F.col("_home"), F.col("_place")).alias(id_col), *df.columns)
    )


def with_line_numbers(df: DataFrame) -> DataFrame | None:
    """Add `_line`, a unique zero-based row number, and `_lines`, its exclusive upper bound.

    The rows must come from a single Parquet table, each at most once. The number is the row's index
    in its file plus that file's offset. Returns None if `df` has no file metadata or reads too many
    files.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return None
    if filesystem.count_input_files(df) > MAX_NUMBERED_FILES:
        return None
    indexed = df.withColumns({"_file": metadata.file_path, "_line": metadata.row_index})
    files = indexed.groupBy("_file").agg((F.max("_line") + 1).alias("size"))
    running_window = Window.orderBy("_file")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = files.select(
        "_file",
        (F.sum("size").over(running_window) - F.col("size")).alias("_offset"),
        F.sum("size").over(full_window).alias("_lines"),
    )
    joined = indexed.join(F.broadcast(offsets), "_file")
    return joined.withColumn("_line", F.col("_line") + F.col("_offset")).drop(
        "_file", "_offset"
    )
