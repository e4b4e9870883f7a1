"""Read stored tables as streams and run streaming queries, checkpointed in their output folder."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tillhouse.errors import IntegrityError, IncompleteTableError
from tillhouse.schema import LANDING_COLUMNS, LANDING_TABLE, LOAD_METADATA_SCHEMA
from tillhouse.session import (
    SHUFFLE_PARTITIONS,
    is_local,
    overriding,
    use_default_settings,
)
from tillhouse.sources import filesystem
from tillhouse.sources.folders import Folder

# Target number of micro-batches for processing a backlog, and the file limit for each.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
# Lower bound on rows per file when splitting a table just to give each core a file.
MIN_ROWS_PER_FILE = 10_000

SMALL_STATE_PARTITIONS = 4
_ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_file_stream_reader(
    backlog: DataFrame, every: str | None
) -> DataStreamReader:
    """Create a reader that processes the `backlog` input files in a few batches, then new files.

    A long-running stream (`every` is set) uses the maximum number of files per batch.
    """
    backlog_file_count = 0 if every else filesystem.count_input_files(backlog)
    files_per_batch = ceil(backlog_file_count / BACKLOG_BATCHES) or MAX_FILES_PER_BATCH
    return backlog.sparkSession.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=min(files_per_batch, MAX_FILES_PER_BATCH),
        # The default would skip files copied in with a modification time over a week old.
        maxFileAge="36500d",
    )


def read_table_stream(
    source: Folder, name: str, schema: str, target: Folder, every: str | None
) -> DataFrame:
    """Read a Parquet table's existing and newly appended rows as a stream.

    A single-file table cannot be monitored, so it is split into several files in the output
    folder. Each restart appends the source file's new rows to that copy.
    """
    source.require_finished(name)
    if not filesystem.is_folder(source.spark, source.path(name)):
        if every:
            raise ValueError(
                f"{source.path(name)} must be a folder to be watched for good."
            )
        source = _sync_feed_copy(source, name, schema, target.child("_feeds"))
    elif source.has(name, batch=0) and source.has(name, source.next_batch(name)):
        raise IncompleteTableError(
            f"The last batch of {source.path(name)} is unfinished."
        )
    return (
        create_file_stream_reader(source.read(name, schema), every)
        .schema(schema)
        .parquet(source.path(name))
    )


def _sync_feed_copy(source: Folder, name: str, schema: str, staging: Folder) -> Folder:
    """Sync the staged copy of a single-file table, writing one batch per version of the file."""
    marker = f"{staging.root}/{name}.{filesystem.get_file_version(source.spark, source.path(name))}.copied"
    if not filesystem.exists(source.spark, marker):
        df = source.read(name, schema)
        batch_id = staging.next_batch(name)
        if batch_id:
            staged_df = staging.read_before(name, schema, batch_id)
            if not staged_df.exceptAll(df).isEmpty():
                raise IntegrityError(
                    f"{source.path(name)} has lost rows that were streamed."
                )
            df = df.exceptAll(staged_df)
        write_settings = {
            "spark.sql.files.maxRecordsPerFile": str(_compute_rows_per_file(df))
        }
        with overriding(source.spark, write_settings):
            staging.publish_batch(name, batch_id, df)
        filesystem.touch(source.spark, marker)
    return staging


def _compute_rows_per_file(df: DataFrame) -> int:
    rows_per_batch = ceil(df.count() / BACKLOG_BATCHES)
    rows_per_core = ceil(
        rows_per_batch / df.sparkSession.sparkContext.defaultParallelism
    )
    return min(rows_per_batch, max(rows_per_core, MIN_ROWS_PER_FILE))


def read_landing_stream(
    source: str,
    target: Folder,
    every: str | None,
    columns: Sequence[str] = LANDING_COLUMNS,
) -> DataFrame:
    """Stream `columns` and the load metadata from the landing table in the `source` folder."""
    schema = ", ".join([*(f"{name} string" for name in columns), LOAD_METADATA_SCHEMA])
    return read_table_stream(
        Folder(target.spark, source), LANDING_TABLE, schema, target, every
    )


def use_large_state_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB with changelog checkpointing for state that grows with the data.

    Each partition has its own state store, so a local session defaults to one partition per core.
    """
    local_settings = {SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism)}
    return use_default_settings(
        spark, _ROCKSDB | local_settings if is_local(spark) else _ROCKSDB
    )


def use_small_state_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Use a few partitions, regardless of cluster size, for state bounded by the number of dates."""
    return overriding(spark, {SHUFFLE_PARTITIONS: str(SMALL_STATE_PARTITIONS)})


def run_streams(
    target: Folder,
    every: str | None,
    state_settings: AbstractContextManager[None] | None = None,
    **writers: DataStreamWriter,
) -> None:
    """Run streams over all available input, or indefinitely with `every` as the trigger interval.

    Each stream is checkpointed under its name in the output folder, so it can resume on restart.
    The streams start within `state_settings`, either `use_large_state_settings` or
    `use_small_state_settings`.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries: list[StreamingQuery] = []
    try:
        with state_settings or nullcontext():
            for name, writer in writers.items():
                checkpoint = _get_checkpoint_path(target, name)
                queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                )
        _await_all(queries)
    finally:
        for query in queries:
            query.stop()


def get_stream_progress(target: Folder, name: str) -> tuple[int, int]:
    """Return the named stream's committed and started batch counts."""

    def count_logged_batches(log_name: str) -> int:
        entries = filesystem.list_entry_names(
            target.spark, f"{_get_checkpoint_path(target, name)}/{log_name}"
        )
        return max((int(entry) + 1 for entry in entries if entry.isdigit()), default=0)

    return count_logged_batches("commits"), count_logged_batches("offsets")


def _get_checkpoint_path(target: Folder, name: str) -> str:
    return f"{target.root}/_checkpoints/{name}"


def _await_all(queries: list[StreamingQuery]) -> None:
    """Poll the queries until all terminate, so a failure is raised even while others still run."""
    while queries:
        queries = [query for query in queries if not query.awaitTermination(1)]
