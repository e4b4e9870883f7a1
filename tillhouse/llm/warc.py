"""Read and write Zstandard-compressed web archives (WARC).

An archive starts with a skippable frame containing its dictionary, followed by one frame per WARC
record. Archives are written through Spark's built-in file formats, so any storage that Spark
supports works and failed tasks leave no partial files.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import nullcontext
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.streamed_bytes import streamed
from tillhouse.llm.tasks import batch_by_weight, map_batches, iter_rows
from tillhouse.llm.warc_frames import (
    TRAILER_FRAME_HEADER,
    CorruptArchiveError,
    compress_archive,
    decompress_archive,
)
from tillhouse.llm.warc_records import (
    RECORD_SCHEMA,
    Record,
    format_record,
    parse_record,
)
from tillhouse.operators.joins import skew_join
from tillhouse.sources import filesystem
from tillhouse.sources.scratch import materialize

SUFFIX = ".warc.zst"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**25,
) -> None:
    """Write one record per row of `pages(page_id, url, html)` to a new directory of archives.

    The payload is the UTF-8 encoded html, or empty if it is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest id becomes a response record and
    the others become revisit records. Rows tied for the largest id, such as duplicate rows, are all
    responses, and null ids sort lowest. A missing url is written as `about:blank`. Extra columns
    are ignored.

    The writer rolls over to a new archive once the uncompressed records reach `archive_bytes`.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("binary"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    duplicates = materialize(
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    revisit_target = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original.page_id")), F.col("original")
    )
    output_pages = skew_join(
        hashed_pages, duplicates, "content", census=duplicates, weight="copies"
    ).select("page_id", "url", "payload", revisit_target.alias("original"))

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        records = (format_record(*page, date) for page in iter_rows(batches))
        for group in batch_by_weight(records, len, archive_bytes):
            yield (compress_archive(group) + TRAILER_FRAME_HEADER,)

    # The text writer emits each row's bytes unchanged; its line separator completes the trailer frame.
    files = map_batches(output_pages, build_archives, "archive binary").select(
        F.col("archive").cast("string")
    )
    files.write.options(maxRecordsPerFile=1, compression="none").text(
        output_dir, lineSep="\n"
    )
    filesystem.change_suffix(pages.sparkSession, output_dir, ".txt", SUFFIX)


def read_archives(
    spark: SparkSession,
    input_dir: str,
    *,
    strict: bool = False,
    max_record_bytes: int = 2**28,
    whole_bytes: int = 2**26,
) -> DataFrame:
    """Read a directory of `.warc.zst` files as one row per record, with its `archive` and `offset`.

    Headers, lengths, digests and frame checksums are validated. A record that is invalid or exceeds
    `max_record_bytes` produces a row with `error` set and all other record fields null, and reading
    resumes at the next frame; with `strict` it fails the job. `payload` is the raw body after the
    HTTP headers. Revisit records have no payload; see `resolve_revisit_records`.

    Spark loads archives of up to `whole_bytes` into memory. Larger archives, of any size, are
    streamed within the task by pyarrow, which needs access to their storage. Both paths produce
    the same rows.
    """

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for path, content in iter_rows(batches):
            with streamed(path) if content is None else nullcontext(content) as archive:
                for offset, frame in decompress_archive(archive, max_record_bytes):
                    record = _parse_record_or_error(frame)
                    if strict and record.error:
                        raise ValueError(
                            f"{path} is damaged at byte {offset}: {record.error}"
                        )
                    yield path, offset, *record

    reader = spark.read.options(pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)
    files = reader.load(input_dir, "binaryFile")
    is_small = F.col("_metadata.file_size") <= whole_bytes
    small_files = files.filter(is_small).select("_metadata.file_path", "content")
    large_files = files.filter(~is_small).select("_metadata.file_path", F.lit(None))
    schema = f"archive string, offset bigint, {RECORD_SCHEMA}"
    return map_batches(small_files.union(large_files), read_records, schema)


def resolve_revisit_records(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload from its response and add the response's page id as `refers_to`.

    Drop the `payload` column first if only its size and digest are needed. Revisits with no
    matching response in `records` keep their nulls.
    """
    records = materialize(records)
    payload_columns = [
        name for name in ("payload", "payload_bytes") if name in records.columns
    ]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = records.filter(~is_revisit).select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *payload_columns,
    )
    resolved = skew_join(
        records.filter(is_revisit).drop(*payload_columns),
        responses.dropDuplicates(["refers_to_record"]),
        "refers_to_record",
    )
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _parse_record_or_error(frame: bytes | CorruptArchiveError) -> Record:
    if isinstance(frame, CorruptArchiveError):
        return Record(error=str(frame))
    try:
        return parse_record(frame)
    except CorruptArchiveError as error:
        return Record(error=str(error))
