"""Validation of incoming CSV files before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.schema import ARCHIVE_TABLE, LANDING_COLUMNS
from tillhouse.session import LONG_TEXT_SETTINGS, use_default_settings
from tillhouse.sources.deliveries import open_inbox
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import materialize, passing_folder
from tillhouse.sources.tables import read_archive

_HEADER = ",".join(f'(?:{name}|"{name}")' for name in LANDING_COLUMNS)
_HEADER_PREFIX_PATTERN = rf"\A\x{{FEFF}}?{_HEADER}(?:\r?\n|\z)"


def check_csv_files(spark: SparkSession, source: str) -> DataFrame:
    """Report each file's load status, record counts, header validity and the file it duplicates.

    Files are validated with the same reader used for ingestion. `source` is a folder containing
    the archive table `csv_files`, or a folder of CSV files, in which case `file_path` is included.
    """
    is_archive = Folder(spark, source).has(ARCHIVE_TABLE)
    text = F.col("csv_text")
    with passing_folder(spark) as scratch, use_default_settings(
        spark, LONG_TEXT_SETTINGS
    ):
        inbox = open_inbox(source, scratch)
        entries = inbox.read(
            scratch.replace("files", inbox.files()), scratch, columns=()
        ).entries
        join_keys = ["file_id"] if is_archive else ["file_id", "file_path"]
        contents = (
            read_archive(spark, source) if is_archive else inbox.texts()
        ).select(
            *join_keys,
            text.rlike(_HEADER_PREFIX_PATTERN).alias("header_ok"),
            F.sha2(text, 256).alias("content"),
        )
        files = materialize(entries.join(contents, join_keys))

    originals = files.groupBy("content").agg(F.min("file_id").alias("original"))
    copy_of = F.nullif("original", "file_id").alias("copy_of")
    return skew_join(files, originals, "content").select(
        *join_keys, "status", "records", "bad_records", "header_ok", copy_of
    )
