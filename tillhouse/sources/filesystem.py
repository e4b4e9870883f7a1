"""Hadoop FileSystem helpers that work with any storage backend the cluster uses."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _qualify_path(spark: SparkSession, path: str):
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def get_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return a folder's canonical, fully qualified URI with a trailing slash."""
    return _qualify_path(spark, folder).toString().rstrip("/") + "/"


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute path."""
    return _qualify_path(spark, path).depth()


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def find_hidden_entries(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Recursively find paths in a folder that Spark ignores as hidden but that may contain data.

    Matches `_*` names other than Spark's own markers, and dot-prefixed names ending in `suffix`.
    """
    fs, _ = _get_filesystem_and_path(spark, folder)
    root = get_folder_uri(spark, folder)
    hidden_paths = []
    glob_prefix = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", root)

    def glob_entries(pattern: str):
        return (
            fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(glob_prefix + pattern))
            or ()
        )

    while len(glob_entries("*")):
        for entry in glob_entries(f"{{_*,.*{suffix}}}"):
            path = entry.getPath().toString().removeprefix(root)
            is_marker = path.rpartition("/")[2] in (
                "_SUCCESS",
                "_temporary",
                "_spark_metadata",
            )
            if not is_marker and (entry.isDirectory() or entry.getLen()):
                hidden_paths.append(path)
        glob_prefix += "[^_.]*/"
    return hidden_paths


def get_file_version(spark: SparkSession, path: str) -> str:
    """Return a version string of the file's size and modification time, for change detection."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getLen()}-{status.getModificationTime()}"


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching each name from the JVM."""
    return len(df._jdf.inputFiles())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


@contextmanager
def marked(spark: SparkSession, path: str) -> Iterator[None]:
    """Create a marker file and delete it only if the block completes successfully."""
    fs, marker_path = _get_filesystem_and_path(spark, path)
    fs.create(marker_path, True).close()
    yield
    fs.delete(marker_path, False)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not already exist."""
    (fs, src), (_, dst) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, new_path)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"{path} could not be renamed to {new_path}.")


def change_suffix(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Replace `old_suffix` with `new_suffix` on all matching file names in a folder."""
    for name in list_entry_names(spark, folder):
        if name.endswith(old_suffix):
            rename(
                spark,
                f"{folder}/{name}",
                f"{folder}/{name.removesuffix(old_suffix)}{new_suffix}",
            )


@contextmanager
def own_subfolder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary folder under `parent` and delete it on exit."""
    path = f"{parent}/{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
