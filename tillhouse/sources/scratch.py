"""Temporary tables in the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local, use_default_settings
from tillhouse.sources import filesystem
from tillhouse.sources.folders import Folder

_WORK_ROOT_KEY = "tillhouse.workRoot"


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def _get_work_root(spark: SparkSession) -> str:
    configured_root = spark.conf.get(_WORK_ROOT_KEY, None)
    return (
        configured_root
        or f"{get_shared_root(spark)}/tillhouse-{spark.sparkContext.applicationId}"
    )


@contextmanager
def tidy_workspace(spark: SparkSession) -> Iterator[None]:
    """Store the block's temporary tables in a new folder and delete it on exit.

    A job's result may read from temporary tables, so it must be consumed inside the block.
    """
    with filesystem.own_subfolder(spark, get_shared_root(spark)) as path:
        with use_default_settings(spark, {_WORK_ROOT_KEY: path}):
            yield


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> Folder:
    """Return a job's output folder: `out_dir` if given, otherwise a new one in shared storage."""
    root = (
        str(out_dir).rstrip("/")
        if out_dir
        else f"{_get_work_root(spark)}/{uuid4().hex}"
    )
    return Folder(spark, root, private=not out_dir)


@contextmanager
def passing_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a temporary folder for tables that are only needed inside the block."""
    with filesystem.own_subfolder(spark, _get_work_root(spark)) as path:
        yield Folder(spark, path, private=True)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame and read it back to truncate lineage and get accurate size statistics."""
    return resolve_output_folder(df.sparkSession).replace("rows", df)
