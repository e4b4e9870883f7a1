"""Spark session setup for command-line jobs and concurrent execution of independent steps."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Defaults for command-line jobs, unless overridden through `spark-submit`.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Settings that must be applied at session startup. One star schema build generates more classes
# than the default codegen cache holds, so a stream would recompile them for every micro-batch.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Disable whole-stage codegen for steps that use all 50 landing columns. The generated method is
# too large for the JVM to compile well and runs about half as fast as separate operators.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.maxFields": "40"}

# For tables that store a whole file per row, so that a task doesn't buffer thousands at once.
LONG_TEXT_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "32"}


def create_job_session(name: str) -> SparkSession:
    """Get or create a session whose master, resources and shared folder come from `spark-submit`."""
    builder = SparkSession.builder.appName(f"tillhouse {name}")
    return builder.config(map=STARTUP_SETTINGS).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply the settings that are not already set on the session."""
    missing_settings = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    return overriding(spark, missing_settings)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )


def run_concurrently(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `step` on each item concurrently, so that small tables don't leave the cluster idle.

    Waits for all steps before raising an error, so a failed job leaves no writes in progress.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(step), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
