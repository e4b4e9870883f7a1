"""Resumable end-to-end rebuild of the warehouse from CSV files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.landing import land_files, landed_records
from tillhouse.plans.marts import mart_totals, write_marts
from tillhouse.plans.star import write_star
from tillhouse.quality.constraints import validate_star
from tillhouse.sources import filesystem
from tillhouse.sources.deliveries import open_inbox
from tillhouse.sources.scratch import resolve_output_folder
from tillhouse.sources.tables import StoredStar
from tillhouse.warehouse.cleaning import parse_sales
from tillhouse.warehouse.marts import SALES_MARTS

log = logging.getLogger(__name__)


def rebuild_warehouse_from_files(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    *,
    run: str = "initial",
    exact_customers: bool = False,
) -> DataFrame:
    """Ingest the source files, build the star and the marts, and return each mart's totals.

    Each stage writes a completion marker under `_runs/<run>`. Restarting with the same `run` skips
    completed stages and reruns the interrupted one. A new `run`, such as the current date, ingests
    the files that have arrived since and rebuilds the downstream tables.
    """
    target = resolve_output_folder(spark, out_dir)

    def ingest_files() -> None:
        land_files(open_inbox(source, target), target)

    def build_star() -> None:
        sales = parse_sales(landed_records(target))
        validate_star(write_star(sales, target, exact_customers=exact_customers))

    def build_marts() -> None:
        write_marts(StoredStar(spark, target), target)

    for name, stage in {
        "landing": ingest_files,
        "star": build_star,
        "marts": build_marts,
    }.items():
        marker = f"{target.root}/_runs/{run}/{name}.done"
        if filesystem.exists(spark, marker):
            log.info("Stage %s of run %s has finished before", name, run)
            continue
        stage()
        filesystem.touch(spark, marker)
    return mart_totals({mart: target.read(mart.name) for mart in SALES_MARTS})
