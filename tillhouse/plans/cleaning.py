"""Jobs that clean the landing table before the star schema is built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import IntegrityError
from tillhouse.operators.portions import in_portions
from tillhouse.schema import LANDING_COLUMNS, LANDING_TABLE
from tillhouse.session import WIDE_ROW_SETTINGS, use_default_settings, run_concurrently
from tillhouse.sources.scratch import resolve_output_folder
from tillhouse.sources.tables import (
    Source,
    materialize_if_jdbc,
    open_store,
    read_landing,
    require_no_path_overlap,
)
from tillhouse.warehouse.cleaning import (
    split_valid_and_invalid,
    parse_sales,
    without_copies,
)

ACCEPTED_TABLE = "accepted_sales"
QUARANTINE_TABLE = "quarantined_sales"


def clean_raw_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return every landing row with parsed dates and numbers, and its line total."""
    return parse_sales(read_landing(spark, source)).drop("loaded_at")


def quarantine_raw_sales(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Split landing rows into accepted and quarantine tables, and list the quarantined rows.

    Accepted rows are written with parsed types; quarantined rows keep their raw strings and are
    tagged with their rejection reasons.
    """
    landing_df = materialize_if_jdbc(source, read_landing(spark, source))
    target = resolve_output_folder(spark, out_dir)
    outputs = dict(
        zip((ACCEPTED_TABLE, QUARANTINE_TABLE), split_valid_and_invalid(landing_df))
    )
    with use_default_settings(spark, WIDE_ROW_SETTINGS):
        written = run_concurrently(
            spark, lambda name: target.replace(name, outputs[name]), outputs
        )

    output_count = sum(df.count() for df in written.values())
    input_count = landing_df.count()
    if output_count != input_count:
        raise IntegrityError(
            f"{input_count} landed rows became {output_count} accepted or quarantined."
        )
    return written[QUARANTINE_TABLE].select("load_id", "id", "faults", "bad_columns")


def accepted_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Read the typed rows that `quarantine_raw_sales` accepted and wrote to `source`."""
    return open_store(spark, source).read(ACCEPTED_TABLE)


def drop_resent_rows(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the landing table deduplicated on all 50 columns.

    Each row keeps the metadata of its earliest load and records its occurrence count in `copies`.
    """
    target = resolve_output_folder(spark, out_dir)
    require_no_path_overlap(source, target)
    with use_default_settings(spark, WIDE_ROW_SETTINGS), in_portions(
        read_landing(spark, source)
    ) as landing_df:
        written = target.replace(LANDING_TABLE, without_copies(landing_df))
    return written.select(
        *LANDING_COLUMNS, F.col("load_id").alias("first_load_id"), "copies"
    )
