"""Streaming loads: CSV files into the landing table, and landing rows into the star schema.

Each job processes the available input and returns its result, or runs indefinitely if `every` is
set (such as "1 minute"). Restarting with the same `out_dir` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.numbering import DERIVED_IDS, IdSpace, assign_surrogate_keys
from tillhouse.plans.growth import IncrementalStar
from tillhouse.plans.landing import file_measures, land_files, landed_records
from tillhouse.plans.merge import MERGED_LOADS_TABLE
from tillhouse.quality.constraints import validate_star
from tillhouse.schema import SELLER, STAR_SOURCE_COLUMNS, STAR_TABLES
from tillhouse.session import WIDE_ROW_SETTINGS, use_default_settings
from tillhouse.sources.deliveries import (
    Backlog,
    Inbox,
    listing_in_few_tasks,
    open_inbox,
)
from tillhouse.sources.folders import BATCH_COLUMN
from tillhouse.sources.scratch import resolve_output_folder, passing_folder
from tillhouse.streaming.feeds import (
    create_file_stream_reader,
    get_stream_progress,
    run_streams,
    read_landing_stream,
)
from tillhouse.streaming.sinks import UpsertedTable
from tillhouse.warehouse.cleaning import parse_sales

SELLERS = UpsertedTable(
    SELLER.name, f"{SELLER.schema}, loaded_at timestamp_ntz", key=["email"]
)

# These columns break ties on `loaded_at`: the row with the greatest values counts as the latest.
_SELLER_DETAILS = ["first_name", "last_name", "country", "postal_code"]


def stream_csv_landing(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Ingest each arriving CSV file into the landing table once, and return per-file metrics."""
    target = resolve_output_folder(spark, out_dir)
    inbox = open_inbox(source, target)
    backlog = Backlog(inbox)

    def ingest_batch(files: DataFrame, batch_id: int) -> None:
        batch_inbox = backlog if backlog.holds(files) else Inbox(spark, inbox.root)
        land_files(batch_inbox, target, files.unionByName(batch_inbox.hidden_files()))

    with listing_in_few_tasks(spark):
        file_stream = inbox.arrivals(create_file_stream_reader(backlog.files(), every))
        run_streams(
            target, every, landing=file_stream.writeStream.foreachBatch(ingest_batch)
        )
    if not (hidden_files := inbox.hidden_files()).isEmpty():
        land_files(inbox, target, hidden_files)
    return file_measures(landed_records(target)).drop("empty_fields")


def stream_star_load(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Load the landing stream into the star, one sale per row, and return per-table check results."""
    target = resolve_output_folder(spark, out_dir)
    star = IncrementalStar(target)
    # The star uses the stream's batch ids, so all of its batches must come from this stream.
    committed_batches, started_batches = get_stream_progress(target, "star")
    if (
        target.has(MERGED_LOADS_TABLE)
        or not committed_batches <= star.next_batch() <= started_batches
    ):
        raise ValueError(f"The star in {target.root} was not grown by this stream.")

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < star.next_batch():
            return
        # Stage the batch as Parquet so each of the ten tables reads only the columns it needs.
        with passing_folder(spark) as temp_folder:
            star.append(parse_sales(temp_folder.replace("landed", batch_df)), batch_id)

    landing_df = read_landing_stream(source, target, every).select(*STAR_SOURCE_COLUMNS)
    with use_default_settings(spark, WIDE_ROW_SETTINGS):
        run_streams(target, every, star=landing_df.writeStream.foreachBatch(load_batch))
    return validate_star(
        {t: target.read_or_empty(t.name, t.schema) for t in STAR_TABLES}
    )


def stream_upsert_sellers(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Upsert each seller's most recently loaded attributes and return the seller dimension.

    The table stores each row's load timestamp, so a late-arriving older row does not overwrite a
    newer one.
    """
    target = resolve_output_folder(spark, out_dir)
    # Sellers with colliding email hashes are assigned ids together, so fetch all of them.
    hash_id = DERIVED_IDS.home(["email"]).alias("home")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        versions = (
            SELLERS.versions(target, batch_id)
            .drop(BATCH_COLUMN)
            .withColumn("home", hash_id)
        )
        affected_sellers = versions.join(
            batch_df.select(hash_id).distinct(), "home", "semi"
        ).drop("home")
        SELLERS.upsert(target, upsert_sellers(affected_sellers, batch_df), batch_id)

    landing_df = read_landing_stream(
        source, target, every, list(SELLER.sources.values())
    )
    seller_columns = [
        F.col(column).alias(name) for name, column in SELLER.sources.items()
    ]
    seller_updates = landing_df.select(*seller_columns, "loaded_at")
    run_streams(
        target, every, sellers=seller_updates.writeStream.foreachBatch(upsert_batch)
    )
    return SELLERS.read(target).select("seller_id", "email", *_SELLER_DETAILS)


def upsert_sellers(
    existing_df: DataFrame, updates_df: DataFrame, id_space: IdSpace = DERIVED_IDS
) -> DataFrame:
    """Return each seller's latest record, keeping existing ids and assigning ids to new sellers."""
    latest_record = F.max(F.struct("loaded_at", *_SELLER_DETAILS)).alias("newest")
    sellers = (
        existing_df.unionByName(updates_df, allowMissingColumns=True)
        .groupBy("email")
        .agg(F.max("seller_id").alias("seller_id"), latest_record)
        .select("seller_id", "email", "newest.*")
    )
    return assign_surrogate_keys(sellers, ["email"], "seller_id", id_space).select(
        existing_df.columns
    )
