"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus table directory.
All stages except the last preserve the input columns.
"""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.language import fit_languages, filter_by_language_score
from tillhouse.llm.queries import read_corpus_table, training_pieces
from tillhouse.llm.secrets import redact_secrets
from tillhouse.sources.scratch import resolve_output_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set `lang` to the predicted language and drop documents with a low confidence score."""
    return filter_by_language_score(docs, fit_languages(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity on 5-word shingles, keeping the first of each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a packed sequence."""
    return training_pieces(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    *,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to `<out_dir>/<stage>.parquet`.

    With `resume`, stages completed by the previous run in `out_dir` are skipped, so the input
    must not have changed since that run.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    stage_names = [name for name, _ in STAGES]
    completed_stages = (
        list(takewhile(output_folder.is_complete, stage_names)) if resume else []
    )
    # Invalidate pending stages up front so stale output does not look complete if this run fails.
    output_folder.mark_unfinished(*stage_names[len(completed_stages) :])
    for name, stage in STAGES:
        if name in completed_stages:
            docs = output_folder.read(name)
        else:
            docs = output_folder.replace(name, stage(spark, docs, sf_dir))
    return docs
