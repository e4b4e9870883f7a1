"""Jobs that run the operators on a folder of corpus tables. Each job takes `(spark, source)`.

The folder holds `documents`, `labels`, `benchmark`, `pages` and `embeddings`, as `<name>.parquet`.
"""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import neighbours, warc
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.jaccard import find_near_duplicate_groups
from tillhouse.llm.kneser_ney import train_trigrams
from tillhouse.llm.language import fit_languages, identify_languages
from tillhouse.llm.licenses import recognise_licenses
from tillhouse.llm.packing import pack_documents, explode_pieces
from tillhouse.llm.quality import classify_by_perplexity, filter_trusted_documents
from tillhouse.llm.secrets import FORMAT_RULES, GENERIC_RULES, find_secrets
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import resolve_output_folder

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return Folder(spark, str(source)).read(name)


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using a model trained on trusted documents.

    Trusted documents are in the training set, so they score better than others of similar quality.
    """
    docs = read_corpus_table(spark, source, "documents")
    model = train_trigrams(
        filter_trusted_documents(docs, read_corpus_table(spark, source, "labels"))
    )
    return classify_by_perplexity(docs, model)


def archived_pages(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's record metadata."""
    archive_dir = resolve_output_folder(spark, out_dir).child("archives").root
    warc.write_archives(read_corpus_table(spark, source, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir, strict=True).drop("payload")
    return warc.resolve_revisit_records(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a hash of generic matches.

    The span of an assignment runs from its keyword to the end of its value.
    """
    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    rules = [
        *(rule._replace(whole_match=True) for rule in GENERIC_RULES),
        *FORMAT_RULES,
    ]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return find_secrets(
        read_corpus_table(spark, source, "documents"), rules=rules
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    docs = read_corpus_table(spark, source, "documents")
    return find_near_duplicate_groups(docs, words=3, threshold=Fraction(9, 10))


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's license sentences, licenses and most restrictive license class."""
    docs = read_corpus_table(spark, source, "documents")
    return recognise_licenses(docs).select("doc_id", "licensing.*")


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and summarise the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, source, name) for name in ("documents", "benchmark")
    )
    contamination_df = find_contamination(docs, benchmark).select(
        "doc_id", "contamination.*"
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the five nearest neighbours by cosine for each embedding whose ID is divisible by 50."""
    embeddings = read_corpus_table(spark, source, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 50 == 0)
    return neighbours.search_index(neighbours.build_index(embeddings), queries, count=5)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, excluding the 20% `held_out` split from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_corpus_table(spark, source, "documents")
    return identify_languages(docs, fit_languages(docs.filter(~is_held_out))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("language.label").alias("lang_pred"),
        "language.score",
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the pieces with token IDs and checksums.

    The vocabulary is read from `tokenizer_dir`, or else the `TOKENIZER_DIR` environment variable.
    """
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    sequences = pack_documents(
        docs, vocab_path, end_id=END_OF_DOCUMENT_ID, by_word=True
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packing_plan(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    docs = read_corpus_table(spark, source, "documents")
    return training_pieces(docs, tokenizer_dir).drop("token_ids")


CORPUS_JOBS = {
    job.__name__: job
    for job in (
        document_languages,
        duplicate_groups,
        benchmark_overlap,
        secret_findings,
        document_licenses,
        document_quality,
        packing_plan,
        archived_pages,
        nearest_embeddings,
    )
}
