"""Document quality filtering by perplexity under a language model trained on trusted text."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.kneser_ney import UNITS_PER_NAT, TrigramModel, score_documents
from tillhouse.llm.tasks import MAX_BROADCAST_IDS
from tillhouse.operators.joins import skew_join
from tillhouse.operators.quantiles import compute_exact_quantiles
from tillhouse.sources.scratch import materialize


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep documents labelled good, and never bad or toxic, in `labels(doc_id, quality, toxic)`.

    Uses a broadcast join for up to `MAX_BROADCAST_IDS` trusted IDs and a shuffle join otherwise.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    is_trusted = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    trusted_ids = materialize(doc_labels.filter(is_trusted).select("doc_id"))
    can_broadcast = trusted_ids.count() <= MAX_BROADCAST_IDS
    return docs.join(
        F.broadcast(trusted_ids) if can_broadcast else trusted_ids, "doc_id", "semi"
    )


def classify_by_perplexity(
    docs: DataFrame,
    model: TrigramModel,
    *,
    keep_share: Fraction = Fraction(9, 10),
    passes: int = 3,
) -> DataFrame:
    """Return (doc_id, lang, n_tokens, perplexity, threshold, keep) for each row of `docs`.

    Perplexity is not comparable across languages, so each `lang`, including null, has its own
    threshold: the exact `keep_share` quantile over its documents. Documents at or below the
    threshold are kept, so ties get the same result.

    Rows that share a `doc_id` are scored as one document. Documents with a null ID or no words have
    null perplexity and are not kept. Only the `doc_id`, `lang` and `text` columns are used.
    """
    doc_langs = docs.select(F.col("doc_id").cast("bigint"), "lang")
    scored_df = materialize(
        skew_join(
            doc_langs, score_documents(docs, model, passes=passes), "doc_id"
        ).withColumn("per_token", F.expr("surprisal DIV n_tokens"))
    )
    thresholds = materialize(
        compute_exact_quantiles(scored_df, "lang", "per_token", {"limit": keep_share})
    )

    def to_perplexity(surprisal_col: str) -> Column:
        return F.exp(F.col(surprisal_col) / UNITS_PER_NAT)

    return skew_join(scored_df, thresholds, "lang", null_safe=True).select(
        "doc_id",
        "lang",
        F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"),
        to_perplexity("per_token").alias("perplexity"),
        to_perplexity("limit").alias("threshold"),
        F.coalesce(F.col("per_token") <= F.col("limit"), F.lit(False)).alias("keep"),
    )
