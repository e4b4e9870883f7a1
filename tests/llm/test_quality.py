"""Test the sharded Kneser-Ney model against a reference model, and the classifier against labels."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from math import ceil, log

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    create_documents_df,
    create_df,
    split_words,
)
from tests.support import to_multiset
from tillhouse.llm import kneser_ney
from tillhouse.llm.kneser_ney import (
    UNITS_PER_NAT,
    VOCABULARY_SIZE,
    score_documents,
    train_trigrams,
)
from tillhouse.llm.quality import classify_by_perplexity, filter_trusted_documents
from tillhouse.llm.queries import read_corpus_table


def extract_trigrams(text: str | None) -> list[tuple]:
    words = split_words(text)
    return list(zip(["", "", *words], ["", *words], [*words, ""])) if words else []


class ReferenceKneserNey:
    """In-memory reference implementation of the Kneser-Ney trigram model."""

    def __init__(self, texts: list[str | None]):
        self.orders, counts = [], Counter(
            ngram for text in texts for ngram in extract_trigrams(text)
        )
        for _ in range(3):
            n = Counter(counts.values())
            scale = n[1] / (n[1] + 2 * n[2])
            discounts = [0, *(k - (k + 1) * scale * n[k + 1] / n[k] for k in (1, 2, 3))]
            counts_by_context = defaultdict(Counter)
            for ngram, count in counts.items():
                counts_by_context[ngram[:-1]][ngram[-1]] = count
            self.orders.insert(0, (counts_by_context, discounts))
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram: tuple) -> float:
        prob = 1 / VOCABULARY_SIZE
        for context_length, (counts_by_context, discounts) in enumerate(self.orders):
            if word_counts := counts_by_context.get(ngram[2 - context_length : 2]):
                total_discount = sum(
                    discounts[min(count, 3)] for count in word_counts.values()
                )
                discounted_count = (
                    word_counts[ngram[2]] - discounts[min(word_counts[ngram[2]], 3)]
                )
                prob = (discounted_count + total_discount * prob) / word_counts.total()
        return prob


def random_skewed_text(rng: random.Random, n_words: int) -> str:
    """Generate random text in which one word accounts for about a third of the tokens."""
    words = (f"w{int(900 ** rng.random())}" for _ in range(n_words))
    return " ".join("The" if rng.random() < 1 / 3 else word for word in words)


@pytest.fixture(scope="module")
def trusted() -> list[str | None]:
    rng = random.Random(12)
    return [
        None,
        "",
        "x",
        *(random_skewed_text(rng, rng.randrange(120)) for _ in range(80)),
    ]


@pytest.fixture(scope="module")
def model(spark, trusted):
    return train_trigrams(
        create_documents_df(spark, trusted, parts=3), words_per_shard=300
    )


def test_reference_probabilities_sum_to_one(trusted):
    reference = ReferenceKneserNey(trusted)
    words = {ngram[2] for text in trusted for ngram in extract_trigrams(text)}
    for context in [("the", "the"), ("", ""), ("unseen", "w1"), ("w1", "unseen")]:
        unseen_mass = (VOCABULARY_SIZE - len(words)) * reference.probability(
            (*context, "unseen")
        )
        assert unseen_mass + sum(
            reference.probability((*context, w)) for w in words
        ) == pytest.approx(1)


def test_scores_match_reference_model(spark, trusted, model, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_CENSUS_FRACTION", 1.0)
    rng = random.Random(13)
    reference = ReferenceKneserNey(trusted)
    texts = [
        *EDGE_CASE_TEXTS,
        *trusted[:20],
        *(random_skewed_text(rng, 80) for _ in range(40)),
    ]
    texts = ["w2 w3 " * 3000, *texts, "w2 w3 " * 3000]
    scores = score_documents(
        create_documents_df(spark, texts, parts=3), model, passes=2
    ).collect()
    nonempty_doc_ids = [i for i, text in enumerate(texts) if split_words(text)]
    assert sorted(row.doc_id for row in scores) == nonempty_doc_ids
    for doc_id, n_tokens, surprisal in scores:
        ngram_counts = Counter(extract_trigrams(texts[doc_id]))
        expected = -sum(
            count * log(reference.probability(ngram))
            for ngram, count in ngram_counts.items()
        )
        assert n_tokens == ngram_counts.total()
        assert surprisal / UNITS_PER_NAT == pytest.approx(expected, rel=1e-6)


def test_words_do_not_collide_in_large_vocabulary(spark, trusted):
    rare_texts = [" ".join(f"r{i}x{n}" for n in range(1000)) for i in range(300)]
    reference = ReferenceKneserNey([*trusted, *rare_texts])
    model = train_trigrams(create_documents_df(spark, [*trusted, *rare_texts]))
    texts = ["r7x1 r7x2 r7x3", "the r9x999", "r5x0 w1 junk r5x2", "junk"]
    unseen_words = [f"junk{n}" for n in range(2000)]
    scores_df = score_documents(
        create_documents_df(spark, [*texts, *unseen_words]), model, passes=1
    )
    surprisals = [row.surprisal for row in sorted(scores_df.collect())]
    assert set(surprisals[len(texts) :]) == {surprisals[texts.index("junk")]}
    for text, surprisal in zip(texts, surprisals):
        expected = -sum(
            log(reference.probability(ngram)) for ngram in extract_trigrams(text)
        )
        assert surprisal / UNITS_PER_NAT == pytest.approx(expected, rel=1e-6)


def test_vocabulary_grows_with_training_corpus(spark):
    n_docs = VOCABULARY_SIZE // 1000 + 100
    text_expr = (
        "array_join(transform(sequence(1, 1000), n -> concat(id, 'x', n)), ' ') AS text"
    )
    model = train_trigrams(spark.range(n_docs, numPartitions=4).selectExpr(text_expr))
    # Each word has one predecessor (discount 0.5); the end token has many (discount 1.5).
    n_words = n_docs * 1000
    assert model.total == n_words + n_docs
    assert model.unseen * (n_words + 2) == pytest.approx(
        (0.5 * n_words + 1.5) / model.total, rel=1e-9
    )


@pytest.mark.parametrize("short_ids", [0, 40])
def test_scores_are_independent_of_short_ids_and_sharding(
    spark, trusted, model, short_ids
):
    rng = random.Random(15)
    docs_df = create_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, *trusted, *(random_skewed_text(rng, 80) for _ in range(40))],
    )
    other_model = train_trigrams(
        create_documents_df(spark, trusted), words_per_shard=100, short_ids=short_ids
    )
    expected = to_multiset(score_documents(docs_df, model, passes=1))
    assert to_multiset(score_documents(docs_df, other_model, passes=1)) == expected


def test_reloaded_model_scores_match_regardless_of_pass_count(
    spark, trusted, model, out
):
    kneser_ney.save_model(model, out)
    docs_df = create_documents_df(spark, [*trusted, "w1 unseen"])
    loaded_model = kneser_ney.load_model(spark, out)
    expected = to_multiset(score_documents(docs_df, model, passes=1))
    assert to_multiset(score_documents(docs_df, loaded_model, passes=2)) == expected


def test_shards_stay_balanced_under_word_skew(model):
    sizes = model.counts.groupBy("shard").agg(F.sum(F.length("grams"))).collect()
    assert (
        len(sizes) > 10
        and max(size for _, size in sizes) < sum(size for _, size in sizes) / 7
    )


def test_perplexity_threshold_is_per_language_quantile(spark, model):
    rng = random.Random(14)
    rows = [(doc_id, random_skewed_text(rng, 40), "en") for doc_id in range(20)]
    rows += [
        (doc_id, random_skewed_text(rng, 40).replace("w", "v"), None)
        for doc_id in range(20, 30)
    ]
    rows += [(doc_id, "all alike", "de") for doc_id in range(30, 34)] + [
        (30, "all alike", "de")
    ]
    rows += [(40, None, "en"), (41, " ", "fr"), (None, "w1 w2", "en")]
    docs_df = create_df(spark, rows, "doc_id bigint, text string, lang string")
    docs_df = add_conflicting_columns(docs_df, "shard count limit perplexity")
    actual = classify_by_perplexity(
        docs_df, model, keep_share=Fraction(3, 4), passes=1
    ).collect()

    assert len(actual) == len(rows)
    assert {r.doc_id for r in actual if r.perplexity is None and not r.keep} == {
        40,
        41,
        None,
    }
    assert Counter(row.lang for row in actual if row.keep) == {
        "en": 15,
        None: 8,
        "de": 5,
    }
    for lang in ("en", None):
        perplexities = sorted(
            row.perplexity for row in actual if row.lang == lang and row.n_tokens
        )
        assert {r.threshold for r in actual if r.lang == lang} == {
            perplexities[ceil(0.75 * len(perplexities)) - 1]
        }


def test_empty_tables(spark):
    empty_df = create_documents_df(spark, []).withColumn("lang", F.lit("en"))
    uniform_model = train_trigrams(empty_df)
    (row,) = score_documents(
        create_documents_df(spark, ["a b"]), uniform_model, passes=1
    ).collect()
    assert row.surprisal / UNITS_PER_NAT == pytest.approx(3 * log(VOCABULARY_SIZE))
    assert classify_by_perplexity(empty_df, uniform_model, passes=1).collect() == []


def test_only_documents_without_a_bad_label_are_trusted(spark):
    labels = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, 0, 0),
        (3, 1, 0),
        (4, None, 0),
    ]
    labels = create_df(
        spark, [*labels, (None, 1, 0)], "doc_id bigint, quality int, toxic int"
    )
    trusted_df = filter_trusted_documents(create_documents_df(spark, "abcdef"), labels)
    assert sorted(trusted_df.collect()) == [(0, "a"), (1, "b")]


def test_held_out_good_documents_score_better_than_bad_ones(spark, sample):
    docs_df, labels_df = (
        read_corpus_table(spark, sample, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    model = train_trigrams(
        filter_trusted_documents(docs_df.filter(~is_held_out), labels_df)
    )
    classified_df = classify_by_perplexity(docs_df, model).join(labels_df, "doc_id")
    eval_df = classified_df.filter(is_held_out | (F.col("quality") == 0))
    keep_rates = dict(
        eval_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.4
