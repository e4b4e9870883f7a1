"""Tests for benchmark decontamination against a brute-force reference implementation."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    create_documents_df,
    create_df,
    collect_ordered_column,
    ascii_lower,
    random_text,
)
from tests.support import assert_matches_sql_definition, get_query_plan
from tillhouse.llm.decontamination import drop_contaminated, find_contamination
from tillhouse.llm.queries import benchmark_overlap
from tillhouse.llm.wu_manber import PatternSet

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[0-9a-z\x80-\U0010ffff]+", ascii_lower(text)))


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        ngram_size = min(13, len(item_words))
        ngrams = {
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
        }
        for i in range(len(words)):
            if words[i : i + ngram_size] in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    starts = sorted(i for i in matched_positions if i - 1 not in matched_positions)
    spans = list(
        zip(
            starts,
            sorted(i + 1 for i in matched_positions if i + 1 not in matched_positions),
        )
    )
    sorted_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        spans,
        sorted_ids,
        len(matched_positions),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("seed", range(8))
def test_pattern_set_finds_all_occurrences_of_variable_length_patterns(seed):
    rng = random.Random(seed)
    text = bytes(rng.choices(b"ab c"[: 2 + seed % 3], k=3000)) + b"a" * 300
    starts = [0, len(text) - 5, *(rng.randrange(len(text) - 3) for _ in range(40))]
    patterns = {text[start : start + rng.randint(3, 120)] for start in starts} | {
        b"nowhere"
    }
    expected = {
        (i, p) for p in patterns for i in range(len(text)) if text.startswith(p, i)
    }
    actual = list(PatternSet(patterns).occurrences(np.frombuffer(text, np.uint8)))
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("block_bytes", [2**27, 30_000])
def test_contamination_matches_brute_force_across_block_sizes(spark, block_bytes):
    rng = random.Random(5)
    passages = [
        random_text(rng, length, 30) for length in (3, 12, 13, 14, 40, 60, 60)
    ] + ["Größe"]
    items = [
        *enumerate(passages, 5),
        (5, passages[0]),
        (20, passages[4]),
        (21, None),
        (22, "?!"),
    ]
    items.append((None, "an item without an id"))
    texts = [
        *EDGE_CASE_TEXTS,
        "An ITEM, without an id!",
        "größe GRÖSSE Größen",
        passages[6] * 400,
    ]
    texts += [passages[2][:20], passages[2][20:], "x" + passages[2], passages[2] + "x"]
    for _ in range(80):
        excerpt = rng.choice(passages).split()[rng.randrange(3) : rng.randint(3, 60)]
        parts = [
            random_text(rng, rng.randrange(400), 30),
            rng.choice([" ", ",\n ", "_"]).join(excerpt),
        ]
        texts.append(" ".join(rng.sample(parts, 2)).upper())

    docs = create_documents_df(spark, texts + texts[-5:])
    benchmark = create_df(spark, items, BENCHMARK_SCHEMA)
    docs = add_conflicting_columns(docs, "found further text_digest")
    benchmark = add_conflicting_columns(benchmark, "window")
    actual = collect_ordered_column(
        find_contamination(docs, benchmark, block_bytes=block_bytes), "contamination"
    )
    assert actual == [
        brute_force_contamination(text, items) for text in texts + texts[-5:]
    ]


def test_drops_documents_at_five_percent_overlap_threshold(spark):
    texts = ["key" + " w" * 19, "key" + " w" * 20, None]
    docs = add_conflicting_columns(create_documents_df(spark, texts), "contamination")
    clean_df = drop_contaminated(docs, create_df(spark, [(1, "Key")], BENCHMARK_SCHEMA))
    assert clean_df.columns == docs.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [1, 2]
    assert (
        "Exchange" not in get_query_plan(clean_df)
        and get_query_plan(clean_df).count(") ArrowEvalPython") == 1
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, ["a"]), create_df(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, []),
            create_df(spark, [(1, "a")], BENCHMARK_SCHEMA),
        ).count()
        == 0
    )


def test_benchmark_overlap_matches_sql_definition(spark, sample):
    assert_matches_sql_definition(
        benchmark_overlap(spark, sample), sample, "benchmark_overlap"
    )
