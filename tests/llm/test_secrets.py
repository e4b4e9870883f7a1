"""Test secret scanning against plain regex search. All credentials are fake test data."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    create_documents_df,
    collect_ordered_column,
    random_text,
)
from tests.support import get_query_plan
from tillhouse.llm.queries import secret_findings
from tillhouse.llm.secrets import (
    RULES,
    Rule,
    find_secrets,
    index_documents,
    redact_secrets,
    search_index,
)
from tillhouse.llm.trigrams import MATCH_ALL, build_segment, trigram_query

SAMPLE_SECRETS = [
    "PassWord = 'abcd1234'",
    'API_KEY":"' + "0f" * 20,
    "apikey:short",
    "token=token: abcdefgh",
    "toKen=abcdefgh",
    "AKIA" + "X" * 11,
    "AKIA" + "X" * 12,
    "e" * 31,
    "ghp_" + "x" * 36,
    "glpat-" + "x" * 20,
    "xoxb-" + "1" * 12,
    "sk_live_" + "x" * 16,
    "AIza" + "x" * 35,
    "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "Authorization: Bearer " + "x" * 16,
    "https://user:hunter2@example.org",
    "-----BEGIN RSA PRIVATE KEY-----\n"
    + "X" * 64
    + "\nXX==\n-----END RSA PRIVATE KEY-----",
]


def brute_force(text: str | None) -> list[tuple]:
    spans = [
        (rule.kind, *match.span(rule.group))
        for rule in RULES
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_regex(rng: random.Random, depth: int = 3) -> str:
    if not depth or rng.random() < 0.2:
        return rng.choice(
            ["a", "B", "é", "ab", "bca", "[ab]", "[^a]", "[a-c]", ".", r"\b", r"\w"]
        )
    left = random_regex(rng, depth - 1)
    right = random_regex(rng, depth - 1)
    quantifier = rng.choice(
        ["?", "{0,4}", "{1,5}", "{2}", "{2,3}", "{4}", "{0}", "{1,3}?"]
    )
    patterns = [
        f"({left}|{right})",
        f"(?:{left}){quantifier}",
        f"(?i:{left})",
        f"{left}(?!{right})",
    ]
    return rng.choice([left + right] * 4 + patterns)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(6)
    mixed_texts = [
        f"😀 {random_text(rng, 20)} {' '.join(rng.sample(SAMPLE_SECRETS, n % 3))}"
        for n in range(700)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *SAMPLE_SECRETS,
        *mixed_texts,
        random_text(rng, 200_000) + " " + SAMPLE_SECRETS[0],
    ]


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(7)
    texts = ["".join(rng.choices("aabbcABé ", k=rng.randrange(25))) for _ in range(256)]
    segment = build_segment(pa.array(texts))
    n_selective_queries = 0
    for _ in range(600):
        regex = re.compile(random_regex(rng), re.ASCII)
        candidates = set(segment.candidates(trigram_query(regex)).tolist())
        assert candidates >= {
            i for i, text in enumerate(texts) if regex.search(text)
        }, regex
        n_selective_queries += len(candidates) < len(texts)
    assert n_selective_queries > 150


def test_only_rule_without_required_trigram_needs_full_scan():
    queries = {
        rule.kind: trigram_query(re.compile(rule.pattern, re.ASCII)) for rule in RULES
    }
    assert [kind for kind, query in queries.items() if query == MATCH_ALL] == ["hex"]
    segment = build_segment(
        pa.array(["plain words", "my Secret: x", "secretly", "akia"])
    )
    assert segment.candidates(queries["assign"]).tolist() == [1, 2]
    assert segment.candidates(queries["access"]).tolist() == [3]


def test_findings_match_brute_force_search(spark, texts):
    findings_df = find_secrets(
        add_conflicting_columns(create_documents_df(spark, texts), "secrets kind start")
    )
    expected = [brute_force(text) for text in texts]
    assert collect_ordered_column(findings_df, "secrets") == expected
    assert {span[0] for spans in expected for span in spans} == {
        rule.kind for rule in RULES
    }
    assert "Exchange" not in get_query_plan(findings_df)


def test_saved_index_supports_default_and_custom_rules(spark, texts, out):
    index_documents(create_documents_df(spark, texts)).write.parquet(out)
    index_df = spark.read.parquet(out)
    expected = {
        doc_id: spans for doc_id, spans in enumerate(map(brute_force, texts)) if spans
    }
    assert dict(search_index(index_df).collect()) == expected
    assert search_index(index_df, [Rule("word", "çödé")]).collect() == [
        (5, [("word", 6, 10)])
    ]


def test_redaction_merges_overlapping_secrets_and_preserves_other_text(spark):
    secret = f"é😀 token={'ab' * 16}-tail and {SAMPLE_SECRETS[6]}"
    docs_df = add_conflicting_columns(
        create_documents_df(
            spark, [secret, SAMPLE_SECRETS[6] + " x", *EDGE_CASE_TEXTS]
        ),
        "secrets",
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = ["é😀 token=[SECRET] and [SECRET]", "[SECRET] x", *EDGE_CASE_TEXTS]
    assert collect_ordered_column(redacted_df, "text") == expected


def test_job_orders_spans_by_start_and_kind(spark, out):
    text = f"😀 token={'ab' * 16} {SAMPLE_SECRETS[8]}"
    create_documents_df(spark, [text, None]).write.parquet(f"{out}/documents.parquet")
    base_spans = "assign:2:40,hex:8:40"
    assert sorted(secret_findings(spark, out).collect()) == [
        (
            0,
            1,
            0,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},github:41:81",
        ),
        (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_job_reports_full_assignment_span_but_filters_on_value_length(spark, out):
    spans_by_text = {
        "PassWord = 'abcd1234'": "assign:0:20",
        "password = 'abcd123'": "",
        f'é "api_key": "{SAMPLE_SECRETS[6]}"': "assign:3:30,access:14:30",
    }
    create_documents_df(spark, spans_by_text).write.parquet(f"{out}/documents.parquet")
    findings = sorted(secret_findings(spark, out).collect())
    assert [(row.spans, row.base_sha256) for row in findings] == [
        (base_spans, hashlib.sha256(base_spans.encode()).hexdigest())
        for base_spans in spans_by_text.values()
    ]


def test_empty_table(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        redact_secrets(docs_df).collect()
        == search_index(index_documents(docs_df)).collect()
        == []
    )
