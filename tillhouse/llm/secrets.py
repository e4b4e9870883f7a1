"""Detect and redact passwords, keys and tokens using a trigram index.

Each rule's regex is compiled to a Boolean trigram query. The posting lists of an index segment
select candidate texts, and the regex runs only on those. A rule with no required trigrams, such as
a run of hex digits, scans every text. The index is partitioned by document, so postings are
co-located with their texts and neither indexing nor searching needs a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import (
    chunk_slices,
    map_batches,
    map_text_chunks,
    iter_rows,
    sanitise_text,
)
from tillhouse.llm.trigrams import (
    SEGMENT_TEXTS,
    Segment,
    build_segment,
    load_segment,
    trigram_query,
)

_SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


class Rule(NamedTuple):
    """A detection rule whose secret is capture group `group` of each leftmost match.

    Secrets shorter than `min_length` are ignored. The reported span covers the group, or the entire
    match (e.g. `token=...`) if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Documented formats of common credential types.
FORMAT_RULES = (
    Rule("github", r"\bgh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("gitlab", r"\bglpat-[\w-]{20,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule(
        "bearer", r"(?i)\bauthorization: *bearer +([\w.~+/=-]+)", group=1, min_length=16
    ),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", group=1),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s+[A-Za-z0-9+/=]{16,})*"
        r"(?:\s*+[A-Za-z0-9+/=]{0,15}\s*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, output_col: str = "secrets", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add an array column `output_col` of all secrets in `text`, indexing and searching in one pass.

    Each secret is (kind, start, end), with zero-based code point offsets and an exclusive end.
    Secrets are sorted by start, then by rule order; spans from different rules may overlap. Rows
    are processed independently, null text has no secrets, and all other columns are preserved.
    """
    return docs.withColumn(
        output_col, map_text_chunks(_SecretScanner(rules).scan, _SPANS_TYPE)
    )


def index_documents(docs: DataFrame) -> DataFrame:
    """Build a storable index of `docs(doc_id, text)`: one row per segment, including its texts."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for ids, texts in (batch.columns for batch in batches):
            for chunk in _segment_slices(texts):
                segment = build_segment(texts[chunk])
                yield ids[chunk].to_pylist(), texts[
                    chunk
                ].to_pylist(), segment.to_bytes()

    input_df = docs.select(F.col("doc_id").cast("bigint"), sanitise_text())
    return map_batches(
        input_df,
        index_partition,
        "doc_ids array<bigint>, texts array<string>, postings binary",
    )


def search_index(index: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return (doc_id, secrets) for matching documents in a stored index, e.g. to run a new rule."""
    scanner = _SecretScanner(rules)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for ids, texts, postings in iter_rows(batches):
            results = zip(ids, scanner.search(load_segment(postings), texts))
            yield from ((doc_id, spans) for doc_id, spans in results if spans)

    segments = index.select("doc_ids", "texts", "postings")
    return map_batches(
        segments, search_partition, f"doc_id bigint, secrets {_SPANS_TYPE}"
    )


def redact_secrets(
    docs: DataFrame, marker: str = "[SECRET]", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Replace each secret in `text` with `marker`, merging overlapping spans. All rows are kept."""
    scanner = _SecretScanner(rules)

    def redact(texts: pa.Array) -> list[str | None]:
        results = zip(texts, scanner.scan(texts))
        return [
            marker.join(_split_around_spans(spans, text.as_py())) if spans else None
            for text, spans in results
        ]

    # The UDF returns null for unchanged texts to avoid sending them back to the JVM.
    return docs.withColumn(
        "text", F.coalesce(map_text_chunks(redact, "string"), "text")
    )


def _split_around_spans(spans: Sequence[tuple], text: str) -> Iterator[str]:
    """Yield the substrings of `text` before, between and after the spans."""
    cursor = 0
    for _, start, end in spans:
        if start >= cursor:
            yield text[cursor:start]
        cursor = max(cursor, end)
    yield text[cursor:]


def _segment_slices(texts: pa.Array) -> Iterator[slice]:
    for chunk in chunk_slices(texts):
        for start in range(chunk.start, chunk.stop, SEGMENT_TEXTS):
            yield slice(start, min(start + SEGMENT_TEXTS, chunk.stop))


class _SecretScanner:
    """Finds the secret spans in each text of a batch."""

    def __init__(self, rules: Sequence[Rule]):
        regexes = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.searches = list(zip(rules, regexes, map(trigram_query, regexes)))

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        chunks = (texts[segment_slice] for segment_slice in _segment_slices(texts))
        return [
            spans
            for chunk in chunks
            for spans in self.search(build_segment(chunk), chunk.to_pylist())
        ]

    def search(self, segment: Segment, texts: Sequence[str]) -> list[list[tuple]]:
        spans_by_text: list[list[tuple]] = [[] for _ in texts]
        for rule, regex, query in self.searches:
            span_group = 0 if rule.whole_match else rule.group
            for text_idx in segment.candidates(query).tolist():
                for match in regex.finditer(texts[text_idx]):
                    if (
                        match.end(rule.group) - match.start(rule.group)
                        >= rule.min_length
                    ):
                        spans_by_text[text_idx].append(
                            (rule.kind, *match.span(span_group))
                        )
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_text]
