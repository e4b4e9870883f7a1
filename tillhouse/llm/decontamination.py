"""Benchmark decontamination: detect n-gram overlap so test data does not leak into training data.

Words are runs of digits, letters A-Z (case-insensitive) and non-ASCII characters. A benchmark item's
windows are its n-grams of `window` words, or the whole item if it is shorter. Each task matches all
windows against its documents with the Wu-Manber algorithm, which avoids shuffling the documents.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import map_text_chunks, unique_column_name, sanitise_text
from tillhouse.llm.words import SPACE, build_translation_table, encode_texts
from tillhouse.llm.wu_manber import PatternSet
from tillhouse.operators.joins import skew_join
from tillhouse.operators.stacking import union_all
from tillhouse.sources.scratch import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORDS_ONLY = build_translation_table(lambda char: not char.isalnum())
_SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"
_FINDINGS_TYPE = f"struct<n_words:bigint,spans:{_SPANS_TYPE},item_ids:array<string>>"
# Memory overhead per window in bytes, excluding its text.
_WINDOW_OVERHEAD = 400


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    output_col: str = "contamination",
    *,
    window: int = 13,
    min_share: Fraction = Fraction(1, 20),
    block_bytes: int = 2**27,
) -> DataFrame:
    """Add a struct `output_col` describing each `text`'s overlap with `benchmark_df(item_id, text)`.

    Its fields are `n_words`; `spans`, the word ranges covered by matching windows (zero-based,
    end-exclusive); `n_hit`, the number of words in those spans; `item_ids`, the ids of matching
    items as sorted distinct strings; and `contaminated`, true if at least one word and at least
    `min_share` of all words match.

    Rows are evaluated independently and all other columns are preserved. Null text in either input
    has no words. An item with a null id still matches words but is omitted from `item_ids`.

    Each task receives at most roughly `block_bytes` of windows. A larger benchmark is split into
    blocks of that size, with one pass over the documents per block and the same result.
    """
    windows_df = _build_benchmark_windows(benchmark_df, window)
    total_bytes = (
        windows_df.agg(F.sum(F.octet_length("window") + _WINDOW_OVERHEAD)).first()[0]
        or 1
    )
    n_blocks = ceil(total_bytes / block_bytes)

    def search_block(block_id: int) -> Column:
        block_df = windows_df.filter(
            F.pmod(F.xxhash64("window", "item_id"), F.lit(n_blocks)) == block_id
        )
        return map_text_chunks(
            _ContaminationSearcher(block_df.collect()), _FINDINGS_TYPE
        )

    searched_df = docs_df.withColumn(output_col, search_block(0))
    if n_blocks > 1:
        searched_df = _search_remaining_blocks(
            searched_df, docs_df, output_col, map(search_block, range(1, n_blocks))
        )

    findings = F.col(output_col)
    n_hit = F.aggregate(
        findings.spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    meets_threshold = (
        n_hit * min_share.denominator >= findings.n_words * min_share.numerator
    )
    result = findings.withField("n_hit", n_hit).withField(
        "contaminated", (n_hit > 0) & meets_threshold
    )
    return searched_df.withColumn(output_col, result)


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **options
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated with the given options."""
    findings_col = unique_column_name(docs_df, "contamination")
    flagged_df = find_contamination(docs_df, benchmark_df, findings_col, **options)
    return flagged_df.filter(~F.col(findings_col).contaminated).drop(findings_col)


def _build_benchmark_windows(benchmark_df: DataFrame, window_size: int) -> DataFrame:
    """Return distinct (window, item_id) rows. Windows are space-padded to match whole words."""
    lowercase_text = F.translate(
        sanitise_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"),
        F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0).alias("words"),
    ).filter(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_size + 1, F.lit(1))
    )
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window_size), " ")
    )
    return (
        items_df.select(F.explode(windows).alias("window"), "item_id")
        .withColumn("window", F.concat(F.lit(" "), "window", F.lit(" ")))
        .distinct()
    )


class _ContaminationSearcher:
    """Callable that returns (n_words, spans, item_ids) for each text in a chunk."""

    def __init__(self, windows: Iterable[tuple[str, str | None]]):
        self.items: dict[bytes, list[str | None]] = {}
        for window, item_id in windows:
            self.items.setdefault(window.encode(), []).append(item_id)
        self.patterns = PatternSet(self.items)

    def __call__(self, texts: pa.Array) -> list[tuple]:
        data, bounds = encode_texts(texts, _WORDS_ONLY)
        in_word = data != SPACE
        word_offsets = np.flatnonzero(in_word[1:] > in_word[:-1]).searchsorted(bounds)

        # Keep one space between words and two between texts, so no window matches across texts.
        keep_mask = in_word | np.roll(in_word, 1)
        keep_mask[bounds[:-1]] = True
        data = data[keep_mask]
        in_word = in_word[keep_mask]
        matches = sorted(self.patterns.occurrences(data))
        word_indices = np.flatnonzero(in_word[1:] > in_word[:-1]).searchsorted(
            [offset for offset, _ in matches]
        )
        row_indices = word_offsets.searchsorted(word_indices, "right") - 1
        word_indices -= word_offsets[row_indices]

        spans = defaultdict(list)
        matched_windows = defaultdict(set)
        for row, start, (_, window) in zip(
            row_indices.tolist(), word_indices.tolist(), matches
        ):
            row_spans = spans[row]
            end = start + window.count(b" ") - 1
            if row_spans and start <= row_spans[-1][1]:
                row_spans[-1] = row_spans[-1][0], max(end, row_spans[-1][1])
            else:
                row_spans.append((start, end))
            matched_windows[row].add(window)
        return [
            (
                n_words,
                spans[row],
                sorted(
                    set().union(*map(self.items.get, matched_windows[row])) - {None}
                ),
            )
            for row, n_words in enumerate(np.diff(word_offsets).tolist())
        ]


def _search_remaining_blocks(
    searched_df: DataFrame,
    docs_df: DataFrame,
    output_col: str,
    search_exprs: Iterable[Column],
) -> DataFrame:
    """Run the remaining searches sequentially and merge their matches into `output_col`."""
    join_key = unique_column_name(searched_df, "text_digest")
    matches_col = unique_column_name(searched_df, "further")
    digest = F.unhex(F.sha2(sanitise_text(), 256))
    matches_df = union_all(
        materialize(
            docs_df.select(digest.alias(join_key), search_expr.alias("found"))
            .filter(F.size("found.spans") > 0)
            .distinct()
        )
        for search_expr in search_exprs
    )
    agg_exprs = [
        F.flatten(F.collect_list(f"found.{field}")).alias(field)
        for field in ("spans", "item_ids")
    ]
    aggregated_df = materialize(
        matches_df.groupBy(join_key).agg(F.struct(*agg_exprs).alias(matches_col))
    )

    def union_field(field: str) -> Column:
        new_values = F.coalesce(F.col(matches_col)[field], F.array())
        return F.sort_array(F.array_union(F.col(output_col)[field], new_values))

    merged = F.col(output_col).withField("spans", _merge_spans(union_field("spans")))
    return (
        skew_join(
            searched_df.withColumn(join_key, digest),
            aggregated_df,
            join_key,
            census=docs_df.withColumn(join_key, digest),
        )
        .withColumn(output_col, merged.withField("item_ids", union_field("item_ids")))
        .drop(join_key, matches_col)
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        extended_span = last_span.withField("end", F.greatest(last_span.end, span.end))
        merged_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return F.when(span.start <= last_span.end, merged_spans).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(spans, F.array().cast(_SPANS_TYPE), merge_span)
