"""License detection by sentence matching, using only Spark SQL expressions.

Each text is split into sentences. Each sentence is normalised and mapped to the ID of a known
license sentence, then the ID sequence is matched against ordered rules. See German, Manabe and Inoue,
"A sentence-matching method for automatic license identification of source code files", ASE 2010.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.license_rules import (
    LICENSE_CLASSES,
    CUES,
    NORMALISATION_RULES,
    RULES,
    SENTENCE_PATTERNS,
)

# Split after terminal punctuation, at a colon that ends a line, and at blank or separator lines.
_SENTENCE_END = r"(?<=[.!?])(?<!\bv\.)\s+|:\h*\R|\n[\h\r*#/;=-]*+\n"
_SPDX_TAG_LINE = r"(spdx-license-identifier:[^\n]*)"
_UNKNOWN_SENTENCE = "<>"


def recognise_licenses(docs: DataFrame, output_col: str = "licensing") -> DataFrame:
    """Add a struct column `output_col` describing the licenses declared anywhere in `text`.

    The struct has three fields:

    - `sentences`: IDs of the recognised sentences, in order of appearance.
    - `licenses`: distinct licenses in order of appearance, by SPDX name where available.
    - `license_class`: the most restrictive class among them. It is `unknown` if license sentences
      are found but match no rule, and `none` if there are none or the text is null.

    Rows are processed independently and all other columns are preserved.
    """
    working_col = F.col(output_col)
    licenses = F.regexp_extract_all(working_col.ruled, F.lit(r"\[\w+:([^\]]+)\]"))
    strictest_class = F.coalesce(
        *[
            F.when(working_col.ruled.contains(f"[{name}:"), name)
            for name in LICENSE_CLASSES
        ],
        F.when(working_col.ruled.rlike(r"<(?!>|copyright>)"), "unknown"),
        F.lit("none"),
    )
    result = F.struct(
        F.regexp_extract_all(working_col.sequence, F.lit(r"<([^>]+)>")).alias(
            "sentences"
        ),
        F.array_distinct(licenses).alias("licenses"),
        strictest_class.alias("license_class"),
    )
    return (
        docs.withColumn(output_col, F.lower("text"))
        .withColumn(
            output_col,
            F.when(_has_cue(working_col), _encode_sentences(working_col)).otherwise(""),
        )
        .withColumn(
            output_col,
            F.struct(
                working_col.alias("sequence"), _apply_rules(working_col).alias("ruled")
            ),
        )
        .withColumn(output_col, result)
    )


def _has_cue(lower_text: Column) -> Column:
    return reduce(or_, (lower_text.contains(cue) for cue in CUES))


def _encode_sentences(lower_text: Column) -> Column:
    """Encode the text as a string of `<identifier>` tokens, with `<>` for unknown sentences."""
    fragments = F.split(
        F.regexp_replace(lower_text, _SPDX_TAG_LINE, "\n\n$1\n\n"), _SENTENCE_END
    )
    sentences = F.filter(fragments, lambda fragment: fragment.rlike(r"\p{L}\p{L}"))
    normalised = F.transform(sentences, lambda s: F.when(_has_cue(s), _normalise(s)))
    sentence_ids = F.transform(
        normalised, lambda s: F.when(s.isNotNull(), _identify_sentence(s))
    )
    return F.array_join(sentence_ids, "", _UNKNOWN_SENTENCE)


def _normalise(sentence: Column) -> Column:
    for pattern, replacement in NORMALISATION_RULES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _identify_sentence(sentence: Column) -> Column:
    """Return the first matching pattern's ID plus its captured group, e.g. `<gpl-3.0>`."""

    def match_pattern(name: str, pattern: str) -> Column:
        pattern = rf"\b(?:{pattern})\b"
        captured = (
            F.regexp_extract(sentence, pattern, 1)
            if re.compile(pattern).groups
            else F.lit("")
        )
        token = F.concat(
            F.lit(f"<{name}"), F.upper(F.translate(captured, " ", "-")), F.lit(">")
        )
        return F.when(sentence.rlike(pattern), token)

    return F.coalesce(
        *[match_pattern(name, pattern) for name, pattern in SENTENCE_PATTERNS]
    )


def _apply_rules(sequence: Column) -> Column:
    """Apply rules in order, replacing matches with `[class:license]` so later rules skip them."""
    rewritten = sequence
    for name, license_class, steps in RULES:
        pattern = "".join(map(_step_pattern, steps.split()))
        rewritten = F.regexp_replace(
            rewritten, pattern, f"[{license_class}:{name.replace('*', '$1')}]"
        )
    return F.when(sequence != "", rewritten).otherwise("")


def _step_pattern(step: str) -> str:
    if step.endswith("*"):
        return f"<{step[:-1]}(-[^>]*)?>"
    if step.endswith("?"):
        return f"(?:{_step_pattern(step[:-1])})?"
    return f"<{step}(?:-[^>]*)?>"
