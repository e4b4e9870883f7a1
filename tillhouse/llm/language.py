"""Two-stage language identification: predict the family, then the language within it.

Each stage is a vote among one-versus-one linear support vector machines over hashed character
n-grams. A classifier that only separates two similar languages can concentrate its weights on the
few spellings in which they differ. See Goutte, Léger and Carpuat, "The NRC system for discriminating
similar languages", VarDial 2014.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import find_runs
from tillhouse.llm.tasks import (
    fold_groups,
    map_text_chunks,
    unique_column_name,
    sanitise_text,
)
from tillhouse.llm.words import build_translation_table, grams, encode_texts
from tillhouse.operators.picking import get_top_n_per_group
from tillhouse.operators.stacking import create_literal_df
from tillhouse.sources.folders import Folder

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Labels that are not listed form the family "other".
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "finno-ugric": "et fi hu",
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "indo-iranian": "bn fa gu hi mr ne pa ps ur",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt uz",
}

FEATURE_BITS = 16
# Each classifier takes 256 KiB, and all of them are shipped to every task.
MAX_CLASSIFIERS = 512
# Odd hash multipliers, keyed by n-gram length in bytes.
_GRAM_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA6B, 4: 0xC2B2AE35}
_LETTERS_ONLY = build_translation_table(lambda character: not character.isalpha())
_TWO_SPACES = 0x2020
_ERROR_COST = 10.0
_TOLERANCE = 0.02
# Sigmoid scale. Classifiers are fitted to a margin of 1, which maps to a confidence of 0.998.
_STEEPNESS = 6.0
_ALL_FAMILIES = ""
_CLASSIFIERS_SCHEMA = "tournament string, one string, other string, weights binary"
_FAMILIES_SCHEMA = "family string, languages array<string>"


class SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format with one L2-normalised row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages by family, and SVM weights by (ensemble, positive class, negative class)."""

    families: Mapping[str, Sequence[str]]
    machines: Mapping[tuple[str, str, str], np.ndarray]

    def predict(self, texts: pa.Array) -> list[tuple[str, float]]:
        """Return each text's predicted language and the product of both stages' confidences."""
        if not self.families:
            return [(UNDETERMINED, 0.0)] * len(texts)
        features = _extract_features(texts)
        predicted_families, scores = self._play(
            _ALL_FAMILIES, list(self.families), features, len(texts)
        )
        labels = np.empty(len(texts), object)
        for family in set(predicted_families):
            text_mask = predicted_families == family
            feature_mask = text_mask[features.rows]
            family_features = SparseFeatures(
                *(array[feature_mask] for array in features)
            )
            predictions, confidence = self._play(
                family, self.families[family], family_features, len(texts)
            )
            labels[text_mask] = predictions[text_mask]
            scores[text_mask] *= confidence[text_mask]
        return list(zip(labels, scores.tolist()))

    def _play(
        self,
        ensemble: str,
        classes: Sequence[str],
        features: SparseFeatures,
        num_rows: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each row, return the class with the most votes and its lowest pairwise confidence."""
        votes = np.zeros((len(classes), num_rows))
        min_confidence = np.ones((len(classes), num_rows))
        for positive, negative in combinations(range(len(classes)), 2):
            weights = self.machines[ensemble, classes[positive], classes[negative]]
            margin = np.bincount(
                features.rows, features.values * weights[features.columns], num_rows
            )
            for class_idx, class_margin in ((positive, margin), (negative, -margin)):
                votes[class_idx] += class_margin > 0
                confidence = (1 + np.tanh(_STEEPNESS * class_margin / 2)) / 2
                min_confidence[class_idx] = np.minimum(
                    min_confidence[class_idx], confidence
                )
        best = np.argmax(votes + min_confidence, axis=0)
        return (
            np.array(classes, object)[best],
            min_confidence[best, np.arange(num_rows)],
        )


def fit_languages(
    labelled: DataFrame,
    *,
    texts_per_class: int = 1000,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Train on the `text` and `lang` columns, fitting each classifier in its own task.

    Each classifier uses at most `texts_per_class` distinct, untruncated texts per class: those with
    the smallest hashes. Rows with a null label or no letters are ignored.
    """
    valid_df = labelled.filter(F.col("lang").isNotNull() & _has_letter()).select(
        "lang", sanitise_text(), F.xxhash64("text").alias("draw")
    )
    # Hashes are uniform, so an approximate count gives a cutoff that keeps ample texts per language.
    sizes = (
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_CLASSIFIERS + 2)
    )
    sample_size = 3 * texts_per_class // 2 + 100
    hash_cutoffs = {
        lang: 2**64 * sample_size // max(size, sample_size) - 2**63 - 1
        for lang, size in sizes
    }

    family_by_language = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(hash_cutoffs):
        languages_by_family.setdefault(
            family_by_language.get(language, "other"), []
        ).append(language)
    assignments = list(_assign_classifier_sides(languages_by_family))
    if len({assignment[:3] for assignment in assignments}) > MAX_CLASSIFIERS:
        raise ValueError(
            f"These labels need over {MAX_CLASSIFIERS} machines; use smaller families."
        )
    if not assignments:
        return LanguageModel(languages_by_family, {})

    spark = labelled.sparkSession
    key_cols = ["tournament", "one", "other"]
    cutoffs_df = create_literal_df(
        spark, hash_cutoffs.items(), "lang string, last_draw bigint"
    )
    assignments_df = create_literal_df(
        spark,
        assignments,
        "tournament string, one string, other string, side int, lang string",
    )
    examples = (
        valid_df.join(F.broadcast(cutoffs_df), "lang")
        .filter(F.col("draw") <= F.col("last_draw"))
        .dropDuplicates(["lang", "draw"])
        .join(F.broadcast(assignments_df), "lang")
    )
    examples = get_top_n_per_group(
        examples, [*key_cols, "side"], ["draw", "lang"], texts_per_class
    )
    examples = examples.select(*key_cols, "rank", "side", "text")
    classifiers_df = fold_groups(
        examples, key_cols, _fit_svm, _CLASSIFIERS_SCHEMA, order=["rank", "side"]
    )
    return LanguageModel(languages_by_family, _collect_weights(classifiers_df))


def save_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save the model to a folder for reuse on unlabelled corpora."""
    folder = Folder(spark, path)
    classifier_rows = [
        (*key, weights.tobytes()) for key, weights in model.machines.items()
    ]
    folder.mark_unfinished("families")
    folder.replace(
        "machines", spark.createDataFrame(classifier_rows, _CLASSIFIERS_SCHEMA)
    )
    folder.replace(
        "families", create_literal_df(spark, model.families.items(), _FAMILIES_SCHEMA)
    )


def load_model(spark: SparkSession, path: str) -> LanguageModel:
    folder = Folder(spark, path)
    families = folder.read("families", _FAMILIES_SCHEMA).orderBy("languages").collect()
    return LanguageModel(
        dict(families), _collect_weights(folder.read("machines", _CLASSIFIERS_SCHEMA))
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Add struct `output_col` with the `label` predicted from the full `text` and a `score` in 0..1.

    Rows are classified independently and all other columns are preserved. A text that is null or
    has no letters gets `und` and 0, as does every text if the model has no trained languages.
    """
    predicted = docs.withColumn(
        output_col, map_text_chunks(model.predict, "struct<label:string,score:double>")
    )
    unknown = F.struct(F.lit(UNDETERMINED).alias("label"), F.lit(0.0).alias("score"))
    return predicted.withColumn(
        output_col, F.when(_has_letter(), F.col(output_col)).otherwise(unknown)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose language is identified with at least `min_score`, and set `lang` to it.

    If the model has no trained languages, only texts without letters are dropped and `lang` is
    not set.
    """
    if not model.families:
        return docs.filter(_has_letter())
    prediction_col = unique_column_name(docs, "language")
    label = F.col(prediction_col)["label"]
    score = F.col(prediction_col)["score"]
    return (
        identify_languages(docs, model, prediction_col)
        .filter((label != UNDETERMINED) & (score >= min_score))
        .withColumn("lang", label)
        .drop(prediction_col)
    )


def _collect_weights(classifiers_df: DataFrame) -> dict[tuple, np.ndarray]:
    return {
        row[:3]: np.frombuffer(row.weights, np.float32)
        for row in classifiers_df.collect()
    }


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _assign_classifier_sides(families: Mapping[str, Sequence[str]]) -> Iterator[tuple]:
    """Yield (ensemble, positive, negative, side, language) for each classifier's training languages."""
    ensembles = {_ALL_FAMILIES: families} | {
        family: {language: [language] for language in languages}
        for family, languages in families.items()
    }
    for ensemble, classes in ensembles.items():
        for positive, negative in combinations(classes, 2):
            for label, side in ((positive, 1), (negative, -1)):
                yield from (
                    (ensemble, positive, negative, side, code)
                    for code in classes[label]
                )


def _extract_features(texts: pa.Array) -> SparseFeatures:
    """Return the square root of each hashed n-gram's relative frequency in its text."""
    data, offsets = encode_texts(pc.utf8_lower(texts), _LETTERS_ONLY)
    windows = grams(data, 4)
    mask = (windows & 0xFFFF) != _TWO_SPACES
    windows = windows[mask]
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(offsets)
    )[mask]
    flat_indices = np.concatenate(
        [
            row_bits
            | ((windows & (256**length - 1)) * np.uint32(multiplier))
            >> (32 - FEATURE_BITS)
            for length, multiplier in _GRAM_MULTIPLIERS.items()
        ]
    )
    flat_indices.sort()
    starts, counts = find_runs(flat_indices)
    flat_indices = flat_indices[starts].astype(np.int64)
    rows = flat_indices >> FEATURE_BITS
    freqs = counts / np.bincount(rows, counts)[rows]
    return SparseFeatures(
        rows, flat_indices & (2**FEATURE_BITS - 1), np.sqrt(freqs, dtype=np.float32)
    )


def _fit_svm(game: tuple, examples: Iterator[tuple]) -> Iterator[tuple]:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., ICML 2008)."""
    samples = []
    for _, side, text in examples:
        features = _extract_features(pa.array([text]))
        samples.append((features.columns.astype(np.uint16), side * features.values))
    weights = np.zeros(2**FEATURE_BITS)
    duals = np.zeros(len(samples))
    ridge = 1 / (2 * _ERROR_COST)
    rng = np.random.default_rng(0)
    largest_step = np.inf
    while largest_step > _TOLERANCE:
        largest_step = 0.0
        for i in rng.permutation(len(samples)):
            columns, values = samples[i]
            gradient = weights[columns] @ values - 1 + ridge * duals[i]
            if step := max(-gradient / (1 + ridge), -duals[i]):
                duals[i] += step
                weights[columns] += step * values
                largest_step = max(largest_step, abs(step))
    yield *game, weights.astype(np.float32).tobytes()
