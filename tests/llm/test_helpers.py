"""Tests for the array, word and task helpers shared by the operators."""

from __future__ import annotations

import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, split_words
from tillhouse.llm.arrays import pack_arrays, unpack_arrays
from tillhouse.llm.tasks import CHUNK_ROWS, chunk_slices, count_buckets, map_text_chunks
from tillhouse.llm.words import shingle_sets, hash_words

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1)), max_size=4))
def test_pack_arrays_round_trip(columns):
    packed = pack_arrays(*(np.array(column, np.int64) for column in columns))
    assert [column.tolist() for column in unpack_arrays(packed)] == columns


@deterministic_settings
@given(st.lists(st.text("aAbé \n\x00", max_size=40), min_size=1, max_size=6))
def test_hashes_match_iff_words_are_equal(texts):
    hashes, counts = hash_words(pa.array(texts))
    words = [word for text in texts for word in split_words(text)]
    assert counts.tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_shingles_are_independent_of_batching():
    texts = [text for text in EDGE_CASE_TEXTS if text is not None] + [
        "a b",
        "a b c",
        "a b c a b c",
    ]
    batch_shingles = shingle_sets(pa.array(texts), 3)
    assert [len(shingles) for shingles in batch_shingles] == [
        0,
        0,
        1,
        1,
        2,
        1,
        1,
        1,
        1,
        3,
    ]
    for text, shingles in zip(texts, batch_shingles):
        assert shingles.tolist() == shingle_sets(pa.array([text]), 3)[0].tolist()


def test_chunks_cover_all_texts_and_respect_row_limit():
    texts = pa.array([""] * 40_000 + ["x" * 10**6] + ["y" * 1000] * 2000)
    chunks = chunk_slices(texts)
    assert [i for chunk in chunks for i in range(chunk.start, chunk.stop)] == list(
        range(len(texts))
    )
    assert max(chunk.stop - chunk.start for chunk in chunks) <= CHUNK_ROWS


def test_count_buckets_aggregates_across_partitions(spark):
    df = spark.range(300_000, numPartitions=5)
    counts = count_buckets(df, lambda batch: [batch["id"].to_numpy() // 3], 2**17)
    assert counts.tolist() == [3] * 100_000 + [0] * (2**17 - 100_000)


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # The invalid UTF-8 is synthetic test data.
    df = spark.range(1).select(F.unhex(F.lit("61FF62")).cast("string").alias("text"))
    assert (
        df.select(map_text_chunks(lambda texts: texts.to_pylist(), "string")).first()[0]
        == "a�b"
    )


def test_pickled_task_runs_without_library_installed(tmp_path):
    script = "import pickle, sys, pyarrow; pickle.load(sys.stdin.buffer)(pyarrow.array(['a']), 3)"
    pickled_func = cloudpickle.dumps(shingle_sets)
    subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=pickled_func,
        cwd=tmp_path,
        check=True,
    )
