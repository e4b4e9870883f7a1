"""Tests for approximate nearest neighbour search against brute-force search."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import add_conflicting_columns, create_df
from tillhouse.llm.hnsw import NO_NODE, build_graph, load_graph
from tillhouse.llm.neighbours import build_index, search_index
from tillhouse.llm.queries import read_corpus_table, nearest_embeddings

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(results: list, vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@5, asserting that the results have exact cosine scores and are ranked correctly."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        neighbours = sorted(row for row in results if row.query_id == query_id)
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5]
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [r.score for r in neighbours] == pytest.approx(
            similarities[[r.vec_id for r in neighbours]], abs=1e-14
        )
        similarities[query_id] = -2
        hits += len(
            {row.vec_id for row in neighbours}
            & set(np.argsort(-similarities, kind="stable")[:5])
        )
    return hits / (5 * len(query_ids))


def test_hnsw_layer_structure_and_serialization_round_trip():
    points = np.random.default_rng(18).normal(size=(1200, 8)).astype(np.float32)
    graph = build_graph(
        points / np.linalg.norm(points, axis=1, keepdims=True), degree=6, width=30
    )
    assert [layer.shape for layer in graph.layers] == [
        (1200, 12),
        (200, 6),
        (33, 6),
        (5, 6),
    ]
    for layer, loaded_layer in zip(
        graph.layers, load_graph(points, graph.flat_links(), 6).layers
    ):
        assert (layer == loaded_layer).all() and layer.max() < len(layer)
        for node, links in enumerate(row[row != NO_NODE].tolist() for row in layer):
            assert links and node not in links and len(set(links)) == len(links)


def test_recall_across_shards_with_duplicates_and_tight_clusters(spark):
    rng = np.random.default_rng(19)
    vectors = rng.normal(size=(9000, 48))
    vectors[:3000] = vectors[0]
    vectors[3000:5000] = vectors[3000:3004].repeat(500, axis=0) + rng.normal(
        0, 1e-3, (2000, 48)
    )
    vectors = rng.permutation(vectors).astype(np.float32).astype(np.float64)
    embeddings_df = add_conflicting_columns(
        create_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA),
        "shard dimension rank",
    )

    index = build_index(embeddings_df, shard_rows=3000)
    shards = [row.vec_ids for row in index.select("vec_ids").collect()]
    assert sorted(sum(shards, [])) == list(range(9000)) and max(map(len, shards)) < 3300
    results = search_index(
        index, embeddings_df.filter("vec_id % 30 = 0"), 5, block_rows=100
    ).collect()
    assert compute_recall(results, vectors, range(0, 9000, 30)) >= 0.97


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [-inf, 1.0]]
    embeddings = [
        (1, [1e300, 0.0]),
        (2, [0.0, 1e-300]),
        (2, [0.0, 1e-300]),
        (3, [-2.0, 0.0]),
    ]
    embeddings += [
        (4, [1.0, 2.0, 3.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings = create_df(spark, embeddings, "vec_id bigint, embedding array<double>")
    assert sorted(search_index(build_index(embeddings), embeddings, 5).collect()) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 0.0),
        (2, 2, 3, 0.0),
        (3, 1, 2, 0.0),
        (3, 2, 1, -1.0),
    ]


def test_empty_tables(spark):
    empty_df = create_df(spark, [], EMBEDDINGS_SCHEMA)
    single_row_df = create_df(spark, [(1, [1.0])], EMBEDDINGS_SCHEMA)
    assert search_index(build_index(empty_df), single_row_df, 5).collect() == []
    assert search_index(build_index(single_row_df), empty_df, 5).collect() == []


def test_nearest_embeddings_meets_recall_threshold(spark, large_sample):
    rows = sorted(read_corpus_table(spark, large_sample, "embeddings").collect())
    vectors = np.array([row.embedding for row in rows])
    results = nearest_embeddings(spark, large_sample).collect()
    assert compute_recall(results, vectors, range(0, len(rows), 50)) >= 0.97
