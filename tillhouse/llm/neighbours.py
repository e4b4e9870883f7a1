"""Approximate nearest neighbour search by cosine similarity, with one HNSW graph per shard.

Rows are hash-partitioned into shards, so duplicate vectors do not cause skew and recall is
independent of table size. Each query block searches every shard, and the per-shard results are
merged into a global top-k.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import run_offsets
from tillhouse.llm.hnsw import build_graph, load_graph
from tillhouse.llm.tasks import fold_groups, map_batches
from tillhouse.operators.picking import get_top_n_per_group
from tillhouse.session import get_shuffle_parallelism
from tillhouse.sources.scratch import materialize


def build_index(
    embeddings: DataFrame,
    *,
    shard_rows: int = 2**14,
    degree: int = 16,
    beam_width: int = 100,
) -> DataFrame:
    """Build an index over `embeddings(vec_id, embedding)`, with one row per shard.

    Each row holds flat arrays: the distinct `vectors`, the `links` of all layers, the number of
    `copies` of each vector, and their `vec_ids`. A node has up to `degree` links (twice as many in
    the base layer), chosen from the `beam_width` nearest candidates found by a search.

    Rows with a null ID are dropped, as are vectors that are null, all zeros or contain a null or
    non-finite value. Identical rows are deduplicated. Each vector dimension gets separate graphs.
    """
    if degree < 2:
        raise ValueError("A graph needs a degree of at least 2.")
    valid_df = _filter_valid_embeddings(embeddings)
    num_shards = max(1, ceil(valid_df.count() / shard_rows))
    embedding_type = dict(valid_df.dtypes)["embedding"]
    dtype = np.float32 if embedding_type == "array<float>" else np.float64

    def build_shard(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        ids_by_vector: dict[bytes, list[int]] = {}
        for vec_id, vector in rows:
            ids_by_vector.setdefault(np.array(vector, dtype).tobytes(), []).append(
                vec_id
            )
        nodes = list(ids_by_vector)
        np.random.default_rng(0).shuffle(nodes)
        vectors = np.frombuffer(b"".join(nodes), dtype)
        graph = build_graph(
            _normalise_vectors(vectors.reshape(len(nodes), -1)), degree, beam_width
        )
        vec_ids = [vec_id for node in nodes for vec_id in ids_by_vector[node]]
        yield *key, degree, vectors, graph.flat_links(), [
            len(ids_by_vector[n]) for n in nodes
        ], vec_ids

    schema = (
        f"dimension int, shard int, degree int, vectors {embedding_type}, links array<int>, "
        "copies array<int>, vec_ids array<bigint>"
    )
    sharded_df = valid_df.distinct().withColumn("shard", _hash_bucket(num_shards))
    group_keys = ["dimension", "shard"]
    sort_cols = ["vec_id", "embedding"]
    return materialize(
        fold_groups(sharded_df, group_keys, build_shard, schema, sort_cols)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    count: int,
    *,
    beam_width: int = 192,
    block_rows: int = 2**14,
) -> DataFrame:
    """Find `count` approximate nearest neighbours for each row of `queries(vec_id, embedding)`.

    Returns (query_id, rank, vec_id, score). The score is the double-precision cosine similarity of
    the original vectors, with ties broken by the smaller ID. Results exclude the query's own ID and
    vectors of a different dimension. Queries that `build_index` would drop return no rows, and
    queries with the same ID share one ranking. Each shard is searched with a beam of `beam_width`
    nodes; a wider beam is slower but improves recall.
    """
    valid_queries = _filter_valid_embeddings(queries)
    num_blocks = max(1, ceil(valid_queries.count() / block_rows))
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    query_blocks = (
        valid_queries.distinct()
        .groupBy("dimension", _hash_bucket(num_blocks).alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
    )

    def replicate(df: DataFrame, col_name: str, num_replicas: int) -> DataFrame:
        replicated_df = df.withColumn(
            col_name, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return replicated_df.repartition(
            get_shuffle_parallelism(index.sparkSession), *join_keys
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for task in batch.to_struct_array():
                yield from _search_shard(task, count, max(beam_width, count + 1))

    join_keys = ["dimension", "shard", "block"]
    # A sort-merge join keeps (shard, block) pairs spread across tasks and buffers one shard at a time.
    tasks = replicate(index, "block", num_blocks).hint("merge")
    tasks = tasks.join(replicate(query_blocks, "shard", num_shards), join_keys)
    candidates = map_batches(
        tasks, search_partition, "query_id bigint, vec_id bigint, score double"
    )
    top_k = get_top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], count
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    if dict(embeddings.dtypes)["embedding"] != "array<float>":
        vector = vector.cast("array<double>")
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return embeddings.filter(is_valid).select(
        F.col("vec_id").cast("bigint"),
        vector.alias("embedding"),
        F.size(vector).alias("dimension"),
    )


def _hash_bucket(count: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(count)).cast("int")


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, in float64, to avoid overflow without changing cosines."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _search_shard(
    task: pa.StructScalar, count: int, beam_width: int
) -> Iterator[tuple]:
    """Yield the top `count` matches in one shard for each query in one block."""
    flat_vectors, links, copy_counts, vec_ids = (
        task[name].values.to_numpy()
        for name in ("vectors", "links", "copies", "vec_ids")
    )
    queries = task["queries"].values
    vectors = _rescale_vectors(flat_vectors.reshape(len(copy_counts), -1))
    query_vectors = _rescale_vectors(
        queries.field("embedding").flatten().to_numpy().reshape(len(queries), -1)
    )
    graph = load_graph(_normalise_vectors(vectors), links, task["degree"].as_py())
    norms = np.linalg.norm(vectors, axis=1)
    id_offsets = np.cumsum(copy_counts) - copy_counts

    candidates = graph.search(_normalise_vectors(query_vectors), beam_width)
    for query_id, query, nodes in zip(
        queries.field("vec_id").to_pylist(), query_vectors, candidates
    ):
        cosines = (vectors[nodes] * query).sum(axis=1) / (
            norms[nodes] * np.linalg.norm(query)
        )
        # Among duplicates only the smallest IDs can rank. Take one extra, as one may be the query's.
        id_counts = np.minimum(copy_counts[nodes], count + 1)
        ids = vec_ids[np.repeat(id_offsets[nodes], id_counts) + run_offsets(id_counts)]
        scores = np.repeat(cosines, id_counts)
        order = np.lexsort((ids, -scores))
        for idx in order[ids[order] != query_id][:count]:
            yield query_id, ids[idx], scores[idx]
