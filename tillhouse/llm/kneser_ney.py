"""A sharded word trigram model with interpolated modified Kneser-Ney smoothing.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling", 1998.

Apart from the unigram count, P(w | u v) only needs counts of n-grams whose context ends in v.
The model is therefore sharded by v, and scoring takes a single join: each trigram of a document is
sent to one shard, which returns only a partial sum per document. To limit skew, a frequent v is
split across several shards by u, and its bigrams are replicated to each of them.

Unigram counts are also sharded, then joined to every shard whose bigrams contain the word. A shard
can thus compute P(w | u v) / P(w), which depends on P(w) only if "v w" was seen. The same words of
a text occur in positions v and w, so these ratios, each times P(v), multiply to its probability.

Words are identified by their full 64-bit hashes, and all three orders grow with the training data.
N-grams are the columns of arrays with rows (w), (v, w) or (v, u, w), and are shuffled compressed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    groups,
    mix64,
    run_indices,
    pack_arrays,
    run_offsets,
    find_runs,
    sum_by_key,
    unpack_arrays,
)
from tillhouse.llm.tasks import (
    batch_by_weight,
    chunk_slices,
    count_buckets,
    fold_groups,
    map_batches,
    iter_rows,
    sanitise_text,
    working_tables,
)
from tillhouse.llm.words import hash_words
from tillhouse.operators.stacking import union_all
from tillhouse.session import get_shuffle_parallelism
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import materialize

# Minimum vocabulary size of the uniform distribution that unigrams are interpolated with.
# A larger training vocabulary is covered in full, plus one entry for out-of-vocabulary words.
VOCABULARY_SIZE = 2**21
# Surprisals are summed as fixed-point integers, so the result doesn't depend on summation order.
UNITS_PER_NAT = 10**6

_MAX_SHORT_ID = 2**24 - 1
_BLOCK_TOKENS = 2**21
_DOCUMENTS_PER_BUCKET = 2**20
_NEIGHBOURING_ID_BITS = 10
_CENSUS_FRACTION = 0.02
_FALLBACK_DISCOUNTS = np.array([0.0, 0.5, 1.0, 1.5])
_UNIGRAMS = 1
_BIGRAMS = 2
_TRIGRAMS = 3
_QUESTIONS = 4
_BLOCKS_SCHEMA = "shard int, grams binary"
_SUMS_SCHEMA = "bucket int, sums binary"
_MODEL_SCHEMA = "arrays binary, shards int, discounts map<int,array<double>>, total bigint, unseen double"


@dataclass(frozen=True)
class ShardLayout:
    """Maps words to ids and n-grams to shards.

    A word's id is its hash, except that the most frequent words are numbered from 1 by descending
    frequency to save space; 0 marks the start and end of a text. `common` holds their sorted hashes
    and short ids. Contexts ending in word v occupy `spreads[v]` slots, with the last entry applying
    to all rarer words. Slots are assigned to shards round-robin.
    """

    common: Broadcast
    spreads: np.ndarray
    shards: int

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the trigram for each word and end-of-text token, and the count per text."""
        hashes, counts = hash_words(texts)
        tokens = np.zeros(len(hashes) + 2 * len(counts) + 2, np.int64)
        tokens[np.arange(len(hashes)) + 2 * run_indices(counts) + 2] = self.ids(
            hashes.view(np.int64)
        )
        u, v, w = tokens[:-2], tokens[1:-1], tokens[2:]
        return np.compress((v | w) != 0, [v, u, w], axis=1), counts + (counts > 0)

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        common_hashes, common_ids = self.common.value
        if not len(common_hashes):
            return hashes
        codes, distinct = pd.factorize(hashes, sort=True)
        idx = np.minimum(common_hashes.searchsorted(distinct), len(common_hashes) - 1)
        return np.where(common_hashes[idx] == distinct, common_ids[idx], distinct)[
            codes
        ]

    def spread(self, v: np.ndarray) -> np.ndarray:
        return self.spreads[self._entry(v)]

    def shard_of(self, v: np.ndarray, salt_key: np.ndarray) -> np.ndarray:
        last_slot = v + np.cumsum(self.spreads - 1)[self._entry(v)]
        return (last_slot - salt_key % self.spread(v)) % self.shards

    def trigram_shards(self, grams: np.ndarray) -> np.ndarray:
        return self.shard_of(grams[0], grams[1])

    def _entry(self, v: np.ndarray) -> np.ndarray:
        return np.minimum(v.view(np.uint64), len(self.spreads) - 1).view(np.int64)


@dataclass(frozen=True)
class TrigramModel:
    """A trained model. `counts(shard, grams, kind)` is in shared storage; the rest has bounded size.

    `total` is the sum of the unigram counts, and `unseen` the out-of-vocabulary word probability.
    """

    layout: ShardLayout
    discounts: dict[int, np.ndarray]
    total: int
    unseen: float
    counts: DataFrame


def train_trigrams(
    train_df: DataFrame, *, words_per_shard: int = 10**6, short_ids: int = 2**20
) -> TrigramModel:
    """Train on all n-grams of each full `text`. Duplicate rows count again; null is treated as empty.

    Text is split on whitespace, with A-Z lowercased. A corpus with no words gives a uniform model.
    About `short_ids` frequent words get small integer ids instead of hashes; scores are unaffected.
    """
    texts = train_df.select(sanitise_text())
    with working_tables(train_df.sparkSession) as materialize_temp:
        layout = _plan_layout(texts, words_per_shard, short_ids)
        trigrams = materialize(_count_trigrams(texts, layout))
        bigrams = materialize_temp(_count_continuations(trigrams, layout))
        unigrams = materialize_temp(_count_unigrams(bigrams, layout))
        replicated_bigrams = materialize(_copy_to_contexts(bigrams, layout))
        replicated_unigrams = materialize(
            _copy_to_bigrams(unigrams, replicated_bigrams, layout)
        )
        kinds = (_UNIGRAMS, _BIGRAMS, _TRIGRAMS)
        discounts = dict(
            zip(kinds, map(_estimate_table_discounts, (unigrams, bigrams, trigrams)))
        )
        return TrigramModel(
            layout,
            discounts,
            *_unigram_weights(unigrams, discounts[_UNIGRAMS]),
            union_all(
                table.select("shard", "grams", F.lit(kind).alias("kind"))
                for kind, table in zip(
                    kinds, (replicated_unigrams, replicated_bigrams, trigrams)
                )
            ),
        )


def score_documents(
    docs: DataFrame, model: TrigramModel, *, passes: int = 3
) -> DataFrame:
    """Return (doc_id, n_tokens, surprisal) for each id with at least one word.

    `surprisal` is in nats scaled by `UNITS_PER_NAT`. Tokens are a text's words plus an end-of-text
    token. Rows with the same id are summed, and rows with a null id are dropped. The documents are
    joined with the model in `passes` equal, sequential splits, which reduces peak shuffle storage
    without changing the result.
    """
    valid_docs = docs.select(F.col("doc_id").cast("bigint"), sanitise_text()).dropna(
        subset="doc_id"
    )
    pass_id = F.pmod(F.xxhash64("doc_id"), F.lit(passes))
    with working_tables(docs.sparkSession) as materialize_temp:
        salt_counts = _plan_salt_counts(valid_docs, model.layout)
        num_buckets = max(
            get_shuffle_parallelism(docs.sparkSession),
            ceil(valid_docs.count() / _DOCUMENTS_PER_BUCKET),
        )
        splits = (valid_docs.where(pass_id == i) for i in range(passes))
        sums = union_all(
            materialize_temp(_join_trigram_counts(df, model, salt_counts, num_buckets))
            for df in splits
        )
        schema = "doc_id bigint, n_tokens bigint, surprisal bigint"
        return materialize(fold_groups(sums, ["bucket"], _sum_by_document, schema))


def save_model(model: TrigramModel, path: str) -> None:
    """Save the model to a folder for use in later Spark sessions."""
    folder = Folder(model.counts.sparkSession, path)
    layout = model.layout
    discounts = {kind: values.tolist() for kind, values in model.discounts.items()}
    packed_layout = pack_arrays(*layout.common.value, layout.spreads)
    row = (packed_layout, layout.shards, discounts, model.total, model.unseen)
    metadata_df = folder.spark.createDataFrame([row], _MODEL_SCHEMA)
    folder.mark_unfinished("words")
    folder.replace("counts", model.counts)
    folder.replace("words", metadata_df)


def load_model(spark: SparkSession, path: str) -> TrigramModel:
    folder = Folder(spark, path)
    broadcast = spark.sparkContext.broadcast
    packed_layout, num_shards, discounts, total, unseen = folder.read(
        "words", _MODEL_SCHEMA
    ).first()
    if _UNIGRAMS not in discounts:
        raise ValueError(
            f"The model in {path} counts classes of words. Train it again."
        )
    common_hashes, common_ids, spreads = unpack_arrays(packed_layout)
    return TrigramModel(
        ShardLayout(
            broadcast((common_hashes, common_ids.astype(np.int32))), spreads, num_shards
        ),
        {kind: np.array(values) for kind, values in discounts.items()},
        total,
        unseen,
        folder.read("counts"),
    )


def estimate_discounts(count_freqs: Sequence[int]) -> np.ndarray:
    """Estimate discounts for counts 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not all(count_freqs):
        return _FALLBACK_DISCOUNTS
    scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    discounts = [
        k - (k + 1) * scale * count_freqs[k] / count_freqs[k - 1] for k in (1, 2, 3)
    ]
    return np.array([0.0, *discounts]) if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _pack_grams(
    grams: np.ndarray, *extra_arrays: np.ndarray, ascending: bool = True
) -> bytes:
    """Serialise n-grams and any extra arrays into a compressed block.

    Hashes don't compress, so they are stored separately from short ids, with 0 as a placeholder.
    With `ascending`, an id is delta-encoded against the previous n-gram if their prefixes match.
    """
    is_short = grams.view(np.uint64) < _MAX_SHORT_ID
    rows = np.where(is_short, grams + 1, 0)
    if ascending:
        same_prefix = True
        for row in rows:
            deltas = np.diff(row) & _MAX_SHORT_ID
            np.copyto(row[1:], deltas, where=same_prefix)
            same_prefix &= deltas == 0
    return pack_arrays(
        np.array([len(grams), ascending]), grams[~is_short], *rows, *extra_arrays
    )


def _unpack_grams(block: bytes) -> tuple[np.ndarray, ...]:
    (order, ascending), hashes, *columns = unpack_arrays(block)
    grams = np.stack(columns[:order])
    if ascending:
        is_absolute = np.arange(grams.shape[1]) == 0
        for row in grams:
            sums = np.cumsum(row)
            row[:] = (
                sums - (sums - row)[is_absolute][np.cumsum(is_absolute) - 1]
            ) & _MAX_SHORT_ID
            is_absolute[1:] |= row[1:] != row[:-1]
    grams -= 1
    grams[grams < 0] = hashes
    return grams, *columns[order:]


def _plan_layout(texts: DataFrame, words_per_shard: int, short_ids: int) -> ShardLayout:
    num_tasks = get_shuffle_parallelism(texts.sparkSession)

    def hash_tokens(texts: pa.Array) -> np.ndarray:
        hashes, counts = hash_words(texts)
        return np.pad(hashes.view(np.int64), (0, np.count_nonzero(counts)))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        hash_chunks = (
            hash_tokens(b["text"][chunk])
            for b in batches
            for chunk in chunk_slices(b["text"])
        )
        for block in batch_by_weight(hash_chunks, len, _BLOCK_TOKENS):
            hashes, counts = np.unique(np.concatenate(block), return_counts=True)
            yield from _partition_by_shard(hashes[None], counts, hashes % num_tasks)

    def select_top_words(_: tuple, parts: Iterator[tuple]) -> Iterator[tuple]:
        (hashes,), counts = _sum_block_counts(grams for (grams,) in parts)
        top = np.argsort(-counts, kind="stable")[: ceil(short_ids / num_tasks)]
        top = top[hashes[top] != 0]
        yield _pack_grams(hashes[None, top], counts[top]), counts[
            hashes == 0
        ].sum(), counts.sum()

    schema = "grams binary, ends bigint, total bigint"
    stats = fold_groups(
        map_batches(texts, count_partition, _BLOCKS_SCHEMA),
        ["shard"],
        select_top_words,
        schema,
    ).collect()
    (hashes,), counts = _load_blocks((row.grams for row in stats), _UNIGRAMS)
    ranking = np.lexsort((hashes, -counts))
    common_hashes, ranks = np.unique(hashes[ranking], return_index=True)
    counts = np.concatenate([[sum(row.ends for row in stats)], counts[ranking], [0]])
    total = max(sum(row.total for row in stats), 1)
    num_shards = max(ceil(total / words_per_shard), num_tasks)
    # Split frequent words so that no slot is expected to fill more than half a shard.
    spreads = np.minimum(counts * 2 * num_shards // total + 1, num_shards)
    spreads = spreads[: np.count_nonzero(spreads > 1) + 2]
    common = texts.sparkSession.sparkContext.broadcast(
        (common_hashes, ranks.astype(np.int32) + 1)
    )
    return ShardLayout(common, spreads, num_shards)


def _partition_by_shard(
    grams: np.ndarray, counts: np.ndarray, shards: np.ndarray
) -> Iterator[tuple]:
    for shard, idx in groups(shards):
        yield shard, _pack_grams(grams.take(idx, axis=1), counts[idx])


def _encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack two task-local array indices into one integer key, which is negative if either is."""
    return first << 32 | second


def _count_ngrams(
    grams: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct n-grams in ascending order with their summed counts (1 each by default)."""
    ranks, distinct = pd.factorize(grams[0], sort=True)
    for words in grams[1:]:
        keys = _encode_pairs(ranks, pd.factorize(words, sort=True)[0])
        distinct, ranks = np.unique(keys, return_inverse=True)
    idx, sums = np.zeros((2, len(distinct)), np.int64)
    idx[ranks] = np.arange(len(ranks))
    np.add.at(sums, ranks, 1 if counts is None else counts)
    return grams.take(idx, axis=1), sums


def _sum_parts_by_key(
    parts: Iterable[Sequence[np.ndarray]], width: int
) -> Sequence[np.ndarray]:
    """Apply `sum_by_key` incrementally, keeping only the running total and one batch in memory."""
    total = [np.zeros(0, np.int64)] * width
    for batch in batch_by_weight(parts, lambda part: len(part[0]), _BLOCK_TOKENS):
        total = sum_by_key(*map(np.concatenate, zip(total, *batch)))
    return total


def _sum_block_counts(blocks: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Apply `_count_ngrams` incrementally to one or more blocks.

    Only the running total and one batch of blocks are kept in memory.
    """
    total = []
    for batch in batch_by_weight(
        map(_unpack_grams, blocks), lambda part: len(part[1]), _BLOCK_TOKENS
    ):
        total = [_count_ngrams(*map(np.hstack, zip(*total, *batch)))]
    return total[0]


def _load_blocks(blocks: Iterable[bytes], order: int) -> tuple[np.ndarray, ...]:
    """Unpack the blocks and concatenate their n-grams and counts."""
    empty = np.zeros((order, 0), np.int64), np.zeros(0, np.int64)
    return tuple(map(np.hstack, zip(empty, *map(_unpack_grams, blocks))))


def _merge_shard_blocks(blocks: DataFrame) -> DataFrame:
    """Merge into one block per shard, with its counts of counts (1 to 4), size and total count."""

    def merge(key: tuple, parts: Iterator[tuple]) -> Iterator[tuple]:
        grams, counts = _sum_block_counts(block for (block,) in parts)
        count_freqs = np.bincount(np.minimum(counts, 5), minlength=5)[1:5]
        yield *key, _pack_grams(grams, counts), count_freqs, len(counts), counts.sum()

    schema = f"{_BLOCKS_SCHEMA}, rare array<bigint>, size bigint, total bigint"
    return fold_groups(blocks, ["shard"], merge, schema)


def _count_trigrams(texts: DataFrame, layout: ShardLayout) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        trigram_chunks = (
            layout.trigrams(b["text"][chunk])[0]
            for b in batches
            for chunk in chunk_slices(b["text"])
        )
        for block in batch_by_weight(
            trigram_chunks, lambda grams: grams.shape[1], _BLOCK_TOKENS
        ):
            grams = np.hstack(block)
            block.clear()
            grams, counts = _count_ngrams(grams)
            yield from _partition_by_shard(grams, counts, layout.trigram_shards(grams))

    return _merge_shard_blocks(map_batches(texts, count_partition, _BLOCKS_SCHEMA))


def _count_continuations(trigrams: DataFrame, layout: ShardLayout) -> DataFrame:
    """Count the distinct words that precede each bigram (its continuation count)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (block,) in iter_rows(batches):
            grams, counts = _count_ngrams(_unpack_grams(block)[0][::2])
            yield from _partition_by_shard(grams, counts, layout.shard_of(*grams))

    return _merge_shard_blocks(
        map_batches(trigrams.select("grams"), count_partition, _BLOCKS_SCHEMA)
    )


def _count_unigrams(bigrams: DataFrame, layout: ShardLayout) -> DataFrame:
    """Count the distinct words that precede each word (its continuation count)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (block,) in iter_rows(batches):
            grams, counts = _count_ngrams(_unpack_grams(block)[0][1:])
            yield from _partition_by_shard(grams, counts, grams[0] % layout.shards)

    return _merge_shard_blocks(
        map_batches(bigrams.select("grams"), count_partition, _BLOCKS_SCHEMA)
    )


def _copy_to_contexts(bigrams: DataFrame, layout: ShardLayout) -> DataFrame:
    """Replicate each bigram (v, w) to every shard that holds trigrams with middle word v."""

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (block,) in iter_rows(batches):
            grams, counts = _unpack_grams(block)
            v = grams[0]
            num_replicas = layout.spread(v)
            idx = run_indices(num_replicas)
            shards = layout.shard_of(v[idx], run_offsets(num_replicas))
            yield from _partition_by_shard(grams.take(idx, axis=1), counts[idx], shards)

    return map_batches(bigrams.select("grams"), replicate, _BLOCKS_SCHEMA)


def _copy_to_bigrams(
    unigrams: DataFrame, bigrams: DataFrame, layout: ShardLayout
) -> DataFrame:
    """Replicate each unigram once to every shard that holds a bigram containing its word."""

    def iter_word_shard_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for shard, block in iter_rows(batches):
            words = pd.unique(_unpack_grams(block)[0].ravel())
            yield np.stack([words, np.full_like(words, shard)])

    def build_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block in batch_by_weight(
            iter_word_shard_pairs(batches), np.size, _BLOCK_TOKENS
        ):
            pairs, counts = _count_ngrams(np.hstack(block))
            yield from _partition_by_shard(pairs, counts, pairs[0] % layout.shards)

    def resolve_lookups(_: tuple, blocks: Iterator[tuple]) -> Iterator[tuple]:
        (vocabulary,), counts = _unpack_grams(next(blocks)[1])
        words, shards = _sum_block_counts(map(itemgetter(1), blocks))[0]
        return _partition_by_shard(
            words[None], counts[vocabulary.searchsorted(words)], shards
        )

    lookups = map_batches(bigrams, build_lookups, _BLOCKS_SCHEMA).withColumn(
        "kind", F.lit(_QUESTIONS)
    )
    combined = unigrams.select(
        "shard", F.lit(_UNIGRAMS).alias("kind"), "grams"
    ).unionByName(lookups)
    return fold_groups(
        combined, ["shard"], resolve_lookups, _BLOCKS_SCHEMA, order=["kind"]
    )


def _counts_of_counts(table: DataFrame) -> Sequence[int]:
    return table.agg(*[F.sum(F.col("rare")[i]) for i in range(4)]).first()


def _estimate_table_discounts(table: DataFrame) -> np.ndarray:
    return estimate_discounts(_counts_of_counts(table))


def _unigram_weights(unigrams: DataFrame, discounts: np.ndarray) -> tuple[int, float]:
    """Return the total unigram count and each word's share of the discounted probability mass."""
    size, total = unigrams.agg(F.sum("size"), F.sum("total")).first()
    if not size:
        return 0, 1 / VOCABULARY_SIZE
    singletons, doubletons, *_ = _counts_of_counts(unigrams)
    discounted_mass = discounts @ [
        0,
        singletons,
        doubletons,
        size - singletons - doubletons,
    ]
    return total, float(discounted_mass / total / max(size + 1, VOCABULARY_SIZE))


def _plan_salt_counts(docs: DataFrame, layout: ShardLayout) -> np.ndarray:
    """Estimate from a document sample how many tasks should share each shard's lookups.

    Salting mitigates skew from very frequent word pairs in the documents; scores are unaffected.
    """

    def iter_lookup_shards(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for chunk in chunk_slices(batch["text"]):
            yield layout.trigram_shards(layout.trigrams(batch["text"][chunk])[0])

    load = count_buckets(
        docs.sample(_CENSUS_FRACTION, seed=0), iter_lookup_shards, layout.shards
    )
    tasks_per_shard = (
        load * get_shuffle_parallelism(docs.sparkSession) / max(load.sum(), 1)
    )
    return np.maximum(np.rint(tasks_per_shard), 1).astype(np.int64)


class _NgramTable:
    """Lookup table of smoothing weights for one n-gram order in one shard."""

    def __init__(
        self,
        contexts: np.ndarray,
        words: np.ndarray,
        counts: np.ndarray,
        discounts: np.ndarray,
    ):
        context_idx, distinct = pd.factorize(contexts)
        self.contexts = pd.Index(distinct)
        self.grams = pd.Index(_encode_pairs(context_idx, words))
        levels = np.minimum(counts, 3)
        totals = np.bincount(context_idx, counts)
        # Aggregate by discount level, so the sum doesn't depend on how the n-grams are ordered.
        discounted_mass = sum(
            discounts[level] * np.bincount(context_idx, levels == level)
            for level in (1, 2, 3)
        )
        # Missing keys have index -1, which selects the default appended at the end.
        self.own = np.append((counts - discounts[levels]) / totals[context_idx], 0)
        self.passed_on = np.append(discounted_mass / totals, 1)

    def weights(
        self, contexts: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's discounted probability and its context's backoff weight."""
        context_idx = self.contexts.get_indexer(contexts)
        return (
            self.own[self.grams.get_indexer(_encode_pairs(context_idx, words))],
            self.passed_on[context_idx],
        )


class _Shard:
    """The unigram, bigram and trigram tables of one shard, keyed by shard-local word indices."""

    def __init__(
        self,
        blocks: dict[int, list[bytes]],
        discounts: dict[int, np.ndarray],
        total: int,
        unseen: float,
    ):
        (words,), counts = _load_blocks(blocks.pop(_UNIGRAMS, ()), _UNIGRAMS)
        discounted_counts = counts - discounts[_UNIGRAMS][np.minimum(counts, 3)]
        self.words = pd.Index(words)
        self.unigrams = np.append(discounted_counts / total, 0) + unseen

        grams, counts = _load_blocks(blocks.pop(_BIGRAMS, ()), _BIGRAMS)
        self.bigrams = _NgramTable(
            *map(self.words.get_indexer, grams), counts, discounts[_BIGRAMS]
        )

        grams, counts = _load_blocks(blocks.pop(_TRIGRAMS, ()), _TRIGRAMS)
        self.first_words = pd.Index(pd.unique(grams[1]))
        v, u, w = self._positions(*grams)
        self.trigrams = _NgramTable(
            _encode_pairs(v, u), w, counts, discounts[_TRIGRAMS]
        )

    def factors(self, grams: np.ndarray) -> np.ndarray:
        """Return P(v) P(w | u v) / P(w) for each trigram."""
        v, u, w = self._positions(*grams)
        ratios, unigram_probs = 1.0, self.unigrams[w]
        for table, contexts in (
            (self.bigrams, v),
            (self.trigrams, _encode_pairs(v, u)),
        ):
            discounted_probs, backoff_weights = table.weights(contexts, w)
            ratios = discounted_probs / unigram_probs + backoff_weights * ratios
        return self.unigrams[v] * ratios

    def _positions(
        self, v: np.ndarray, u: np.ndarray, w: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        return (
            self.words.get_indexer(v),
            self.first_words.get_indexer(u),
            self.words.get_indexer(w),
        )


def _build_trigram_lookups(
    docs: DataFrame, layout: ShardLayout, salt_counts: np.ndarray
) -> DataFrame:
    """Pack the documents' trigrams and ids into blocks keyed by shard and salt (`lane`)."""

    def extract_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_ids, texts in (batch.columns for batch in batches):
            for chunk in chunk_slices(texts):
                grams, counts = layout.trigrams(texts[chunk])
                gram_doc_ids = np.repeat(doc_ids[chunk].to_numpy(), counts)
                yield gram_doc_ids, grams, layout.trigram_shards(grams)

    def build_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        for block in batch_by_weight(
            extract_trigrams(batches), lambda part: len(part[0]), _BLOCK_TOKENS
        ):
            gram_doc_ids, grams, shards = map(np.hstack, zip(*block))
            block.clear()
            for shard, idx in groups(shards):
                starts, lengths = find_runs(gram_doc_ids[idx])
                id_deltas = np.diff(gram_doc_ids[idx[starts]], prepend=0)
                packed = _pack_grams(
                    grams.take(idx, axis=1), id_deltas, lengths, ascending=False
                )
                yield shard, partition_id % salt_counts[shard], packed

    return map_batches(docs, build_lookups, "shard int, lane int, grams binary")


def _join_trigram_counts(
    docs: DataFrame, model: TrigramModel, salt_counts: np.ndarray, num_buckets: int
) -> DataFrame:
    """Join document trigrams with the model counts and return blocks of partial sums by document."""
    smoothing = model.discounts, model.total, model.unseen

    def score_lookups(blocks: Iterator[tuple]) -> Iterator[tuple]:
        counts = {}
        for kind, group in groupby(blocks, itemgetter(0)):
            if kind != _QUESTIONS:
                counts[kind] = [block for _, block in group]
                continue
            shard = _Shard(counts, *smoothing)
            for grams, id_deltas, lengths in (
                _unpack_grams(block) for _, block in group
            ):
                surprisals = np.rint(
                    -np.log(shard.factors(grams)) * UNITS_PER_NAT
                ).astype(np.int64)
                yield np.cumsum(id_deltas), lengths, np.add.reduceat(
                    surprisals, np.cumsum(lengths) - lengths
                )

    def aggregate_scores(_: tuple, blocks: Iterator[tuple]) -> Iterator[tuple]:
        for block in batch_by_weight(
            score_lookups(blocks), lambda part: len(part[0]), _BLOCK_TOKENS // 2
        ):
            doc_ids, n_tokens, surprisals = _sum_parts_by_key(block, 3)
            # Partial sums can be negative; zigzag-encode them so they pack just as compactly.
            surprisals = (surprisals << 1) ^ (surprisals >> 63)
            # Bucket by id range, so that deltas between neighbouring ids take a byte or less.
            id_ranges = (doc_ids >> _NEIGHBOURING_ID_BITS).view(np.uint64)
            for bucket, idx in groups(mix64(id_ranges) % num_buckets):
                yield bucket, pack_arrays(
                    np.diff(doc_ids[idx], prepend=0), n_tokens[idx], surprisals[idx]
                )

    salt_counts_col = F.from_json(F.lit(str(salt_counts.tolist())), "array<int>")
    salt = F.explode(F.sequence(F.lit(0), salt_counts_col[F.col("shard")] - 1))
    lookups = _build_trigram_lookups(docs, model.layout, salt_counts).withColumn(
        "kind", F.lit(_QUESTIONS)
    )
    combined = model.counts.withColumn("lane", salt).unionByName(lookups)
    keys = ["shard", "lane"]
    return fold_groups(
        combined.select(*keys, "kind", "grams"),
        keys,
        aggregate_scores,
        _SUMS_SCHEMA,
        order=["kind"],
    )


def _sum_by_document(_: tuple, blocks: Iterator[tuple]) -> Iterator[tuple]:
    unpacked = (unpack_arrays(sums) for (sums,) in blocks)
    parts = (
        (np.cumsum(id_deltas), n, (zigzag >> 1) ^ -(zigzag & 1))
        for id_deltas, n, zigzag in unpacked
    )
    return zip(*_sum_parts_by_key(parts, 3))
