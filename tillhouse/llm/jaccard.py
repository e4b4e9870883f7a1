"""Exact Jaccard similarity self-join on word shingles, with adaptive prefix filtering.

Shingles are sorted in one global order, rarest first. Two sets with an overlap of o must then share
k shingles within their first (size - o + k), for any k up to o. A longer prefix means reading more
postings but verifying fewer pairs, so k is chosen per document to minimise the estimated cost. See
Wang, Li and Feng, "Can we beat the prefix filtering?", SIGMOD 2012.

Documents with identical sets are collapsed into one node. Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from hashlib import blake2b
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import (
    MAX_BROADCAST_IDS,
    chunk_slices,
    count_buckets,
    map_text_chunks,
    unique_column_name,
    sanitise_text,
    working_tables,
)
from tillhouse.llm.words import shingle_sets
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = Fraction(4, 5)
MAX_MATCHES = 8
# Long posting lists are self-joined in square tiles with this many postings per side.
TILE_SIZE = 512

# For posting lists this long, verify a hub pair once it has a quarter of the required matches.
_LARGE_GROUP_SIZE = 32
_NUM_COUNTERS = 2**22
_BITMAP_WORDS = 4
_SHINGLES_PER_MATCH = 32
# Cost of verifying a pair, measured in posting reads per shingle in the set.
_VERIFY_COST = 0.25


def find_near_duplicate_groups(
    docs: DataFrame, *, words: int = SHINGLE_WORDS, threshold: Fraction = THRESHOLD
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for each row of `docs(doc_id, text)`.

    Two documents are linked if the Jaccard similarity of their sets of `words`-word shingles is at
    least `threshold`, and `component_id` is the smallest id in the connected component. Text is
    split on whitespace, with A-Z lowercased. A text with fewer than `words` words forms a single
    shingle; one that is null or has no words matches nothing.

    Every row is a separate document, even if its id is duplicated. A null id is the smallest only
    when its group has no non-null id. Other columns are ignored.
    """
    with working_tables(docs.sparkSession) as keep:
        members = _SimilarityJoin(docs, words, threshold, keep).members()
        return materialize(
            members.select(
                "row.doc_id",
                F.col("size").alias("n_shingles"),
                F.col("leader.doc_id").alias("component_id"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, *, words: int = SHINGLE_WORDS, threshold: Fraction = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`.

    All columns are preserved. Ties between rows with the same id and text are broken arbitrarily.
    """
    key_col = unique_column_name(docs, "row")
    with working_tables(docs.sparkSession) as keep:
        members = _SimilarityJoin(docs, words, threshold, keep).members()
        leaders = materialize(members.select(F.col("leader").alias(key_col)).distinct())
    distinct_docs = docs.withColumn(key_col, _row_key()).dropDuplicates([key_col])
    return distinct_docs.join(leaders, key_col, "semi").drop(key_col)


def find_similar_pairs(
    docs: DataFrame, *, words: int = SHINGLE_WORDS, threshold: Fraction = THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Find all pairs linked by `find_near_duplicate_groups`, with one representative per set.

    Returns the pairs (doc_id, other_id, similarity) and the membership (doc_id, representative_id).
    Every link is returned, so n distinct near duplicates of one text produce about n^2/2 pairs.
    """
    with working_tables(docs.sparkSession) as keep:
        join = _SimilarityJoin(docs, words, threshold, keep)
        candidates = keep(
            join.candidates(join.postings.withColumn("label", F.col("node")))
        )
        edges = keep(join.verified(candidates))
        doc_ids = join.sets.select("node", "row.doc_id")
        for side in ("a", "b"):
            edges = skew_join(edges, doc_ids.toDF(side, f"{side}_id"), side)
        pairs = edges.select(
            F.least("a_id", "b_id").alias("doc_id"),
            F.greatest("a_id", "b_id").alias("other_id"),
            "similarity",
        )
        members = join.led_by(join.sets.select("digest", F.col("row").alias("leader")))
        membership = members.select(
            "row.doc_id", F.col("leader.doc_id").alias("representative_id")
        )
        return materialize(pairs), materialize(membership)


def _row_key() -> Column:
    """Build a row key from the id and text hash that sorts by id, nulls last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id, F.xxhash64("text").alias("text_hash")
    )


def _ceil_share(amount: Column, share: Fraction) -> Column:
    scaled = amount * share.numerator + (share.denominator - 1)
    return F.call_function("div", scaled, F.lit(share.denominator))


class _SimilarityJoin:
    """Intermediate tables for one similarity join: row signatures, distinct sets and postings."""

    def __init__(
        self,
        docs: DataFrame,
        words: int,
        threshold: Fraction,
        keep: Callable[..., DataFrame],
    ):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and up to 1."
            )
        self.words = words
        self.threshold = Fraction(str(threshold))
        self.keep = keep
        self.texts = docs.select(_row_key().alias("row"), "text")
        self.signatures = keep(self._signatures())
        self.sets = keep(
            self.signatures.filter(F.col("size") > 0)
            .groupBy("digest", "size")
            .agg(
                F.min("row").alias("row"),
                *[F.first(c).alias(c) for c in ("bitmap", "prefix")],
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        self.postings = keep(self._adapted(self._shared_postings()))

    def _signatures(self) -> DataFrame:
        """Compute the size, digest, bitmap and maximum-length prefix of each row's shingle set.

        Each shingle flips one bit, so the Hamming distance between two bitmaps is at most the size
        of their sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
        """
        words, threshold = self.words, self.threshold

        def iter_bucket_ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for chunk_slice in chunk_slices(batch["text"]):
                yield np.concatenate(
                    shingle_sets(batch["text"][chunk_slice], words)
                ) & (_NUM_COUNTERS - 1)

        # Collisions make the frequency order approximate but lose no pairs: any global order works.
        counts = count_buckets(
            self.texts.select(sanitise_text()), iter_bucket_ids, _NUM_COUNTERS
        )
        log_counts = (np.log1p(counts, dtype=np.float32) * 2000).astype(np.uint16)

        def compute_signatures(texts: pa.Array) -> list[tuple]:
            signatures = []
            for shingles in shingle_sets(texts, words):
                size = len(shingles)
                order = np.argsort(
                    log_counts[shingles & (_NUM_COUNTERS - 1)], kind="stable"
                )
                prefix = shingles[order[: size - ceil(size * threshold) + MAX_MATCHES]]
                bits = 64 * _BITMAP_WORDS
                bitmap = np.packbits(
                    np.bincount(shingles & (bits - 1), minlength=bits) & 1
                )
                digest = blake2b(shingles, digest_size=16).digest()
                signatures.append((size, digest, bitmap.view(np.int64), prefix))
            return signatures

        schema = "struct<size:bigint,digest:binary,bitmap:array<bigint>,prefix:array<bigint>>"
        return self.texts.select(
            "row", map_text_chunks(compute_signatures, schema).alias("set")
        ).select("row", "set.*")

    def _shared_postings(self) -> DataFrame:
        """Return (token, node, size, place, holders) for shingles found in multiple prefixes."""
        postings = self.sets.select(
            "node", "size", F.posexplode("prefix").alias("place", "token")
        )
        token_counts = self.keep(
            postings.groupBy("token")
            .agg(F.count("*").alias("holders"))
            .filter(F.col("holders") > 1)
        )
        return skew_join(
            postings,
            token_counts,
            "token",
            "inner",
            census=token_counts,
            weight="holders",
        )

    def _adapted(self, postings: DataFrame) -> DataFrame:
        """Choose the cheapest number of required `matches` per set and truncate its prefix to fit.

        `alone` counts the shingles before a posting that appear in no other prefix. They are absent
        from every other set in that posting list.
        """
        size = F.col("size")
        min_overlap = _ceil_share(size, self.threshold)
        # A posting is in the prefix for k matches if this offset is less than k.
        prefix_offset = F.col("place") - (size - min_overlap)

        def estimate_cost(matches: int) -> Column:
            other_postings = F.when(prefix_offset < matches, F.col("holders") - 1)
            num_reads = F.coalesce(F.sum(other_postings), F.lit(0))
            # A candidate must appear in `matches` different posting lists.
            num_candidates = F.when(
                F.count(other_postings) >= matches, num_reads / matches
            ).otherwise(0)
            cost = num_reads + num_candidates * size * _VERIFY_COST
            estimate = F.struct(cost.alias("cost"), F.lit(matches).alias("matches"))
            return F.when(min_overlap >= matches, estimate)

        prefixes = postings.groupBy("node", "size").agg(
            F.least(*map(estimate_cost, range(1, MAX_MATCHES + 1)))["matches"].alias(
                "matches"
            ),
            F.sort_array(F.collect_list(F.struct("place", "token"))).alias("shared"),
        )
        set_cols = ["node", "size", "matches", "bitmap"]
        return (
            prefixes.join(self.sets.select("node", "bitmap"), "node")
            .select(*set_cols, F.posexplode("shared").alias("earlier", "posting"))
            .selectExpr(*set_cols, "posting.*", "posting.place - earlier AS alone")
            .filter(prefix_offset < F.col("matches"))
        )

    def members(self) -> DataFrame:
        """Return (row, size, leader) per row, where `leader` is the smallest row key in its group.

        Documents that are already connected need not be compared. Each posting list is first
        checked against one hub, which connects a cluster of near duplicates in linear time. Only
        pairs that are still in different components are then examined.
        """
        hub_pairs = self.keep(self._hub_candidates())
        hub_labels = find_connected_components(
            self.verified(hub_pairs).select("a", "b")
        )
        labelled_postings = self.keep(_attach_labels(self.postings, "node", hub_labels))
        remaining_pairs = self.keep(
            self.candidates(labelled_postings).join(hub_pairs, ["a", "b"], "anti")
        )
        sets = _attach_labels(
            self.sets.select("digest", "row", "node"), "node", hub_labels
        )
        if not remaining_pairs.isEmpty():
            edges = self.keep(self.verified(remaining_pairs))
            cross_edges = _attach_labels(
                _attach_labels(edges, "a", hub_labels, "a"),
                "b",
                hub_labels,
                "b",
                census=edges,
            )
            sets = _attach_labels(
                self.keep(sets),
                "label",
                find_connected_components(cross_edges.select("a", "b")),
            )
        sets = self.keep(sets)
        leaders = sets.groupBy("label").agg(F.min("row").alias("leader"))
        return self.led_by(skew_join(sets.select("digest", "label"), leaders, "label"))

    def led_by(self, leaders: DataFrame) -> DataFrame:
        """Join each row to its `leader` on `digest`. A row with an empty set is its own leader."""
        joined = skew_join(
            self.signatures.select("row", "size", "digest"), leaders, "digest"
        )
        return joined.select("row", "size", F.coalesce("leader", "row").alias("leader"))

    def _hub_candidates(self) -> DataFrame:
        """Pair each set with the hub of each posting list it appears in.

        The hub is the set with the fewest rarer shingles, making it the likely original.
        """
        entries = self.postings.select("token", _entry().alias("one"))
        hubs = entries.groupBy("token").agg(
            F.min("one").alias("other"), F.count("*").alias("holders")
        )
        token_matches = skew_join(entries, hubs, "token", "inner").filter(
            "one.node <> other.node"
        )
        return self._matching(
            token_matches,
            share=F.when(F.max("holders") >= _LARGE_GROUP_SIZE, 0.25).otherwise(1),
        )

    def candidates(self, labelled_postings: DataFrame) -> DataFrame:
        """Return all pairs with different labels that pass the prefix filter.

        The probe side excludes each posting list's most frequent label, so pairs within that label
        are never generated.
        """
        label_counts = labelled_postings.groupBy("token", "label").count()
        token_stats = self.keep(
            label_counts.groupBy("token")
            .agg(
                F.max_by("label", "count").alias("main"),
                F.ceil(F.sum("count") / TILE_SIZE).alias("columns"),
                F.ceil((F.sum("count") - F.max("count")) / TILE_SIZE).alias("lines"),
            )
            .filter(F.col("lines") > 0)
        )
        mixed_postings = self.keep(
            skew_join(labelled_postings, token_stats, "token", "inner")
        )
        is_minority = F.col("label") != F.col("main")

        def hash_to_tile(count_col: str) -> Column:
            return F.pmod(F.xxhash64("node"), F.col(count_col))

        def explode_tiles(count_col: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

        probe_df = mixed_postings.filter(is_minority).select(
            "token", hash_to_tile("lines"), explode_tiles("columns"), _entry(), "label"
        )
        index_df = mixed_postings.select(
            "token",
            explode_tiles("lines"),
            hash_to_tile("columns"),
            _entry(),
            F.when(is_minority, F.col("label")),
        )
        join_keys = ["token", "line", "column"]
        token_matches = probe_df.toDF(*join_keys, "one", "label").join(
            index_df.toDF(*join_keys, "other", "rival"), join_keys
        )
        return self._matching(
            token_matches.filter(F.isnull("rival") | (F.col("label") < F.col("rival")))
        )

    def _matching(self, token_matches: DataFrame, share: Column | int = 1) -> DataFrame:
        """Return pairs (a, b) whose `one` and `other` reach `share` of the required matches."""
        left, right = F.col("one"), F.col("other")
        total_size = left["size"] + right["size"]
        min_overlap = _ceil_share(total_size, self.threshold / (1 + self.threshold))
        # A prefix is sized for the smallest matching set, so larger sets must match more of it.
        # Requiring a few of those extra matches prunes long texts that only share a passage.
        offsets = (
            side.matches - _ceil_share(side["size"], self.threshold)
            for side in (left, right)
        )
        target_matches = F.least(left.matches, right.matches) + F.floor(
            min_overlap / _SHINGLES_PER_MATCH
        )
        min_matches = F.least(target_matches, min_overlap + F.least(*offsets))
        bitmap_diffs = (
            left.bitmap[i].bitwiseXOR(right.bitmap[i]) for i in range(_BITMAP_WORDS)
        )
        is_candidate = (
            sum(map(F.bit_count, bitmap_diffs)) <= total_size - 2 * min_overlap
        )
        for entry in (left, right):
            max_unmatched = entry["size"] - min_overlap
            is_candidate &= (entry.alone <= max_unmatched) & (
                entry.place < max_unmatched + min_matches
            )
        a = F.least(left.node, right.node)
        b = F.greatest(left.node, right.node)
        grouped = token_matches.filter(is_candidate).groupBy(a.alias("a"), b.alias("b"))
        has_enough_matches = F.count("*") >= F.min(min_matches) * share
        return (
            grouped.agg(has_enough_matches.alias("passes"))
            .filter("passes")
            .select("a", "b")
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return (a, b, similarity) for pairs whose full shingle sets meet the threshold.

        Shingle sets are larger than their texts, so they are recomputed on demand, not stored.
        """
        words = self.words
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        candidate_keys = self.keep(
            self.sets.select("node", "row").join(nodes, "node", "semi")
        )
        texts = self.texts
        if candidate_keys.count() <= MAX_BROADCAST_IDS:
            # Broadcast the candidate key hashes to avoid shuffling all the other texts.
            hashes = F.broadcast(
                candidate_keys.select(F.xxhash64("row").alias("wanted"))
            )
            texts = texts.join(hashes, F.xxhash64("row") == F.col("wanted"), "semi")
        texts = skew_join(texts, candidate_keys, "row", "inner", census=self.signatures)
        shingles = map_text_chunks(
            lambda chunk: shingle_sets(chunk, words), "array<bigint>"
        )
        sets = self.keep(
            texts.dropDuplicates(["row"]).select("node", shingles.alias("shingles"))
        )

        joined = pairs
        for side in ("a", "b"):
            joined = skew_join(
                joined, sets.toDF(side, f"{side}_set"), side, "inner", census=pairs
            )
        overlap = F.col("overlap")
        union_size = F.col("sizes") - overlap
        pair_overlaps = joined.select(
            "a",
            "b",
            (F.size("a_set").cast("bigint") + F.size("b_set")).alias("sizes"),
            # Wrap in explode so the overlap is computed once, not again in the join condition.
            F.explode(F.array(F.size(F.array_intersect("a_set", "b_set")))).alias(
                "overlap"
            ),
        )
        similar_pairs = pair_overlaps.filter(
            overlap >= _ceil_share(union_size, self.threshold)
        )
        return similar_pairs.select(
            "a", "b", (overlap / union_size).alias("similarity")
        )


def _entry() -> Column:
    return F.struct("alone", "place", "node", "size", "matches", "bitmap")


def _attach_labels(
    df: DataFrame,
    node_col: str,
    labels: DataFrame,
    output_col: str = "label",
    census: DataFrame | None = None,
) -> DataFrame:
    """Set `output_col` to the label of each row's node, falling back to the node id."""
    joined = skew_join(df, labels.toDF(node_col, "found"), node_col, census=census)
    return joined.withColumn(output_col, F.coalesce("found", node_col)).drop("found")
