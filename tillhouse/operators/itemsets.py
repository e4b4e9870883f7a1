"""Exact frequent itemset mining for baskets of any size.

Itemsets grow one item at a time. Each row is an occurrence of an itemset in a basket: a prefix
(`stem`) of ascending columns `item_1`, `item_2`, ..., plus one larger `item`. Only frequent itemsets
are kept. Two that share a basket and a prefix are siblings, and form a candidate of the next size.

Pairs from wide baskets are never materialized or shuffled. Their items are shuffled in tiles (arrays
of items in the same hash bucket) to the tasks that count the pairs, and those tasks emit only
frequent pairs. A basket is never collected into a single row.
"""

from __future__ import annotations

from math import ceil, isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.operators.picking import get_top_n_per_group
from tillhouse.session import get_shuffle_parallelism
from tillhouse.sources.scratch import materialize

MAX_NARROW_BASKET_ITEMS = 64
TILE_ITEMS = 1024


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_support: int,
    max_size: int,
    narrow: int = MAX_NARROW_BASKET_ITEMS,
) -> dict[int, DataFrame]:
    """Return the itemsets found in at least `min_support` baskets, by size from 1 to `max_size`.

    `basket_items` must have distinct, non-null rows of an `item` and its basket key columns, and
    is read more than once. Each result has the sorted array `items` and the exact number of
    `baskets`. Baskets with more than `narrow` items are treated as wide; this threshold does not
    affect the result.
    """
    basket_cols = basket_items.drop("item").columns
    prefix_cols = []
    counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    itemsets, level = {}, None
    for size in range(1, max_size + 1):
        counts = materialize(counts.filter(F.col("baskets") >= min_support))
        renames = {"low": prefix_cols[-1], "high": "item"} if prefix_cols else {}
        items = F.array(*prefix_cols, "item").alias("items")
        itemsets[size] = counts.withColumnsRenamed(renames).select(items, "baskets")
        if size == max_size or counts.isEmpty():
            break

        occurrences = (
            level.occurrences(counts)
            if level
            else _filter_frequent(basket_items, counts)
        )
        level = _ItemsetLevel(
            materialize(occurrences.withColumnsRenamed(renames)),
            basket_cols,
            prefix_cols,
            narrow,
            level,
        )
        counts = level.pair_counts(min_support)
        prefix_cols = [*prefix_cols, f"item_{size}"]
    return {
        size: itemsets.get(size, itemsets[1].limit(0))
        for size in range(1, max_size + 1)
    }


def _filter_frequent(df: DataFrame, counts: DataFrame) -> DataFrame:
    join_keys = counts.drop("baskets").columns
    return skew_join(df, counts, join_keys, "semi", census=counts, weight="baskets")


class _ItemsetLevel:
    """Occurrences of the frequent itemsets of one size, split into narrow and wide baskets."""

    def __init__(
        self,
        df: DataFrame,
        basket_cols: list[str],
        prefix_cols: list[str],
        limit: int,
        prev_level: _ItemsetLevel | None,
    ):
        self.basket, self.stem = basket_cols, prefix_cols
        self.siblings = [*basket_cols, *prefix_cols]
        self.pair = [*prefix_cols, "low", "high"]
        self.narrow, self.widest = df, None
        # Sibling groups shrink as the prefix grows, so if a level has no wide groups, nor will the next.
        if prev_level is None or prev_level.widest:
            widths = df.groupBy(self.siblings).agg(F.count("*").alias("width"))
            widths = materialize(widths.filter(F.col("width") > limit))
            self.widest = widths.agg(F.max("width")).first()[0]
        if self.widest:
            with_width = materialize(
                skew_join(df, widths, self.siblings, census=widths, weight="width")
            )
            self.narrow = with_width.filter("width IS NULL")
            self.wide = with_width.filter("width IS NOT NULL")

    def pair_counts(self, min_support: int) -> DataFrame:
        """Return exact `baskets` counts for a superset of the frequent sibling pairs."""
        counts = (
            self._narrow_pairs().groupBy(self.pair).agg(F.count("*").alias("baskets"))
        )
        if not self.widest:
            return counts

        widest_baskets = self._giants(min_support - 1)
        memberships = materialize(
            skew_join(self.wide, widest_baskets, self.siblings, "semi")
            .groupBy(*self.stem, "item")
            .agg(F.sort_array(F.collect_list(F.struct(self.basket))).alias("giants"))
        )

        def with_memberships(df: DataFrame, item_col: str) -> DataFrame:
            """Replace `item_col` with a struct of the item and the widest baskets containing it."""
            joined = skew_join(
                df,
                memberships.withColumnRenamed("item", item_col),
                [*self.stem, item_col],
            )
            item_struct = F.expr(
                f"struct({item_col} AS item, coalesce(giants, array()) AS giants)"
            )
            return joined.withColumn(item_col, item_struct).drop("giants")

        remaining_wide = with_memberships(
            skew_join(self.wide, widest_baskets, self.siblings, "anti"), "item"
        )
        return self._count_in_tiles(
            remaining_wide, with_memberships(with_memberships(counts, "low"), "high")
        )

    def occurrences(self, frequent_pairs: DataFrame) -> DataFrame:
        """Return one row per frequent pair and basket that contains it."""
        narrow_matches = _filter_frequent(self._narrow_pairs(), frequent_pairs)
        if not self.widest:
            return narrow_matches

        # For each pair, probe only the wide baskets of the item that appears in fewer of them.
        wide_counts = materialize(self.wide.groupBy(*self.stem, "item").count())
        pairs = frequent_pairs
        for side in ("low", "high"):
            side_counts = wide_counts.toDF(*self.stem, side, f"with_{side}")
            pairs = skew_join(
                pairs, side_counts, [*self.stem, side], "inner", census=frequent_pairs
            )
        probe_pairs = pairs.selectExpr(
            *self.pair,
            "if(with_low < with_high, low, high) AS item",
            "if(with_low < with_high, high, low) AS partner",
        )
        partners = self.wide.select(*self.siblings, F.col("item").alias("partner"))
        candidates = skew_join(probe_pairs, self.wide, [*self.stem, "item"], "inner")
        wide_matches = candidates.join(partners, partners.columns, "semi")
        return narrow_matches.unionByName(wide_matches.select(narrow_matches.columns))

    def _narrow_pairs(self) -> DataFrame:
        low_items, high_items = (
            self.narrow.select(*self.siblings, F.col("item").alias(side))
            for side in ("low", "high")
        )
        return low_items.join(high_items, self.siblings).filter(
            F.col("low") < F.col("high")
        )

    def _giants(self, count: int) -> DataFrame:
        """Return the baskets that rank among the `count` widest for every itemset they contain.

        They are too few to reach minimum support alone, so pair generation can skip them. Every
        frequent pair also occurs in another basket, and their contribution is added afterwards.
        """
        by_width = [F.desc("width"), *self.basket]
        widest_per_itemset = get_top_n_per_group(
            self.wide, [*self.stem, "item"], by_width, count
        )
        top_n_counts = widest_per_itemset.groupBy(*self.siblings, "width").count()
        return materialize(top_n_counts.filter("count = width").select(self.siblings))

    def _count_in_tiles(
        self, wide_df: DataFrame, narrow_counts: DataFrame
    ) -> DataFrame:
        """Hash items into buckets, then count item pairs in one task per prefix and bucket pair."""
        num_tasks = get_shuffle_parallelism(wide_df.sparkSession)
        num_buckets = max(2 * isqrt(num_tasks), ceil(self.widest / TILE_ITEMS))

        def hash_bucket(struct_col: str) -> Column:
            return F.pmod(F.xxhash64(f"{struct_col}.item"), F.lit(num_buckets))

        tiles = wide_df.groupBy(*self.siblings, hash_bucket("item")).agg(
            F.collect_list("item")
        )
        low_tiles = tiles.toDF(*self.siblings, "low_lot", "lows")
        tile_pairs = low_tiles.join(
            tiles.toDF(*self.siblings, "high_lot", "highs"), self.siblings
        )
        partition_cols = [*self.stem, "low_lot", "high_lot"]
        narrow_tile_pairs = narrow_counts.select(
            *self.stem,
            hash_bucket("low"),
            hash_bucket("high"),
            F.array("low"),
            F.array("high"),
            "baskets",
        )
        widest_basket_support = F.size(
            F.array_intersect("low.giants", "high.giants")
        ).alias("in_giants")
        return (
            tile_pairs.select(
                *partition_cols, "lows", "highs", F.lit(1).alias("baskets")
            )
            .union(narrow_tile_pairs)
            .repartition(num_tasks, *partition_cols)
            .select(*partition_cols, "baskets", F.explode("lows").alias("low"), "highs")
            .select(*partition_cols, "baskets", "low", F.explode("highs").alias("high"))
            .filter("low.item < high.item")
            .groupBy(
                *partition_cols,
                F.expr("low.item AS low"),
                F.expr("high.item AS high"),
                widest_basket_support,
            )
            .agg(F.sum("baskets").alias("baskets"))
            .select(
                *self.pair, (F.col("baskets") + F.col("in_giants")).alias("baskets")
            )
        )
