"""Tests that the distributed operators match brute-force results and handle skewed keys."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, combinations, pairwise
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_unique_key,
    to_multiset,
    largest_partition_share,
    settings,
)
from tillhouse.operators import itemsets
from tillhouse.operators.communities import detect_communities
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import find_hot_keys, skew_join
from tillhouse.operators.numbering import IdSpace, assign_surrogate_keys, assign_row_ids
from tillhouse.operators.ordering import with_row_number, with_running_sum
from tillhouse.operators.picking import (
    get_most_complete_row_per_key,
    get_top_n_per_group,
)
from tillhouse.operators.quantiles import compute_exact_quantiles
from tillhouse.operators.sizing import fits_broadcast, repartition_if_small
from tillhouse.sources.scratch import materialize


@pytest.fixture
def many_tasks(spark, no_broadcast):
    """Disable AQE partition coalescing to mimic the shuffle of a much larger dataset."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return spark.range(30_000, numPartitions=8).select(key.alias("key"), "id")


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_skew_join_matches_unsalted_join(spark, many_tasks, skewed, how, null_safe):
    lookup_rows = [(key, f"k{key}") for key in [None, *range(400)]] + [(7, "again")]
    names_by_key = defaultdict(list)
    for key, name in lookup_rows:
        if null_safe or key is not None:
            names_by_key[key].append(name)
    rows = skewed.collect()
    expected = {
        "left": [
            (*row, name) for row in rows for name in names_by_key[row.key] or [None]
        ],
        "inner": [(*row, name) for row in rows for name in names_by_key[row.key]],
        "semi": [row for row in rows if names_by_key[row.key]],
        "anti": [row for row in rows if not names_by_key[row.key]],
    }
    lookup_df = spark.createDataFrame(lookup_rows, "key bigint, name string")
    assert to_multiset(
        skew_join(skewed, lookup_df, "key", how, null_safe=null_safe)
    ) == to_multiset(expected[how])


def test_skew_join_distributes_hot_keys_across_partitions(spark, many_tasks, skewed):
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    assert largest_partition_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_partition_share(skew_join(skewed, lookup_df, "key")) < 0.2


def test_finds_all_hot_keys_with_many_shuffle_partitions(spark):
    weight_col = F.when(F.col("id") < 1200, 1000).otherwise(1).alias("weight")
    key_weights_df = spark.range(3000).select("id", weight_col)
    with settings(spark, {"spark.sql.shuffle.partitions": "400"}):
        assert len(find_hot_keys(key_weights_df, ["id"], "weight")) == 1200


def test_skew_join_rejects_mismatched_join_key_types(spark, skewed):
    with pytest.raises(TypeError, match="same types"):
        skew_join(
            skewed, spark.range(5).select(F.col("id").cast("int").alias("key")), "key"
        )


def test_fits_broadcast_respects_size_threshold(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


def test_repartitions_only_inputs_with_few_splits(spark):
    large_df = spark.range(10**12)
    assert repartition_if_small(large_df, "id") is large_df
    assert (
        largest_partition_share(repartition_if_small(spark.range(0, 1000, 1, 1), "id"))
        < 0.2
    )


def test_surrogate_keys_resolve_hash_collisions_and_ignore_row_order(spark, many_tasks):
    keys = [(a, b) for a in [None, "", "a", "ab"] for b in [None, "", "a", "b", "ab"]]

    def assign_ids(rows):
        df = spark.createDataFrame(rows, "a string, b string")
        return assign_surrogate_keys(df, ["a", "b"], "id", IdSpace(first=100, slots=3))

    assert_unique_key(assign_ids(keys), "id")
    assert min(row.id for row in assign_ids(keys).collect()) >= 100
    assert to_multiset(assign_ids(keys)) == to_multiset(assign_ids(keys[::-1]))


def test_duplicate_rows_get_unique_ids_without_partition_skew(many_tasks, skewed):
    df = skewed.select("key")
    with_ids_df = assign_row_ids(df, "id", run_length=100)
    assert_unique_key(with_ids_df, "id")
    assert to_multiset(with_ids_df.drop("id")) == to_multiset(df)
    assert to_multiset(with_ids_df) == to_multiset(
        assign_row_ids(df.repartition(3), "id", run_length=100)
    )
    assert largest_partition_share(with_ids_df) < 0.2


def test_exhausted_id_space_raises(spark):
    with pytest.raises(Exception, match="No ids are left"):
        assign_row_ids(
            spark.range(11), "serial", IdSpace(first=1, last=10, slots=1)
        ).collect()


def test_deduplication_keeps_whole_row_with_fewest_nulls(spark):
    rows = [
        (1, "z", None),
        (1, None, "z"),
        (1, "a", "b"),
        (1, "b", "a"),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows * 2, "key int, x string, y string")
    assert to_multiset(get_most_complete_row_per_key(df, ["key"])) == to_multiset(
        [(1, "b", "a"), (None, None, None)]
    )


def test_top_n_applies_partial_limit_before_shuffle(skewed, capsys):
    get_top_n_per_group(skewed, ["key"], ["id"], 3).explain()
    assert "3, Partial" in capsys.readouterr().out


def test_row_numbers_and_running_sums_continue_across_partitions(spark, many_tasks):
    rng = Random(1)
    cents = [rng.choice([0, 0, rng.randint(-999, 9999)]) for _ in range(2000)]
    rows = [(row_id, Decimal(amount) / 100) for row_id, amount in enumerate(cents)]
    df = spark.createDataFrame(rows, "id bigint, amount decimal(20,2)")
    order_by = [F.desc("amount"), "id"]
    rows.sort(key=lambda row: (-row[1], row[0]))
    numbered_rows = [(*row, row_number) for row_number, row in enumerate(rows, 1)]
    running_sums = list(accumulate(amount for _, amount in rows))

    assert to_multiset(with_row_number(df, order_by, "position")) == to_multiset(
        numbered_rows
    )
    result_df, total = with_running_sum(df, order_by, "amount", "position", "running")
    assert to_multiset(result_df) == to_multiset(
        (*row, running_sum) for row, running_sum in zip(numbered_rows, running_sums)
    )
    assert total == running_sums[-1]


def test_quantiles_are_exact_across_group_sizes(spark, many_tasks):
    rng = Random(2)

    def generate_amount() -> Decimal:
        return Decimal(rng.choice([5, rng.randint(-(10**6), 10**6)])) / 100

    groups = {
        group: sorted(generate_amount() for _ in range(size))
        for group, size in {None: 501, 1: 1, 2: 2, 3: 4, 4: 5, 5: 3000}.items()
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    probabilities = {"low": Fraction(1, 4), "high": Fraction(3, 4), "top": Fraction(1)}
    df = spark.createDataFrame(rows, "shop int, amount decimal(10,2)")
    assert to_multiset(
        compute_exact_quantiles(df, "shop", "amount", probabilities)
    ) == to_multiset(
        (group, *[values[ceil(p * len(values)) - 1] for p in probabilities.values()])
        for group, values in groups.items()
    )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    nodes = Random(3).sample(range(-(10**6), 10**6), 1300)
    chain = nodes[:600]
    star = nodes[600:1200]
    ring = nodes[1200:1210]
    pair_nodes = nodes[1210:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2]))
    edges = [
        *pairwise(chain),
        *[(star[0], n) for n in star],
        *pairwise(ring * 2),
        *pairs,
        *pairs,
    ]
    components = defaultdict(set)
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
    for node, label in find_connected_components(edges_df).collect():
        components[label].add(node)
    assert set(map(frozenset, components.values())) == set(
        map(frozenset, [chain, star, ring, *pairs])
    )


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return materialize(spark.createDataFrame(rows, "basket int, item bigint"))


@pytest.mark.parametrize("min_baskets, narrow", [(3, 64), (3, 4), (2, 1), (1, 5)])
def test_frequent_itemsets_match_brute_force_across_basket_size_thresholds(
    spark, min_baskets, narrow
):
    rng = Random(4)
    basket_sizes = [1, 2, 3, 6, 11]
    baskets = [
        sorted(rng.sample(range(-3, 17), rng.choice(basket_sizes))) for _ in range(40)
    ]
    itemsets_by_size = itemsets.find_frequent_itemsets(
        create_basket_items_df(spark, baskets), min_baskets, 4, narrow
    )
    for size in range(1, 5):
        counts = Counter(
            subset for items in baskets for subset in combinations(items, size)
        )
        expected = [(subset, n) for subset, n in counts.items() if n >= min_baskets]
        assert to_multiset(
            (tuple(items), n) for items, n in itemsets_by_size[size].collect()
        ) == to_multiset(expected)


def test_finds_itemsets_that_need_large_baskets_to_reach_min_support(
    spark, no_broadcast
):
    rng = Random(8)
    baskets = [sorted(rng.sample(range(40), size)) for size in [38, 30, 12, *[4] * 25]]
    itemsets_by_size = itemsets.find_frequent_itemsets(
        create_basket_items_df(spark, baskets), 3, 4, narrow=4
    )
    for size in range(2, 5):
        counts = Counter(
            subset for items in baskets for subset in combinations(items, size)
        )
        expected = [(subset, n) for subset, n in counts.items() if n >= 3]
        assert to_multiset(
            (tuple(items), n) for items, n in itemsets_by_size[size].collect()
        ) == to_multiset(expected)


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture the intermediate DataFrames materialized during frequent itemset mining."""
    materialized_dfs = []

    def materialize_and_record(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(itemsets, "materialize", materialize_and_record)
    return materialized_dfs


def test_two_large_baskets_count_towards_support_without_pair_explosion(spark, written):
    all_items = range(60_000)
    baskets = [all_items, all_items, *[(item, item + 1) for item in all_items[::2]]]
    pairs_df = itemsets.find_frequent_itemsets(
        create_basket_items_df(spark, baskets), 3, 2
    )[2]
    actual = to_multiset((tuple(items), count) for items, count in pairs_df.collect())
    assert actual == to_multiset((basket, 3) for basket in baskets[2:])
    assert max(df.count() for df in written) <= sum(map(len, baskets))


def test_many_large_baskets_keep_intermediate_rows_within_input_plus_output(
    spark, written
):
    rng = Random(9)
    baskets = [sorted(rng.sample(range(9000), 100)) for _ in range(300)]
    baskets += [sorted({*items, 1, 2, 3}) for items in baskets[:3]]
    basket_ids_by_item = defaultdict(set)
    for basket_id, items in enumerate(baskets):
        for item in items:
            basket_ids_by_item[item].add(basket_id)
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    pairs = {pair: count for pair, count in counts.items() if count >= 3}
    triples = Counter(
        (a, b, c)
        for a, b in pairs
        for i in basket_ids_by_item[a] & basket_ids_by_item[b]
        for c in baskets[i]
        if c > b
    )

    itemsets_by_size = itemsets.find_frequent_itemsets(
        create_basket_items_df(spark, baskets), 3, 3
    )
    for size, expected in (
        (2, pairs),
        (3, {key: n for key, n in triples.items() if n >= 3}),
    ):
        assert to_multiset(
            (tuple(items), n) for items, n in itemsets_by_size[size].collect()
        ) == to_multiset(expected.items())
    assert max(df.count() for df in written) <= sum(map(len, baskets)) + len(pairs)


def test_community_detection_groups_nodes_by_highest_weight_edges(spark, no_broadcast):
    edges = [(a, b, 9) for a in range(30) for b in range(12) if a % 3 == b % 3]
    edges += [(a, (a + 1) % 12, 1) for a in range(30)]
    communities_df = detect_communities(
        spark.createDataFrame(edges, "a int, b int, w int"), "a", "b", "w"
    )
    assert {(a % 3, community % 3) for a, community in communities_df.collect()} == {
        (0, 0),
        (1, 1),
        (2, 2),
    }
    assert communities_df.select("community").distinct().count() == 3
