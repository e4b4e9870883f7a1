"""Connected components by randomised contraction.

Each iteration labels every node with the minimum of itself and its neighbours in a pseudo-random
order, then rewrites the edges using those labels. This removes a roughly constant fraction of the
nodes, so even a long chain needs only a logarithmic number of iterations. See Bögeholz,
Brand and Todor, "In-database connected component analysis", ICDE 2020.

The first iteration uses the nodes' natural order, so a group of any size whose members are all
adjacent to its smallest node contracts in one step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.operators.stacking import explode_records
from tillhouse.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` in the edges `(a, b)` with its component's `label`.

    The label is one of the component's nodes.
    """
    label_mappings = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        mapping = _choose_labels(edges, seed=len(label_mappings))
        label_mappings.append(mapping)
        edges = _deduplicate_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", mapping, edges), "b", mapping, edges
            )
        )

    labels = label_mappings.pop() if label_mappings else edges.toDF("node", "label")
    for mapping in reversed(label_mappings):
        labels = materialize(_relabel_nodes(mapping, "label", labels, mapping))
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    canonical_edges = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct())


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column) if seed else F.col(column)

    a, b = F.col("a"), F.col("b")
    neighbours = edges.select(
        explode_records([{"node": a, "other": b}, {"node": b, "other": a}])
    )
    min_neighbours = neighbours.groupBy("node").agg(
        F.min_by("other", sort_key("other")).alias("other")
    )
    label = F.when(sort_key("other") < sort_key("node"), F.col("other")).otherwise(
        F.col("node")
    )
    return materialize(min_neighbours.select("node", label.alias("label")))


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, census: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its label from `labels`, if it has one."""
    joined = skew_join(df, labels.toDF(column, "_name"), column, census=census)
    return joined.withColumn(column, F.coalesce("_name", column)).select(df.columns)
