"""Community detection in a weighted bipartite graph by modularity-maximising label propagation.

The two sides are updated alternately. Each node joins the community where its edge weight most
exceeds the weight expected from that community's volume. No update can lower the modularity, so the
algorithm converges, and each update is linear in the number of edges. See Barber and Clark,
"Detecting network communities by propagating labels under constraints", 2009.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

# Stop once updating both sides adds less than this to the modularity, which is at most 1.
CONVERGENCE_TOLERANCE = 0.005


def detect_communities(
    edges: DataFrame, left_col: str, right_col: str, weight_col: str
) -> DataFrame:
    """Assign each node in `left_col` a `community`, identified by a node in `right_col`.

    `edges` must have one row per pair, with a positive integer `weight_col`. It is read many times.
    """
    degrees = {
        node_col: materialize(
            edges.groupBy(node_col).agg(F.sum(weight_col).alias("degree"))
        )
        for node_col in (left_col, right_col)
    }
    total_weight = degrees[right_col].agg(F.sum("degree")).first()[0] or 1

    def propagate_labels(
        node_col: str, neighbour_col: str, labels: DataFrame
    ) -> DataFrame:
        volumes = labels.groupBy("community").agg(F.sum("degree").alias("volume"))
        labels_with_volume = skew_join(
            labels.select(neighbour_col, "community"), volumes, "community"
        )
        community_weights = (
            skew_join(
                edges,
                labels_with_volume,
                neighbour_col,
                census=degrees[neighbour_col],
                weight="degree",
            )
            .groupBy(node_col, "community", "volume")
            .agg(F.sum(weight_col).alias("tie"))
        )
        gain = F.col("tie") - F.col("degree") * (F.col("volume") / total_weight)
        best_communities = (
            skew_join(
                community_weights,
                degrees[node_col],
                node_col,
                census=degrees[node_col],
                weight="degree",
            )
            .groupBy(node_col, "degree")
            .agg(F.max(F.struct(gain.alias("gain"), "community")).alias("best"))
        )
        return materialize(best_communities.select(node_col, "degree", "best.*"))

    right_labels = degrees[right_col].withColumn("community", F.col(right_col))
    prev_modularity = 0.0
    while True:
        left_labels = propagate_labels(left_col, right_col, right_labels)
        modularity = (left_labels.agg(F.sum("gain")).first()[0] or 0) / total_weight
        if modularity - prev_modularity < CONVERGENCE_TOLERANCE:
            return left_labels.select(left_col, "community")
        right_labels = propagate_labels(right_col, left_col, left_labels)
        prev_modularity = modularity
