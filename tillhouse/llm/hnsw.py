"""Hierarchical navigable small world (HNSW) index for a single shard.

See Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
hierarchical navigable small world graphs", 2018. Inserts and searches are batched, so each
traversal step is one vectorised numpy operation over the whole batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from tillhouse.llm.arrays import run_indices, run_offsets, find_runs

NO_NODE = -1

# A beam entry packs the distance bits, node id and expanded flag into one sortable integer.
_EMPTY_ENTRY = np.iinfo(np.int64).max
_EXPANSIONS_PER_STEP = 4
_BATCH_CELLS = 2**22


class HnswGraph:
    """A layered graph over `points`, where each higher layer holds a shorter prefix of them.

    Each layer is an adjacency array with one row of neighbours per point, padded with `NO_NODE`.
    """

    def __init__(self, points: np.ndarray, layers: Sequence[np.ndarray]):
        self.points, self.layers = points, layers

    def flat_links(self) -> np.ndarray:
        """Flatten all layers into one array, bottom layer first."""
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, width: int) -> Iterator[np.ndarray]:
        """Yield up to `width` approximate nearest neighbours for each query."""
        batch_size = self._batch_size(width)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            nodes = np.zeros((len(batch), 1), np.int64)
            for level in reversed(range(len(self.layers))):
                nodes = self._explore(batch, nodes, level, 1 if level else width)
            yield from (neighbours[neighbours != NO_NODE] for neighbours in nodes)

    def insert_all(self, degree: int, width: int) -> None:
        """Insert all points, in batches that are small relative to the graph built so far."""
        start = 1
        while start < len(self.points):
            end = min(
                start + min(start // 4 + 1, self._batch_size(width)), len(self.points)
            )
            self._insert(np.arange(start, end), degree, width)
            start = end

    def _batch_size(self, width: int) -> int:
        """Return a batch size that bounds the memory used by the visited mask and beam vectors."""
        return max(
            1, _BATCH_CELLS // max(len(self.points), width * self.points.shape[1])
        )

    def _insert(self, new_nodes: np.ndarray, degree: int, width: int) -> None:
        nodes = np.zeros((len(new_nodes), 1), np.int64)
        for level, layer in reversed(list(enumerate(self.layers))):
            to_insert = new_nodes[new_nodes < len(layer)]
            nodes = self._explore(
                self.points[new_nodes], nodes, level, width if len(to_insert) else 1
            )
            if len(to_insert):
                candidates = np.hstack(
                    [nodes[: len(to_insert)], self._nearest_among(to_insert, degree)]
                )
                neighbours = self._diverse(to_insert, candidates, degree)
                layer[to_insert, :degree] = neighbours
                self._link_back(layer, to_insert, neighbours)

    def _nearest_among(self, nodes: np.ndarray, count: int) -> np.ndarray:
        """Find nearest neighbours within the batch, whose nodes graph search cannot reach yet."""
        similarities = self.points[nodes] @ self.points[nodes].T
        nearest = nodes[np.argsort(-similarities, axis=1)[:, : count + 1]]
        return np.where(nearest == nodes[:, None], NO_NODE, nearest)

    def _explore(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, width: int
    ) -> np.ndarray:
        """Search one layer best-first and return each query's top `width` nodes, nearest first."""
        layer, rows = self.layers[level], np.arange(len(queries))
        # `NO_NODE` indexes the extra last column, so padding always counts as visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True

        def visit(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            unvisited = ~visited[rows[:, None], nodes]
            query_ids = rows[np.nonzero(unvisited)[0]]
            node_ids = nodes[unvisited]
            visited[query_ids, node_ids] = True
            diffs = self.points.take(node_ids, axis=0) - queries.take(query_ids, axis=0)
            distances = (
                np.einsum("ij,ij->i", diffs, diffs).view(np.int32).astype(np.int64)
            )
            entries = np.full(nodes.shape, _EMPTY_ENTRY)
            entries[unvisited] = distances << 32 | node_ids << 1
            return entries

        beams = np.full((len(queries), width), _EMPTY_ENTRY)
        new_entries = [visit(rows, entry_points)]
        while len(rows):
            beam = np.sort(np.hstack([beams[rows], *new_entries]), axis=1)[:, :width]
            beams[rows] = beam
            active = (beam & 1 == 0).any(axis=1)
            rows, beam = rows[active], beam[active]
            expansion_order = np.argsort((beam & 1).astype(bool), axis=1, kind="stable")
            new_entries = []
            for column in expansion_order.T[:_EXPANSIONS_PER_STEP]:
                # Empty slots fall back to the first entry; expanding it again is a no-op.
                column = np.where(beams[rows, column] == _EMPTY_ENTRY, 0, column)
                beams[rows, column] |= 1
                new_entries.append(
                    visit(rows, layer[_decode_node_ids(beams[rows, column])])
                )
        return np.where(beams == _EMPTY_ENTRY, NO_NODE, _decode_node_ids(beams))

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select `count` neighbours per node, nearest first, using the diversity heuristic.

        A candidate closer to a selected neighbour than to the node is deferred until no others
        remain, which preserves the edges leading out of a dense cluster.
        """
        rows = np.arange(len(nodes))
        diffs = self.points[candidates] - self.points[nodes, None]
        distances = np.einsum("ijk,ijk->ij", diffs, diffs)
        remaining = candidates != NO_NODE
        preferred = remaining.copy()
        selected = np.full((len(nodes), count), NO_NODE)
        for slot in range(count):
            eligible = np.where(
                preferred.any(axis=1, keepdims=True), preferred, remaining
            )
            best = np.where(eligible, distances, np.inf).argmin(axis=1)
            selected[:, slot] = np.where(
                remaining[rows, best], candidates[rows, best], NO_NODE
            )
            remaining[rows, best] = False
            dot_products = (diffs @ diffs[rows, best, :, None])[:, :, 0]
            preferred &= remaining & (2 * dot_products <= distances[rows, best, None])
        return selected

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes and prune any neighbour lists that overflow."""
        one_way = (neighbours != NO_NODE) & (
            layer[neighbours] != new_nodes[:, None, None]
        ).all(axis=2)
        if not one_way.any():
            return
        sources = new_nodes[np.nonzero(one_way)[0]]
        targets = neighbours[one_way]
        order = np.argsort(targets, kind="stable")
        starts, num_new = find_runs(targets[order])
        targets = targets[order[starts]]
        max_degree = layer.shape[1]
        degrees = (layer[targets] != NO_NODE).sum(axis=1)
        candidates = np.hstack(
            [layer[targets], np.full((len(targets), num_new.max()), NO_NODE)]
        )
        candidates[
            run_indices(num_new), np.repeat(degrees, num_new) + run_offsets(num_new)
        ] = sources[order]
        layer[targets] = candidates[:, :max_degree]

        # Bucket rows by candidate count so that one high-degree node doesn't widen every row.
        totals, lower = degrees + num_new, max_degree
        while lower < totals.max():
            upper = 2 * lower - max_degree + 4
            in_bucket = (totals > lower) & (totals <= upper)
            layer[targets[in_bucket]] = self._diverse(
                targets[in_bucket], candidates[in_bucket, :upper], max_degree
            )
            lower = upper


def build_graph(points: np.ndarray, degree: int, width: int) -> HnswGraph:
    """Build a graph from pre-shuffled float32 unit vectors, whose order determines their levels."""
    layers = [
        np.full(shape, NO_NODE, np.int32)
        for shape in _layer_shapes(len(points), degree)
    ]
    graph = HnswGraph(points, layers)
    graph.insert_all(degree, width)
    return graph


def load_graph(points: np.ndarray, links: np.ndarray, degree: int) -> HnswGraph:
    """Restore a graph from the output of `flat_links`."""
    shapes = _layer_shapes(len(points), degree)
    parts = np.split(
        links, np.cumsum([size * max_degree for size, max_degree in shapes])
    )
    return HnswGraph(
        points, [part.reshape(shape) for part, shape in zip(parts, shapes)]
    )


def _layer_shapes(size: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(size, 2 * degree)]
    while (size := size // degree) > 1:
        shapes.append((size, degree))
    return shapes


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1
