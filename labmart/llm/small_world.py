"""Hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Similarity is the inner product. Nodes arrive in random order, so assigning the first n / degree**l
to layer l gives the level distribution from the paper, with node 0 as the entry point. The
adjacency lists of all layers share one flat array, with unused slots padded by the node's own id.

Searches and insertions are batched so that they can be vectorized with NumPy.
"""

from dataclasses import dataclass

import numpy as np

INSERT_BATCH_SIZE = 1_024
SEARCH_BATCH_SIZE = 64
EXPAND_BATCH_SIZE = 4
PRUNE_BATCH_SIZE = 512


@dataclass(frozen=True)
class Graph:
    """HNSW graph with ``degree`` neighbours per node in upper layers and twice that in layer 0."""

    vectors: np.ndarray
    neighbours: np.ndarray
    degree: int

    @staticmethod
    def build(vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Insert the vectors in order, choosing neighbours from the ``beam`` nearest candidates."""
        shapes = _compute_layer_shapes(len(vectors), degree)
        empty_layers = [
            np.repeat(np.arange(size, dtype=np.int32), width) for size, width in shapes
        ]
        graph = Graph(vectors, np.concatenate(empty_layers), degree)
        inserted = 1
        while inserted < len(vectors):
            level = max(
                level for level, (size, _) in enumerate(shapes) if size > inserted
            )
            stop = min(
                inserted + min(inserted // 4 + 1, INSERT_BATCH_SIZE), shapes[level][0]
            )
            graph._insert(np.arange(inserted, stop), level, beam)
            inserted = stop
        return graph

    @property
    def layers(self) -> list[np.ndarray]:
        """Views of the flat array, bottom layer first, with one row of neighbours per node."""
        shapes = _compute_layer_shapes(len(self.vectors), self.degree)
        parts = np.split(
            self.neighbours, np.cumsum([size * width for size, width in shapes])
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``beam`` nodes found per query and their scores (-inf for empty slots)."""
        return self._walk(0, queries, self._enter(queries, 0), beam)

    def _enter(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Descend greedily from the top layer to find each query's entry point on ``level``."""
        entry_points = np.zeros(len(queries), np.int32)
        for upper_level in range(len(self.layers) - 1, level, -1):
            entry_points = self._walk(upper_level, queries, entry_points, 1)[0][:, 0]
        return entry_points

    def _walk(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        links = self.layers[level]
        batch_size = SEARCH_BATCH_SIZE if beam > 1 else INSERT_BATCH_SIZE
        results = [
            _beam_search(
                self.vectors,
                links,
                queries[start:][:batch_size],
                entry_points[start:][:batch_size],
                beam,
            )
            for start in range(0, len(queries), batch_size)
        ]
        nodes, scores = zip(*results)
        return np.concatenate(nodes), np.concatenate(scores)

    def _insert(self, new_nodes: np.ndarray, level: int, beam: int) -> None:
        new_vectors = self.vectors[new_nodes]
        # Score the batch pairwise, since its nodes are not yet reachable through the graph.
        batch_scores = new_vectors @ new_vectors.T
        np.fill_diagonal(batch_scores, -np.inf)
        entry_points = self._enter(new_vectors, level)
        for layer in range(level, -1, -1):
            nearest, scores = self._walk(layer, new_vectors, entry_points, beam)
            entry_points = nearest[np.arange(len(new_nodes)), scores.argmax(axis=1)]
            candidates = np.hstack(
                [nearest, np.broadcast_to(new_nodes, batch_scores.shape)]
            )
            self._link(
                layer,
                new_nodes,
                *_select_top_k(candidates, np.hstack([scores, batch_scores]), beam),
            )
            self._link_back(layer, new_nodes)

    def _link_back(self, level: int, new_nodes: np.ndarray) -> None:
        """Reselect each new edge target's neighbours, with its nearest sources as candidates too."""
        links = self.layers[level]
        sources = np.repeat(new_nodes, links.shape[1])
        targets = links[new_nodes].ravel()
        needs_reverse_edge = (targets != sources) & (
            links[targets] != sources[:, None]
        ).all(axis=1)
        sources = sources[needs_reverse_edge]
        targets = targets[needs_reverse_edge]
        similarities = np.einsum(
            "ij,ij->i", self.vectors[sources], self.vectors[targets]
        )
        order = np.lexsort((-similarities, targets))
        nodes, starts, in_degrees = np.unique(
            targets[order], return_index=True, return_counts=True
        )
        by_in_degree = np.argsort(in_degrees, kind="stable")
        for batch_start in range(0, len(nodes), PRUNE_BATCH_SIZE):
            batch = by_in_degree[batch_start : batch_start + PRUNE_BATCH_SIZE]
            self_ids = nodes[batch, None]
            ranks = np.arange(min(in_degrees[batch].max(), links.shape[1]))
            incoming = sources[order.take(starts[batch, None] + ranks, mode="clip")]
            incoming = np.where(ranks < in_degrees[batch, None], incoming, self_ids)
            candidates = np.hstack([links[nodes[batch]], incoming])
            scores = _inner_products(
                self.vectors, candidates, self.vectors[nodes[batch]]
            )
            self._link(
                level,
                nodes[batch],
                candidates,
                np.where(candidates == self_ids, -np.inf, scores),
            )

    def _link(
        self, level: int, nodes: np.ndarray, candidates: np.ndarray, scores: np.ndarray
    ) -> None:
        """Select neighbours nearest first, pruning any closer to a selected one than to the node.

        This heuristic diversifies edge directions. Pruned candidates fill any remaining slots.
        """
        links = self.layers[level]
        order = np.argsort(-scores, axis=1, kind="stable")
        candidates, scores = (
            np.take_along_axis(array, order, 1) for array in (candidates, scores)
        )
        candidate_vectors = self.vectors[candidates]
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > scores[:, None, :]
        )
        is_diverse = scores > -np.inf
        for rank in range(candidates.shape[1] - 1):
            is_diverse[:, rank + 1 :] &= ~(
                dominates[:, rank, rank + 1 :] & is_diverse[:, rank, None]
            )
        selected = np.argsort(~is_diverse, axis=1, kind="stable")[:, : links.shape[1]]
        candidates = np.where(scores > -np.inf, candidates, nodes[:, None])
        links[nodes, : selected.shape[1]] = np.take_along_axis(candidates, selected, 1)


def _compute_layer_shapes(size: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(size, 2 * degree)]
    while (size := size // degree) > 1:
        shapes.append((size, degree))
    return shapes


def _beam_search(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each query's best unexpanded nodes until its top ``beam`` nodes are all expanded."""
    rows = np.arange(len(queries))[:, None]
    visited = np.zeros(len(queries) * len(links), bool)
    row_starts = rows * len(links)
    nodes = np.repeat(entry_points[:, None], beam, axis=1)
    scores = np.full(nodes.shape, -np.inf, vectors.dtype)
    scores[:, :1] = _inner_products(vectors, nodes[:, :1], queries)
    visited[row_starts + nodes[:, :1]] = True
    frontier_scores = scores.copy()
    while frontier_scores.max() > -np.inf:
        expanded = np.argpartition(frontier_scores, -min(EXPAND_BATCH_SIZE, beam))[
            :, -EXPAND_BATCH_SIZE:
        ]
        frontier_scores[rows, expanded] = -np.inf
        neighbours = links[nodes[rows, expanded]]
        already_visited = np.empty(neighbours.shape, bool)
        for i in range(neighbours.shape[1]):
            flat_indices = row_starts + neighbours[:, i]
            already_visited[:, i] = visited[flat_indices]
            visited[flat_indices] = True
        neighbours = neighbours.reshape(len(queries), -1)
        new_scores = _inner_products(vectors, neighbours, queries)
        new_scores[already_visited.reshape(new_scores.shape)] = -np.inf
        top_indices = np.argpartition(np.hstack([scores, new_scores]), -beam)[:, -beam:]
        pairs = (nodes, neighbours), (scores, new_scores), (frontier_scores, new_scores)
        nodes, scores, frontier_scores = (
            np.hstack(pair)[rows, top_indices] for pair in pairs
        )
    return nodes, scores


def _inner_products(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return (vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]


def _select_top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    top_indices = np.argpartition(scores, -k)[:, -k:]
    return np.take_along_axis(nodes, top_indices, 1), np.take_along_axis(
        scores, top_indices, 1
    )
