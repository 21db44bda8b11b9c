"""The small-world graph of one shard, built and searched inside a task.

See Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
hierarchical navigable small world graphs", 2018. To keep the work inside NumPy, many searches
advance side by side, and nodes are inserted in batches that are small against the graph so far.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

NO_NODE = -1
SEARCH_BATCH_SIZE = 256

_EXPANSIONS_PER_STEP = 8
_UPPER_LAYER_BEAM_WIDTH = 8
_EXISTING_NODES_PER_INSERT = 8
_VALUES_PER_MATMUL = 1 << 17


@dataclass(frozen=True)
class HnswGraph:
    """Unit ``vectors`` and one matrix of neighbours per layer, padded with ``NO_NODE``.

    Nodes come in random order, so each upper layer is simply the first few of the layer below,
    and node 0 is the entry point.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Self:
        """Link every node to ``degree`` others; the lowest layer has room for twice as many."""
        graph = cls(vectors, _allocate_layers(len(vectors), degree))
        done = 1
        while done < len(vectors):
            end = min(
                done + min(done // _EXISTING_NODES_PER_INSERT + 1, SEARCH_BATCH_SIZE),
                len(vectors),
            )
            graph._insert(np.arange(done, end), degree, beam)
            done = end
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, degree: int, neighbours: np.ndarray
    ) -> Self:
        """The graph that ``flat`` gave these neighbours for."""
        graph = cls(vectors, _allocate_layers(len(vectors), degree))
        for layer, slots in zip(graph.layers, graph._slots()[1], strict=True):
            layer[:] = neighbours[slots]
        return graph

    def flat(self) -> tuple[np.ndarray, np.ndarray]:
        """Offsets per node, and one array with each node's neighbours from its lowest layer up."""
        offsets, slots_by_layer = self._slots()
        neighbours = np.empty(offsets[-1], np.int32)
        for layer, slots in zip(self.layers, slots_by_layer, strict=True):
            neighbours[slots] = layer
        return offsets, neighbours

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Per unit query, the ``beam`` nearest nodes found, nearest first."""
        found = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            found = self._search_layer(layer, queries, found, _UPPER_LAYER_BEAM_WIDTH)
        return self._search_layer(self.layers[0], queries, found, beam)

    def _slots(self) -> tuple[np.ndarray, list[np.ndarray]]:
        widths = np.zeros(len(self.vectors) + 1, np.int32)
        for layer in self.layers:
            widths[1 : len(layer) + 1] += layer.shape[1]
        offsets = np.cumsum(widths, dtype=np.int32)
        slots = []
        below = 0
        for nodes, width in (layer.shape for layer in self.layers):
            slots.append(offsets[:nodes, None] + below + np.arange(width))
            below += width
        return offsets, slots

    def _insert(self, nodes: np.ndarray, degree: int, beam: int) -> None:
        found = np.zeros((len(nodes), 1), np.int32)
        for layer in reversed(self.layers):
            member = nodes < len(layer)
            width = beam if member.any() else _UPPER_LAYER_BEAM_WIDTH
            found = self._search_layer(layer, self.vectors[nodes], found, width)
            if member.any():
                layer[nodes[member], :degree] = self._diverse(
                    nodes[member], found[member], degree
                )
                self._link_back(layer, nodes[member])

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray) -> None:
        """Offer each new node to its neighbours, one offer per neighbour at a time."""
        rows, columns = np.nonzero(layer[nodes] != NO_NODE)
        offered = nodes[rows]
        targets = layer[nodes][rows, columns]
        while len(targets):
            now, first = np.unique(targets, return_index=True)
            used = (layer[now] != NO_NODE).sum(axis=1)
            full = used == layer.shape[1]
            layer[now[~full], used[~full]] = offered[first[~full]]
            if full.any():
                candidates = np.column_stack([layer[now[full]], offered[first[full]]])
                layer[now[full]] = self._diverse(now[full], candidates, layer.shape[1])
            offered = np.delete(offered, first)
            targets = np.delete(targets, first)

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Per node, ``count`` candidates: first those nearer to it than to one chosen before."""
        nearness = self._nearness(self.vectors[nodes], candidates)
        order = np.argsort(-nearness, axis=1)
        candidates = _take_per_row(candidates, order)
        nearness = _take_per_row(nearness, order)
        vectors = self.vectors[candidates]
        shadows = vectors @ vectors.transpose(0, 2, 1) > nearness[:, None, :]
        shadowed = candidates == NO_NODE
        for at in range(candidates.shape[1] - 1):
            shadowed[:, at + 1 :] |= shadows[:, at, at + 1 :] & ~shadowed[:, at, None]
        return _take_per_row(
            candidates, np.argsort(shadowed, axis=1, kind="stable")[:, :count]
        )

    def _search_layer(
        self, layer: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int
    ) -> np.ndarray:
        """Expand the best unexpanded nodes of every beam until none is left."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(layer) + 1), bool)
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        nearness = waiting = np.full(nodes.shape, -np.inf, np.float32)
        reached = entries
        step = min(_EXPANSIONS_PER_STEP, beam)
        while (reached != NO_NODE).any():
            reached = np.sort(reached, axis=1)
            known = seen[rows, reached]
            known[:, 1:] |= reached[:, 1:] == reached[:, :-1]
            seen[rows, reached] = True
            reached[known] = NO_NODE

            fresh = self._nearness(queries, reached)
            nearness = np.hstack([nearness, fresh])
            waiting = np.hstack([waiting, fresh])
            best = np.argpartition(-nearness, beam - 1, axis=1)[:, :beam]
            nodes = _take_per_row(np.hstack([nodes, reached]), best)
            nearness = _take_per_row(nearness, best)
            waiting = _take_per_row(waiting, best)

            picked = np.argpartition(-waiting, step - 1, axis=1)[:, :step]
            expands = waiting[rows, picked, None] > -np.inf
            reached = np.where(expands, layer[nodes[rows, picked]], NO_NODE).reshape(
                len(rows), -1
            )
            waiting[rows, picked] = -np.inf
        return _take_per_row(nodes, np.argsort(-nearness, axis=1))

    def _nearness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """The cosine of each query with each node in its row; minus infinity for ``NO_NODE``."""
        nearness = np.full(nodes.size, -np.inf, np.float32)
        cells = np.flatnonzero(nodes != NO_NODE)
        step = _VALUES_PER_MATMUL // queries.shape[1] + 1
        for some in (
            cells[start : start + step] for start in range(0, len(cells), step)
        ):
            asking = queries.take(some // nodes.shape[1], axis=0)
            asked = self.vectors.take(nodes.take(some), axis=0)
            nearness[some] = np.einsum("ij,ij->i", asking, asked)
        return nearness.reshape(nodes.shape)


def _allocate_layers(nodes: int, degree: int) -> list[np.ndarray]:
    layers = [np.full((nodes, 2 * degree), NO_NODE, np.int32)]
    while (nodes := nodes // degree) > 1:
        layers.append(np.full((nodes, degree), NO_NODE, np.int32))
    return layers


def _take_per_row(values: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return np.take_along_axis(values, columns, axis=1)
