"""Hierarchical navigable small-world graphs over unit vectors, built and searched in batches.

All steps work on many vectors at once: a beam search moves the beams of a whole
batch of queries together.
"""

from __future__ import annotations

import numpy as np

NONE = -1


class SmallWorld:
    """A graph of layers; each node links to near nodes that lie in different directions."""

    def __init__(self, vectors: np.ndarray, links: int = 12, beam: int = 48, seed: int = 7):
        self.vectors = vectors.astype(np.float32)
        self.links = links
        n = len(vectors)
        levels = (-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(links)).astype(int)
        # The upper layers hold the nodes of their level and above, the lowest all nodes.
        self.members = [np.flatnonzero(levels >= k) for k in range(levels.max(initial=0) + 1)]
        self.layers: list[np.ndarray] = []
        for k in range(len(self.members) - 1, -1, -1):
            self.layers.insert(0, np.full((n, 2 * links), NONE, np.int32))
            self._connect(self.members[k], beam)

    def _connect(self, nodes: np.ndarray, beam: int) -> None:
        """Insert the nodes into the newest layer, in batches as large as what is there."""
        graph, done = self.layers[0], 0
        while done < len(nodes):
            batch = nodes[done : done + min(1024, max(64, done))]
            among = self.vectors[batch] @ self.vectors[batch].T
            np.fill_diagonal(among, -2)
            best = np.argsort(-among, axis=1)[:, : 2 * self.links]
            near, sims = batch[best], np.take_along_axis(among, best, 1)
            if done:
                entry = np.broadcast_to(nodes[: min(done, 8)], (len(batch), min(done, 8)))
                entry = np.concatenate([entry, self._descend(self.vectors[batch])], 1)
                found, found_sims = self._beam(graph, self.vectors[batch], entry, beam)
                near, sims = np.concatenate([near, found], 1), np.concatenate([sims, found_sims], 1)
            graph[batch, : self.links] = self._spread_out(near, sims, self.links)
            self._link_back(graph, batch)
            done += len(batch)

    def _spread_out(self, near: np.ndarray, sims: np.ndarray, most: int) -> np.ndarray:
        """Of each row's candidates the nearest ones that are closer to the node than to each other.

        Open places go to the nearest of the rest.
        """
        order = np.argsort(-sims, axis=1, kind="stable")
        near, sims = np.take_along_axis(near, order, 1), np.take_along_axis(sims, order, 1)
        points = self.vectors[near]
        between = points @ points.transpose(0, 2, 1)
        chosen = np.zeros(near.shape, bool)
        for j in range(near.shape[1]):
            nearer = (between[:, j] > sims[:, j, None]) & chosen
            chosen[:, j] = ~nearer.any(1) & (near[:, j] != NONE) & (sims[:, j] > -2) & (chosen.sum(1) < most)
        rank = np.argsort(~chosen * 2 + (near == NONE) + (sims <= -2), axis=1, kind="stable")[:, :most]
        out = np.where(np.take_along_axis(sims, rank, 1) > -2, np.take_along_axis(near, rank, 1), NONE)
        return np.pad(out, ((0, 0), (0, most - out.shape[1])), constant_values=NONE)

    def _link_back(self, graph: np.ndarray, batch: np.ndarray) -> None:
        source = np.repeat(batch, self.links)
        target = graph[batch, : self.links].ravel()
        source, target = source[target != NONE], target[target != NONE]
        sims = np.einsum("nd,nd->n", self.vectors[source], self.vectors[target])
        order = np.lexsort((-sims, target))
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        few = place < 2 * self.links
        new = np.full((len(nodes), 2 * self.links), NONE, np.int32)
        new[np.repeat(np.arange(len(nodes)), count)[few], place[few]] = source[few]
        near = np.concatenate([graph[nodes], new], 1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = NONE
        sims = np.einsum("nkd,nd->nk", self.vectors[near], self.vectors[nodes])
        graph[nodes] = self._spread_out(near, np.where(near == NONE, -2, sims), 2 * self.links)

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        """Where to enter the lowest layer: the best nodes of those above, found from the top down."""
        found = np.broadcast_to(self.members[-1][:1], (len(queries), 1))
        for graph in reversed(self.layers[1:]):
            found = self._beam(graph, queries, found, 4)[0]
        return found

    def _beam(self, graph: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nodes nearest to each query that a search of this width meets, and their cosines."""
        n, rows = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((n, len(self.vectors) + 1), bool)
        seen[:, NONE] = True
        nodes, sims = np.full((n, beam), NONE), np.full((n, beam), -2.0, np.float32)
        open_ = np.zeros((n, beam), bool)
        new = entry
        while True:
            new = np.sort(new, axis=1)
            fresh = ~seen[rows, new]
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            seen[rows, new] = True
            scores = np.where(fresh, np.einsum("nkd,nd->nk", self.vectors[new], queries), -2)
            nodes, sims = np.concatenate([nodes, new], 1), np.concatenate([sims, scores], 1)
            open_ = np.concatenate([open_, fresh], 1)
            best = np.argpartition(-sims, beam - 1, axis=1)[:, :beam]
            nodes, sims, open_ = (np.take_along_axis(x, best, 1) for x in (nodes, sims, open_))
            if not open_.any():
                return np.where(sims > -2, nodes, NONE), sims
            ahead = np.argsort(np.where(open_, -sims, 3), axis=1)[:, :4]
            going = np.take_along_axis(open_, ahead, 1)
            open_[rows, ahead] = False
            new = np.where(going[:, :, None], graph[np.take_along_axis(nodes, ahead, 1)], NONE).reshape(n, -1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``beam`` near nodes of each query, -1 where there are fewer, and their cosines."""
        queries = queries.astype(np.float32)
        return self._beam(self.layers[0], queries, self._descend(queries), min(beam, len(self.vectors)))
