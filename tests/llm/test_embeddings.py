"""Near-duplicate vectors against all pairs, on small made-up vectors."""

import math
import pickle

import numpy as np
import pandas as pd

from patronage.llm.embeddings import _build, _search, near_duplicate_vectors
from patronage.llm.graph_search import SmallWorld


def test_same_links_as_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(60):
        base = rng.normal(size=12)
        for _ in range(rng.choice([1, 2, 40], p=[0.6, 0.3, 0.1])):
            rows.append((len(rows), [float(x) for x in base + rng.normal(size=12) * 0.08], int(rng.integers(2))))
    rows += [(1000 + i, rows[0][1], rows[0][2]) for i in range(30)] + [(5, rows[5][1], rows[5][2]), (2000, [1.0, 0.0], 1), (2001, [2.0, 0.0], 1)]
    odd = [(3000, None, 1), (3001, [0.0] * 12, 1), (3002, [math.nan] * 12, 1), (3003, [None] * 12, 1), (3004, rows[0][1], None), (3005, [], 1), (3006, [math.inf] * 12, 1)]
    df = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, embedding array<double>, label int, root string")

    unit = [np.array(v) / np.linalg.norm(v) for _, v, _ in rows]
    near = [[len(u) == len(w) and a[2] == b[2] and i != j and u @ w >= 0.98 for j, (w, b) in enumerate(zip(unit, rows))] for i, (u, a) in enumerate(zip(unit, rows))]
    low = [r[0] for r in rows]
    while (new := [min([low[i], *(low[j] for j, x in enumerate(n) if x)]) for i, n in enumerate(near)]) != low:
        low = new
    expected = [(r[0], sum(n), c, r[0] == c) for r, n, c in zip(rows, near, low)] + [(r[0], 0, r[0], True) for r in odd]
    for settings in ({}, {"shard_rows": 50, "block_rows": 30}):
        assert sorted(map(tuple, near_duplicate_vectors(df, recall=1.0, **settings).collect())) == sorted(expected)
    assert near_duplicate_vectors(df.limit(0)).count() == 0


class SelfOnly:
    """A graph whose search meets nothing but the query itself."""

    def __init__(self, vectors):
        self.vectors = vectors

    def search(self, queries, beam):
        near = np.full((len(queries), beam), -1)
        near[:, 0] = (queries @ self.vectors.T).argmax(1)
        return near, np.where(near >= 0, 1.0, -2.0)


def links_found(pairs, single):
    """Links that a blind search returns for vectors of which the last ``pairs`` come with a near copy."""
    v = np.random.default_rng(1).normal(size=(single + pairs, 24))
    v = np.concatenate([v, v[single:] + 1e-3])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    nodes = np.arange(len(v))
    rows = pd.DataFrame({"group": "1", "shard": 0, "node": nodes, "vector": list(v), "copies": 1})
    return _search(rows, _build(rows, 0.98, 0.99, SelfOnly), 0.98).links.sum()


def test_few_links_are_not_missed():
    assert links_found(pairs=2, single=700) == 4


def test_links_that_no_beam_finds_are_not_missed():
    assert links_found(pairs=1500, single=0) == 3000


def test_large_shard_without_links_is_searched_through_its_graph():
    """Planted neighbours set the beam; held-out neighbours of other rows are then found with it."""
    rng = np.random.default_rng(5)
    v = rng.normal(size=(6000, 32))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    rows = pd.DataFrame({"group": "1", "shard": 0, "node": np.arange(6000), "vector": list(v), "copies": 1})
    shard = _build(rows, 0.98, 0.99)
    assert 0 < pickle.loads(shard.graph.iloc[0])[-1] < 1000
    assert _search(rows, shard, 0.98).links.sum() == 0
    near = v[1:4000:2] + rng.normal(size=(2000, 32)) * 0.02
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    true = (near @ v.T >= 0.98).sum()
    asked = pd.DataFrame({"node": np.arange(10_000, 12_000), "vector": list(near)})
    assert true > 1000 and _search(asked, shard, 0.98).links.sum() >= 0.99 * true


def test_graph_finds_the_nearest():
    rng = np.random.default_rng(4)
    v = rng.normal(size=(3000, 16))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    near, _ = SmallWorld(v).search(v[:500], 64)
    true = np.argsort(-(v[:500] @ v.T), axis=1)[:, :10]
    assert np.mean([np.isin(t, n).mean() for t, n in zip(true, near)]) > 0.95
