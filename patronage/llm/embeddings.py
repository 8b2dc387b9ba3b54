"""Near-duplicate vectors: pairs of one label with a high cosine, found through graphs on shards."""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.graph_search import NONE, SmallWorld
from patronage.llm.tables import with_small
from patronage.operators.components import connected_components
from patronage.sources.files import stored

AUDITED = 512
BATCH = 512


def _unit(vectors: pd.Series) -> np.ndarray:
    out = np.vstack(vectors.to_numpy()).astype(np.float64)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _turned(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """A copy of each unit vector, turned in a random direction to the given cosine."""
    aside = np.random.default_rng(11).normal(size=vectors.shape)
    aside -= np.einsum("nd,nd->n", aside, vectors)[:, None] * vectors
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    out = cosine * vectors + np.sqrt(1 - cosine**2) * aside
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _audited_beam(world: SmallWorld, exact: np.ndarray, sample: np.ndarray, least: float, recall: float) -> int:
    """The narrowest beam that finds ``recall`` of the sampled rows' links, or 0 if none does.

    Each row counts alike, however many links it has.
    """
    def counts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bincount(a[sample[a] != b], minlength=len(sample))

    true = counts(*_compared(exact, exact[sample], least))
    linked, beam = true > 0, 32
    while beam < 2 * len(exact):
        found = counts(*_linked(world, exact, exact[sample], least, beam))
        if linked.any() and np.mean(found[linked] / true[linked]) >= recall:
            return beam
        beam *= 2
    return 0


def _build(rows: pd.DataFrame, least: float, recall: float, graph: type = SmallWorld) -> pd.DataFrame:
    """One shard's graph, with its vectors, nodes, numbers of copies and the beam that its audit asks for.

    So that there are links to judge by in every shard, a sample of its vectors
    gets planted neighbours: copies turned to a cosine just above ``least``.
    They are part of the graph, and come after the shard's own vectors.
    """
    vectors = _unit(rows.vector)
    sample = np.unique(np.linspace(0, len(vectors) - 1, AUDITED).astype(int))
    vectors = np.concatenate([vectors, _turned(vectors[sample], least + (1 - least) / 20)])
    world = graph(vectors)
    beam = _audited_beam(world, vectors, sample, least, recall)
    shard = pickle.dumps((world, vectors, rows.node.to_numpy(), rows.copies.to_numpy(), beam))
    return rows[["group", "shard"]].head(1).assign(graph=[shard])


def _compared(exact: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (query, shard row) with a cosine of ``least`` or more, from every comparison."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for i in range(0, len(queries), BATCH):
        cosines = queries[i : i + BATCH] @ exact.T
        # Sums in another order differ in the last digits, so close calls are added up alike everywhere.
        a, b = np.nonzero(np.abs(cosines - least) < 1e-9)
        cosines[a, b] = np.einsum("nd,nd->n", queries[i + a], exact[b])
        a, b = np.nonzero(cosines >= least)
        found.append((i + a, b))
    a, b = (np.concatenate(x) for x in zip(*found))
    return a, b


def _linked(world: SmallWorld, exact: np.ndarray, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, shard row) with a cosine of ``least`` or more that a search of this width finds.

    A query whose beam is full of links lies in a large group and has more of
    them; it is compared with the whole shard.
    """
    found, crowded = [], []
    rows_at_once = max(16, BATCH * 64 // max(beam, 64))
    for i in range(0, len(queries), rows_at_once):
        near, sims = world.search(queries[i : i + rows_at_once], beam)
        close = (near != NONE) & (sims >= least - 1e-4)
        full = close.all(1)
        crowded.append(i + np.flatnonzero(full))
        q, k = np.nonzero(close & ~full[:, None])
        found.append((i + q, near[q, k]))
    a, b = (np.concatenate(x) for x in zip(*found))
    sure = np.einsum("nd,nd->n", queries[a], exact[b]) >= least  # in double precision
    rest = np.concatenate(crowded)
    c, d = _compared(exact, queries[rest], least)
    return np.concatenate([a[sure], rest[c]]), np.concatenate([b[sure], d])


def _search(queries: pd.DataFrame, shard: pd.DataFrame, least: float) -> pd.DataFrame:
    """For each query: how many vectors of the shard it links to, and one node of its group there.

    A shard whose audit no beam has passed, as no links of its graph may lead to
    a node, is compared with the queries in batches.
    """
    world, exact, nodes, copies, beam = pickle.loads(shard.graph.iloc[0])
    vectors, own = _unit(queries.vector), queries.node.to_numpy()
    if beam:
        a, b = _linked(world, exact, vectors, least, beam)
    else:
        a, b = _compared(exact, vectors, least)
    real = b < len(nodes)  # not planted
    a, b = a[real], b[real]
    other = own[a] != nodes[b]
    a, b = a[other], b[other]
    links = np.bincount(a, copies[b], len(own)).astype(np.int64)
    names, at = np.unique(np.concatenate([own[a], nodes[b]]), return_inverse=True)
    a, b, root = at[: len(a)], at[len(a) :], np.arange(len(names))
    while True:  # the smallest name reaches all it is linked with
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, low[a])
        low = low[low]
        if (low == root).all():
            break
        root = low
    ties = pd.DataFrame({"node": names, "root": names[root], "links": 0})
    return pd.concat([ties, pd.DataFrame({"node": own, "root": own, "links": links})[links > 0]])


def near_duplicate_vectors(
    vectors: DataFrame, least: float = 0.98, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
    recall: float = 0.999, shard_rows: int = 16_384, block_rows: int = 4_096,
) -> DataFrame:
    """Links between vectors of one label with a cosine of ``least`` or more.

    Returns one row per row of ``vectors``: vec_id, n_links (other vectors
    linked directly), component_id (the smallest id reachable) and kept (whether
    that is its own). Only vectors of equal length are compared. Null labels and
    vectors that are null, zero or hold null or non-finite components link with
    nothing. Repeated rows are vectors like any others and link with each other.

    Equal vectors are searched as one. Each label is split into shards with a
    small-world graph each; blocks of its vectors query all of its shards. Every
    link that is returned is checked, and ``recall`` is the part of the links of
    a sample of each shard, planted ones included, that the search has to find:
    its beam is widened until it does.
    """
    v = F.transform(vectors[vector], lambda x: x.cast("double"))
    finite = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(
        vectors[vec_id].alias("vec_id"),
        F.when(finite & vectors[label].isNotNull(), F.xxhash64(vectors[label], vectors[vector])).alias("x"),
        F.xxhash64(vectors[vector], vectors[label]).alias("y"),
        F.concat_ws(":", vectors[label].cast("string"), F.size(v)).alias("group"),
        v.alias("vector"),
    )
    classes = rows.where("x IS NOT NULL").groupBy("x", "y").agg(
        F.any_value("group").alias("group"), F.any_value("vector").alias("vector"),
        F.min("vec_id").alias("first"), F.count("*").alias("copies"),
    )
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "vectors")
    sizes = stored(classes.groupBy("group").agg(F.count("*").alias("size")), "groups")
    sized = with_small(classes.select("group", "node", "vector", "copies"), sizes, ["group"])

    def part(rows: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("node", F.lit(seed)), F.ceil(F.col("size") / rows))

    def each(rows: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("size") / rows) - 1))

    shards = sized.withColumn("shard", part(shard_rows, 0)).groupBy("group", "shard")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        return _build(rows, least, recall)

    graphs = stored(shards.applyInPandas(build, "group string, shard long, graph binary"), "graphs")
    graphs = with_small(graphs, sizes, ["group"]).select("group", "shard", each(block_rows).alias("block"), "graph")
    asked = sized.select("group", each(shard_rows).alias("shard"), part(block_rows, 1).alias("block"), "node", "vector")

    def search(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or shard.empty:
            return pd.DataFrame({"node": [], "root": [], "links": []}, dtype="int64")
        return _search(queries, shard, least)

    keys = ["group", "shard", "block"]
    found = asked.groupBy(*keys).cogroup(graphs.groupBy(*keys)).applyInPandas(search, "node long, root long, links long")
    found = stored(found, "found")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    rooted = classes.select("x", "y", "node", "first", "copies").join(links, "node", "left").join(roots, "node", "left")
    rooted = stored(rooted.withColumn("root", F.coalesce("component", "node")), "rooted")
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = stored(
        rooted.join(firsts, "root").select("x", "y", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")),
        "components",
    )
    joined = rows.select("vec_id", "x", "y").join(groups, ["x", "y"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
