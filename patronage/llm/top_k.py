"""Exact top-k inner products, with candidates ruled out by their distances to pivots."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def whole_components(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null for a vector with null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _search(queries: pd.DataFrame, rows: pd.DataFrame, k: int, pivots: int, step: int = 256) -> pd.DataFrame:
    """The k best rows of one block for each query of one block.

    A row's distances to the pivots and the query's give a least distance
    between the two, and with their lengths a greatest inner product. Rows are
    scored in the order of that bound, until it falls below the k-th score.
    """
    ids = rows.vec_id.to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, v = ids[order], np.vstack(rows.vector.to_numpy()[order]).astype(np.int64)
    q = np.vstack(queries.vector.to_numpy()).astype(np.int64)
    real, asked = v.astype(np.float64), q.astype(np.float64)
    points = real[np.linspace(0, len(v) - 1, min(pivots, len(v))).astype(int)]
    far_v = np.stack([np.sqrt(((real - p) ** 2).sum(-1)) for p in points], 1)
    far_q = np.stack([np.sqrt(((asked - p) ** 2).sum(-1)) for p in points], 1)
    square_v, square_q = (real**2).sum(-1), (asked**2).sum(-1)
    found = []
    for i, own in enumerate(queries.vec_id):
        least = np.abs(far_v - far_q[i]).max(1)
        bound = (square_v + square_q[i] - least**2) / 2
        bound += 1e-9 * (square_v + square_q[i]) + 1  # rounding must not rule out a row
        by_bound = np.argsort(-bound, kind="stable")
        best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
        for a in range(0, len(v), step):
            if len(best) == k and bound[by_bound[a]] < best[-1]:
                break
            some = by_bound[a : a + step]
            some = some[ids[some] != own]
            best_ids, best = np.append(best_ids, ids[some]), np.append(best, v[some] @ q[i])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
        found.append(pd.DataFrame({"query_id": own, "vec_id": best_ids, "score": best}))
    return pd.concat(found)


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, vec_id: str = "vec_id",
    vector: str = "embedding", pivots: int = 16, block: int = 20_000, query_block: int = 2_000,
) -> DataFrame:
    """The k rows with the highest inner product for each query: query_id, rank, vec_id, score.

    Components become the integers floor(scale * x), so scores are exact as long
    as they fit a long; ties go to the smaller id. A query's own id is no
    candidate; fewer candidates than k are all returned. Vectors that are null
    or hold null or non-finite components take no part, and only vectors of
    equal length are compared. Rows with the same id and vector count once; of
    different vectors with one id, the smallest does.

    Blocks of queries meet blocks of rows, about ``query_block`` and ``block``
    of them, in tasks of bounded size; each returns at most k rows a query.
    """

    def ready(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(vec_id).alias("vec_id"), whole_components(df[vector], scale).alias("vector"))
        rows = rows.where("vec_id IS NOT NULL AND vector IS NOT NULL")
        return rows.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))

    rows, asked = ready(vectors), ready(queries)
    blocks = max(1, -(-vectors.count() // block))
    query_blocks = max(1, -(-queries.count() // query_block))

    def spread(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        own_part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own)
        return df.select("size", own_part, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other), "vec_id", "vector")

    keys = ["size", "row_block", "query_block"]
    rows = spread(rows, "row_block", blocks, "query_block", query_blocks).groupBy(*keys)
    asked = spread(asked, "query_block", query_blocks, "row_block", blocks).groupBy(*keys)

    def search(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        if q.empty or v.empty or not q["size"].iloc[0]:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return _search(q, v, k, pivots)

    best = asked.cogroup(rows).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
