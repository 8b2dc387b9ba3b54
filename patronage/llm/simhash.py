"""Near duplicates by SimHash: fingerprints of word shingles that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from patronage.llm.tables import text_hash
from patronage.operators.components import connected_components
from patronage.sources.files import stored

BITS = 64

# Hashes held at once while a text is read.
SHINGLES_AT_ONCE = 1 << 16


def _fingerprint(text: str | None, width: int) -> int:
    words = (text or "").encode().lower().split()  # of bytes: A-Z and the six ASCII white-space characters only
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0]
    for w in words:
        starts.append(starts[-1] + len(w) + 1)
    n = max(1, len(words) - width + 1)
    ones = np.zeros(BITS, np.int64)
    ends = [s - 1 for s in starts[min(width, len(words)) :]]
    for k in range(0, n, SHINGLES_AT_ONCE):
        few = slice(k, k + SHINGLES_AT_ONCE)
        hashes = np.array([xxh64_intdigest(joined[s:e], 42) for s, e in zip(starts[few], ends[few])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    bits = np.packbits(ones * 2 > n, bitorder="little")
    return int(bits.view("<i8")[0])


def _fingerprints(batches: Iterator[pd.Series], width: int) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([_fingerprint(t, width) for t in texts], dtype="int64")


def fingerprint(text: Column, width: int = 3) -> Column:
    """The 64-bit SimHash of the text's shingles of ``width`` words, as a signed long.

    A-Z are lower-cased and words split at ASCII white space. A bit is 1 if it
    is set in over half of the shingles' XXH64 hashes, repeats included. A
    shorter text is one shingle; a null text or one without words gives 0.
    """

    def udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return _fingerprints(batches, width)

    return F.pandas_udf(udf, "long")(text)


def correlated_groups(prints: DataFrame, groups: int) -> list[list[int]]:
    """Split the bits into equal groups of bits that agree or disagree together most often.

    Counts cover all fingerprints; each task sends one 64 x 64 table of sums.
    """

    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for b in batches:
            bits = np.unpackbits(b.print.to_numpy("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            signs = bits.astype(np.float64) * 2 - 1
            total += signs.T @ signs
        yield pd.DataFrame({"cell": range(BITS * BITS), "both": total.ravel()})

    cells = prints.select("print").mapInPandas(together, "cell int, both double").groupBy("cell").agg(F.sum("both"))
    alike = np.zeros(BITS * BITS)
    for cell, both in cells.collect():
        alike[cell] = abs(both)
    alike = alike.reshape(BITS, BITS)
    left, found = list(range(BITS)), []
    for k in range(groups, 0, -1):
        size = len(left) // k
        group = [left.pop(0)]
        while len(group) < size:
            group.append(left.pop(int(np.argmax(alike[np.ix_(group, left)].sum(0)))))
        found.append(sorted(group))
    return found


def allocate(costs: Sequence[Sequence[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds with the least total cost that still meet every pair within ``distance`` bits.

    ``costs[i][t]`` is the cost of probing group i within t bits. By the general
    pigeonhole principle, thresholds t (or -1: not probed) suffice if the sum
    of t + 1 is distance + 1: else each group would differ in t + 1 bits at
    least, and the whole in more than ``distance``.
    """
    best = {0: (0.0, [])}
    for row in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, distance - used + 1):
                new = (cost + (row[t] if t >= 0 else 0.0), [*chosen, t])
                step[used + t + 1] = min(step.get(used + t + 1, new), new)
        best = step
    return best[distance + 1]


def _masks(bits: Sequence[int], most: int) -> list[int]:
    """Signed longs that flip up to ``most`` of the bits."""
    flips = (sum(1 << b for b in c) for n in range(most + 1) for c in combinations(bits, n))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in flips]


def _longs(values: Sequence[int]) -> Column:
    return F.array(*(F.lit(v).cast("long") for v in values))


def _held(bits: Sequence[int]) -> Column:
    """The fingerprint's bits in a group, the others 0."""
    mask = sum(1 << b for b in bits)
    return F.col("print").bitwiseAND(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long"))


def _flipped(value: Column, masks: Sequence[int]) -> Column:
    return F.transform(_longs(masks), value.bitwiseXOR)


def plan_probes(prints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits and their thresholds, with the fewest estimated probes and candidates.

    For 2 up to distance + 1 groups, all fingerprints are counted by their bits
    in each group. The pairs that agree there, times the number of ways to flip
    t bits, estimate the candidates within t bits.
    """
    plans = [correlated_groups(prints, n) for n in range(min(2, distance + 1), distance + 2)]
    groups = [g for plan in plans for g in plan]
    values = F.posexplode(F.array(*(_held(g) for g in groups))).alias("i", "value")
    counts = prints.select(values).groupBy("i", "value").count()
    sums = {i: (pairs, n) for i, pairs, n in counts.groupBy("i").agg(
        F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2), F.sum("count")
    ).collect()}
    found, i = [], 0
    for plan in plans:
        ways = [[sum(comb(len(g), k) for k in range(t + 1)) for t in range(distance + 1)] for g in plan]
        costs = [[w * sum(sums.get(i + k, (0, 0))) for w in row] for k, row in enumerate(ways)]
        cost, chosen = allocate(costs, distance)
        found.append((cost, [(g, t) for g, t in zip(plan, chosen) if t >= 0]))
        i += len(plan)
    return min(found, key=lambda x: x[0])[1]


def link_fingerprints(prints: DataFrame, distance: int, crowd: int = 64) -> DataFrame:
    """Links (a, b) that join every two fingerprints within ``distance`` bits, directly or through others.

    ``prints`` holds distinct longs in column print. Fingerprints whose bits in
    a group are shared by at most ``crowd`` others are paired and verified.
    Those in a larger crowd would give pairs by the square of its size. They
    meet instead at points between them: two fingerprints are within distance d
    if and only if some point is within d // 2 bits of one and the rest of the
    other. Each fingerprint names the points around it, and all at a point are
    tied to one of them.
    """
    probes = plan_probes(prints, distance)
    held = F.posexplode(F.array(*(_held(g) for g, _ in probes))).alias("i", "value")
    rows = stored(prints.select("print", held), "held")
    sizes = rows.groupBy("i", "value").count()
    crowded = stored(sizes.where(F.col("count") > crowd).select("i", "value"), "crowds")
    asked = F.array(*(_flipped(_held(g), _masks(g, t)) for g, t in probes))
    asks = prints.select("print", F.posexplode(asked).alias("i", "values")).select("print", "i", F.explode("values").alias("value"))
    calm = rows.join(crowded, ["i", "value"], "left_anti").select("i", "value", F.col("print").alias("b"))
    differ = F.bit_count(F.col("print").bitwiseXOR(F.col("b")))
    pairs = asks.join(calm, ["i", "value"]).where(differ.between(1, distance)).select(F.col("print").alias("a"), "b")

    inner = distance // 2
    masks = _masks(range(BITS), distance - inner)
    near = sum(comb(BITS, k) for k in range(inner + 1))
    points = (
        asks.join(crowded, ["i", "value"], "left_semi").select("print").distinct()
        .select("print", F.posexplode(_longs(masks)).alias("k", "mask"))
        .select("print", (F.col("k") < near).alias("near"), F.col("print").bitwiseXOR(F.col("mask")).alias("point"))
        .groupBy("point")
        .agg(F.min(F.when(F.col("near"), F.col("print"))).alias("a"), F.collect_list("print").alias("met"))
        .where(F.col("a").isNotNull() & (F.size("met") > 1))
        .select("a", F.explode("met").alias("b"))
        .where("a <> b")
    )
    return pairs.union(points)


def simhash_groups(
    docs: DataFrame, width: int = 3, distance: int = 2, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Each document's fingerprint and near-duplicate group.

    Returns one row per row of ``docs``: doc_id, text_hash, fingerprint (16 hex
    digits), component_id, the smallest id reachable through fingerprints at
    ``distance`` or fewer differing bits, and root, a number for the group. Texts without words share fingerprint
    zero and are linked like any others. A null id is never the smallest; a
    group of null ids has a null component_id.
    """
    marked = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"), text_hash(F.col(text)).alias("text_hash"), fingerprint(F.col(text), width).alias("print")
        ),
        "prints",
    )
    classes = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first")), "classes")
    found = connected_components(link_fingerprints(classes.select("print"), distance))
    rooted = classes.join(found, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = stored(rooted.join(firsts, "root").select("print", "component_id", "root"), "groups")
    return marked.join(groups, "print").select(
        "doc_id", "text_hash", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "root"
    )


def keep_one_of_each(docs: DataFrame, width: int = 3, distance: int = 2, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The document with the smallest id of each near-duplicate group, once.

    Among rows that share that id the one with the smallest text hash stays.
    """
    groups = simhash_groups(docs, width, distance, text, doc_id)
    keep = stored(
        groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("k"))
        .select(F.col("k.doc_id").alias("_id"), F.col("k.text_hash").alias("_hash")),
        "kept",
    )
    marked = docs.withColumn("_text_hash", text_hash(docs[text]))
    match = marked[doc_id].eqNullSafe(keep._id) & (marked._text_hash == keep._hash)
    kept = marked.join(keep, match, "left_semi")
    return kept.dropDuplicates([doc_id, "_text_hash"]).drop("_text_hash")
