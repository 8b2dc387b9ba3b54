"""SimHash groups against a brute-force version on small made-up rows."""

import random
import re

import pytest
import xxhash

from patronage.llm import simhash
from patronage.operators.components import connected_components


def plain_fingerprint(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    nodes = sorted(nodes)
    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if linked(a, b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {n: find(n) for n in nodes}


def test_groups_of_odd_texts(spark):
    words = "one two three four five six seven eight nine ten".split()
    rng = random.Random(1)
    long = " ".join(rng.choice(words) for _ in range(70_000))
    texts = [None, "", " \t\n", "A b", "a B", "a b c", "É é x y", "É é x y", long, long + " one", "a b c a b c\x0ba b c", "\x1cx y\x85z w v"]
    texts += [" ".join(rng.choice(words) for _ in range(6)) for _ in range(40)]
    rows = [(i * 3, t, "clash") for i, t in enumerate(texts)] + [(3, "", "clash"), (None, "a b", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    prints = {(i, t): plain_fingerprint(t) for i, t, _ in rows}
    roots = components(set(prints.values()), lambda a, b: (a ^ b).bit_count() <= 2)
    first = {}
    for (i, _), p in prints.items():
        if i is not None:
            first[roots[p]] = min(first.get(roots[p], i), i)
    expected = sorted((i or -1, f"{prints[i, t]:016x}", first[roots[prints[i, t]]]) for i, t, _ in rows)
    found = simhash.simhash_groups(docs).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted((r[0] or -1, r[1], r[2]) for r in found) == expected
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(first.values()))


@pytest.mark.parametrize(("distance", "crowd"), [(1, 3), (2, 0), (2, 1000), (3, 3)])
def test_links_join_all_near_fingerprints(spark, distance, crowd):
    rng = random.Random(distance)
    prints = set()
    for _ in range(12):
        p = rng.getrandbits(64)
        for _ in range(12):
            prints.add(p)
            for b in rng.sample(range(64), rng.randint(1, 3)):
                p ^= 1 << b
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    df = spark.createDataFrame([(p,) for p in signed], "print long")
    links = [tuple(r) for r in simhash.link_fingerprints(df, distance, crowd).collect()]
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= distance
    assert all(near(a, b) for a, b in links)
    expected = components(signed, near)
    found = dict(tuple(r) for r in connected_components(simhash.link_fingerprints(df, distance, crowd)).collect())
    assert {p: found.get(p, p) for p in signed} == expected


def test_thresholds_follow_the_costs():
    assert simhash.allocate([[1, 50, 500], [9, 90, 900], [2, 70, 700]], 2)[1] == [0, 0, 0]
    assert simhash.allocate([[1, 5, 500], [900, 9000, 90000], [2, 70, 700]], 2)[1] == [1, -1, 0]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.simhash_groups(docs).count() == 0
    assert simhash.keep_one_of_each(docs).count() == 0
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 400)] + [(5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long").repartition(7)).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 400)}
