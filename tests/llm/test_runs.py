"""Runs of repeated words against a search of every period. All texts are made up."""

import random

from patronage.llm import runs
from patronage.llm.queries import run_digests


def plain_runs(words):
    """(start, length, period) of every run, trying each period at each place."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)  # the smallest period comes first
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def plain_collapse(words, found):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in found))


def texts():
    rng = random.Random(5)
    made = [None, "", " \t\n", "a", "a " * 5, "a " * 6, "a b " * 3, "\x0ba b " * 4, "la la " * 7, "ß " * 3000, "a b c " * 2000 + "a b"]
    for _ in range(300):
        parts = []
        while len(parts) < rng.choice([5, 30, 300]):
            block = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.choice([1, 2, 3, 5, 8, 16, 33]))]
            parts += (block * rng.randint(1, 7))[: rng.randint(1, 200)]
        made.append(rng.choice([" ", "\n", "  "]).join(parts))
    base = [str(rng.randint(0, 999)) for _ in range(1000)]
    return [*made, " ".join(base * 5 + base[:77] + ["end"] + base * 4)]


def test_runs_equal_a_search_of_every_period(spark):
    made = texts()
    df = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(made)], "doc_id long, text string, runs string, period int")
    found = runs.find_runs(df.repartition(5))
    assert found.columns == ["doc_id", "text", "period", "runs"]
    rows = found.select("doc_id", "runs", runs.collapse_runs("text")).collect()
    assert len(rows) == len(made)
    for i, got, collapsed in rows:
        words = (made[i] or "").encode().split()
        want = plain_runs(words)
        assert [tuple(r) for r in got] == want, made[i]
        assert collapsed == plain_collapse([w.decode() for w in words], want), made[i]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "x y " * 9), (1, "x y " * 9), (1, "z"), (None, "q " * 8)], "doc_id long, text string")
    got = sorted((str(r.doc_id), [tuple(x) for x in r.runs]) for r in runs.find_runs(df).collect())
    assert got == [("1", []), ("1", [(0, 18, 2)]), ("1", [(0, 18, 2)]), ("None", [(0, 8, 1)])]
    assert runs.find_runs(df.limit(0)).count() == 0


def test_digests_name_the_run_that_repeats_most(spark):
    text = "a b a b a b a b a x " + "c " * 7 + "y " + "d " * 7
    row = run_digests(spark.createDataFrame([(3, text), (4, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (3, 3, 10, 7, 1, 7000)
    assert tuple(row[1])[:6] == (4, 0, None, None, None, None)
