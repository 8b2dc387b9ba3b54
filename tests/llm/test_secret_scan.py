"""Secrets by plain patterns, and random strings by held-out accuracy. All strings, credentials included, are made up."""

import random
import re

from pyspark.sql import functions as F

from patronage.llm import secret_scan

WORDS = "user account order total update stream reader value index parse config image token buffer session request http example".split()


def plain_spans(text):
    """The patterns as they are stated, by start, then kind."""
    kinds = [
        ("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
        ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
        ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 16),
    ]
    found = [(m.start(), i, m.end(), k) for i, (k, p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m)]
    return [(k, a, b) for a, _, b, k in sorted(found)]


def identifier(rng):
    words = [rng.choice(WORDS) for _ in range(rng.randint(3, 5))]
    return rng.choice([str.lower, str.title])(rng.choice(["_", "-", "/"]).join(words)) + rng.choice(["", "", "2", "_10"])


def secret(rng):
    alphabet = rng.choice(["0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"])
    return "".join(rng.choice(alphabet) for _ in range(rng.randint(20, 40)))


def model(spark, rng):
    rows = [(identifier(rng), False) for _ in range(600)] + [(secret(rng), True) for _ in range(300)]
    return secret_scan.learn_characters(spark.createDataFrame([*rows, (None, True), ("é", False), ("", True), ("ab", None)], "value string, secret boolean"))


def test_held_out_strings(spark):
    rng = random.Random(1)
    learned = model(spark, rng)
    rows = [(identifier(rng), False) for _ in range(500)] + [(secret(rng), True) for _ in range(500)]
    judged = spark.createDataFrame(rows, "value string, secret boolean").withColumn("r", secret_scan.randomness(F.col("value"), learned) >= 10)
    counts = {(r.secret, r.r): r["count"] for r in judged.groupBy("secret", "r").count().collect()}
    assert counts[True, True] >= 485 and counts[False, False] >= 495, counts


def test_patterns_match_their_plain_form(spark):
    rng = random.Random(4)
    parts = ["password", "Token", "api_key", "APIKEY", "ſecret", "secret", '"', "'", " ", ":", "=", "AKIA", "ABCDEFGH12", "0123abcd", "deadbeef99", "é🎉", "\n", "x", "."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(3000)]
    texts += [None, "", "a" * 60_000, "token=" * 20_000, "0123456789abcdef " * 3000, "password" + " " * 50_000]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(0, texts[0], "clash", 1), (None, "token: abcdefghijklmnop", "clash", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, secrets string, kind int")
    found = secret_scan.find_secrets(df, model(spark, rng))
    assert found.columns == ["doc_id", "text", "kind", "secrets"]
    got = found.collect()
    assert len(got) == len(rows)
    for r in got:
        base = [tuple(s) for s in r.secrets if s.kind != "random"]
        assert base == plain_spans(r.text or ""), r.text
        for s in r.secrets:
            if s.kind == "random":
                assert not any(a < s.end and s.start < b for _, a, b in base)
                assert len(set(r.text[s.start : s.end])) > 4
    assert secret_scan.find_secrets(df.limit(0), model(spark, rng)).count() == 0


def test_random_strings_are_added(spark):
    rng = random.Random(7)
    key, name = "q9X0fLw2ZkT7+bR4vN8cJ1sD", "user_account_request_reader"
    df = spark.createDataFrame([(1, f"é {name} uses {key}, see {name}"), (2, name)], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(df, model(spark, rng)).collect()}
    at = len(f"é {name} uses ")
    assert found == {1: [("random", at, at + len(key))], 2: []}


def test_samples_come_from_the_texts(spark):
    df = spark.createDataFrame([("token = 'abcdefghijkl.mn' or internationalization",), ("00112233445566778899 short",), (None,)], "text string")
    assert {tuple(r) for r in secret_scan.labelled_strings(df).collect()} == {
        ("abcdefghijkl.mn", True), ("internationalization", False), ("00112233445566778899", True)
    }
