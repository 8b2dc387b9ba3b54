"""Finding secrets, such as passwords and keys, by patterns and by how random a string looks.

Whether a string looks random is told by two character models, one of known
secrets and one of ordinary strings: the likelier one wins by a margin. All work
is done by Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.tables import text_hash, with_small
from patronage.sources.files import stored

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
# What a secret may be made of; shorter strings hold too little evidence.
STRING = r"[A-Za-z0-9+/_=-]{16,}"
ORDINARY = r"[A-Za-z0-9+/_=-]{10,}"

PATTERNS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "random": STRING}
KINDS = tuple(PATTERNS)
ASSIGNED_CHARS = 12

# Models count pairs of the 96 ASCII characters from the space on; strings are made of 67 of them.
CODES = 96
ALPHABET = 67


def labelled_strings(docs: DataFrame, text: str = "text") -> DataFrame:
    """(value, secret): the distinct strings of the texts, those that patterns find labelled as secrets."""
    text = docs[text]
    found = F.concat(
        F.filter(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(1)), lambda v: F.length(v) >= ASSIGNED_CHARS),
        F.regexp_extract_all(text, F.lit(f"{ACCESS}|{HEX}"), F.lit(0)),
    )
    rest = F.regexp_replace(F.regexp_replace(text, ASSIGN, " "), f"{ACCESS}|{HEX}", " ")
    others = F.regexp_extract_all(rest, F.lit(ORDINARY), F.lit(0))
    secrets = docs.select(F.explode(found).alias("value"), F.lit(True).alias("secret"))
    return secrets.union(docs.select(F.explode(others), F.lit(False))).distinct()


def _pairs(value: Column) -> Column:
    """A number for each two neighbouring characters of an ASCII string."""
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - 32)
    return F.zip_with(codes, F.slice(codes, F.lit(2), F.size(codes)), lambda a, b: a * CODES + b)


def learn_characters(samples: DataFrame) -> list[float]:
    """How much likelier each pair of characters is in a secret than in another string, as a logarithm.

    ``samples`` has columns value and secret; rows with a null or with
    characters beyond ASCII are left out. Only the counts of pairs reach the
    driver. As a secret may use characters that no sample has, half its model
    is an even choice among all.
    """
    usable = samples.where(F.col("secret").isNotNull() & F.col("value").rlike(r"^[\x20-\x7F]{2,}$"))
    pairs = usable.select("secret", F.explode(_pairs(F.col("value"))).alias("pair")).where("pair IS NOT NULL")
    counts = {True: [0] * CODES**2, False: [0] * CODES**2}
    for r in pairs.groupBy("secret", "pair").count().collect():
        counts[r.secret][r.pair] = r["count"]
    model = []
    for first in range(0, CODES**2, CODES):
        secret, other = (counts[k][first : first + CODES] for k in (True, False))
        in_secrets, in_others = sum(secret), sum(other) + ALPHABET / 2
        for s, o in zip(secret, other):
            even = 1 / ALPHABET
            likely = (s / in_secrets + even) / 2 if in_secrets else even
            model.append(math.log(likely) - math.log((o + 0.5) / in_others))
    return model


def randomness(value: Column, model: list[float]) -> Column:
    """Log-likelihood ratio of an ASCII string as a secret against an ordinary one.

    Each pair of characters counts once, so that repeating some is no evidence.
    """
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    return F.aggregate(F.array_distinct(_pairs(value)), F.lit(0.0), lambda total, p: total + F.coalesce(F.get(table, p), F.lit(0.0)))


def _matches(text: Column, kind: str, least: float, model: list[float]) -> Column:
    """Each match with its length, the length of what stands before it, and whether it counts."""
    pattern = PATTERNS[kind]
    found = F.when(text.rlike(pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    gaps = F.transform(F.split(text, pattern), F.length)
    checks = {
        "assign": lambda m: F.length(F.regexp_extract(m, ASSIGN, 1)) >= ASSIGNED_CHARS,
        "random": lambda m: m.rlike("[A-Za-z]") & (randomness(m, model) >= least),
    }
    counts = checks.get(kind, lambda m: F.lit(True))
    return F.zip_with(
        found,
        F.slice(gaps, F.lit(1), F.size(found)),
        lambda m, gap: F.struct(F.lit(KINDS.index(kind)).alias("kind"), gap.alias("gap"), F.length(m).alias("length"), counts(m).alias("ok")),
    )


def find_secrets(docs: DataFrame, model: list[float], text: str = "text", doc_id: str = "doc_id", least: float = 10.0) -> DataFrame:
    """Add ``secrets``: the spans of secrets in each whole text, by start, then kind.

    Each span has a kind (assign, access, hex or random), start and end in code
    points, end exclusive. Those of different patterns may overlap. A string of
    16 characters or more that no pattern touches is random if ``model`` finds it
    e^``least`` times likelier as a secret than as an ordinary string.

    A null or empty text has no spans. Rows that repeat an id and text get the
    same spans. A column named secrets is replaced.
    """
    rows = docs.select(F.col(doc_id).alias("id"), text_hash(docs[text]).alias("hash"), docs[text].alias("text"))
    rows = rows.where(F.col("text").rlike(f"{STRING}|{ASSIGN}"))
    found = [
        rows.select("id", "hash", F.posexplode(_matches(F.col("text"), kind, least, model)).alias("i", "m")).select("id", "hash", "i", "m.*")
        for kind in KINDS
    ]
    matches = found[0].union(found[1]).union(found[2]).union(found[3]).distinct()
    in_order = Window.partitionBy("id", "hash", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.col("length")).over(in_order)
    spans = matches.withColumn("end", end).where("ok").select("id", "hash", "kind", (F.col("end") - F.col("length")).alias("start"), "end")
    by_start = Window.partitionBy("id", "hash").orderBy("start")
    by_pattern = F.col("kind") < KINDS.index("random")
    before = F.max(F.when(by_pattern, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.min(F.when(by_pattern, F.col("start"))).over(by_start.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    spans = spans.withColumns({"before": before, "after": after})
    touched = F.coalesce(F.col("before") > F.col("start"), F.lit(False)) | F.coalesce(F.col("after") < F.col("end"), F.lit(False))
    spans = spans.where(by_pattern | ~touched)
    spans = spans.groupBy(F.col("id").alias("_id"), F.col("hash").alias("_hash")).agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("_spans"))
    spans = stored(spans, "secrets")
    marked = docs.drop("secrets").withColumns({"_id": docs[doc_id], "_hash": text_hash(docs[text])})
    kinds = F.array(*map(F.lit, KINDS))
    named = F.transform(
        F.coalesce("_spans", F.array().cast("array<struct<start long, kind int, end long>>")),
        lambda s: F.struct(F.get(kinds, s.kind).alias("kind"), s.start.alias("start"), s.end.alias("end")),
    )
    return with_small(marked, spans, ["_id", "_hash"]).withColumn("secrets", named).drop("_id", "_hash", "_spans")
