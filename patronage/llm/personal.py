"""Finding and removing personal data, and words that give away whose data it is.

Patterns find addresses and numbers. A word can reveal them as well: a nickname
that always found in texts with one email stands for it. How many texts hold a word
and a found value together tells such words from others.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.tables import text_hash, with_small
from patronage.sources.files import stored

KINDS = ("email", "ip", "card", "phone")
REVEALING = "term"

# A word for the statistics: a run of letters and digits.
NO_TERM = r"[^\p{L}\p{N}]+"

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())])
)
FOUND = pa.struct([("spans", SPANS), ("rest", pa.string())])
PERSONAL = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
PERSONAL_SQL = "array<struct<kind string, start long, end long>>"
FOUND_SQL = "struct<spans array<struct<kind string, start long, end long, value string>>, rest string>"


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches of local part, ``@`` and a dotted domain, found from each ``@`` in linear time."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            found.append((start, domain.end()))
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)
    return found


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind and start; matches that fail their check are dropped."""
    found = [("email", *s) for s in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p.lstrip("0")[:4] or 0) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]


def _find(texts: pa.Array) -> pa.Array:
    """The spans of each text, and the text without them if it has any."""
    out = []
    for text in texts.to_pylist():
        spans = base_spans(text) if text else []
        rest, done = [], 0
        for _, a, b in sorted(spans, key=lambda s: s[1:]):
            rest.append(text[done:a])
            done = max(done, b)
        rest = " ".join([*rest, text[done:]]) if spans else None  # a found value is no context for another
        out.append({"spans": [{"kind": k, "start": a, "end": b, "value": text[a:b]} for k, a, b in spans], "rest": rest})
    return pa.array(out, FOUND)


def _with_terms(texts: pa.Array, found: pa.Array, terms: pa.Array) -> pa.Array:
    """The found spans, then those of the terms that lie in none of them."""
    words = regex.compile(r"[\p{L}\p{N}]+")
    out = []
    for text, spans, known in zip(texts.to_pylist(), found.to_pylist(), terms.to_pylist()):
        spans, known = [{k: s[k] for k in ("kind", "start", "end")} for s in spans or ()], set(known or ())
        for a, b in (m.span() for m in words.finditer(text) if m[0] in known) if text and known else ():
            if not any(s["start"] < b and a < s["end"] for s in spans):
                spans.append({"kind": REVEALING, "start": a, "end": b})
        out.append(spans)
    return pa.array(out, PERSONAL)


def _surprise(count: str, share: Column, expected: Column) -> Column:
    """How unlikely a share of ``count`` draws is if each has the expected chance, as a logarithm."""
    rest = F.when(share < 1, (1 - share) * F.ln((1 - share) / (1 - expected))).otherwise(0)
    return F.col(count) * (share * F.ln(share / expected) + rest)


def revealing_terms(docs: DataFrame, found: DataFrame, least: int, share: float) -> DataFrame:
    """(id, hash, terms): the revealing words of each document that holds any.

    A word reveals a value if ``least`` or more different texts hold both, so
    that copies of one text count once, and at least ``share`` of all documents
    that hold the word hold the value, wherever in the text the two stand. That
    must also tell more than chance: the word at least doubles the share of
    documents with the value (one bit), and among all words tried less than one
    in a hundred is expected to stand with a value so often by accident.
    """
    total = docs.count()
    by_text = found.groupBy("hash").agg(F.sum("n").alias("n"), F.any_value(F.array_distinct("spans.value")).alias("values"))
    values = stored(by_text.select("hash", "n", F.explode("values").alias("value")), "values")
    often = values.groupBy("value").agg(F.count("*").alias("texts"), F.sum("n").alias("holders")).where(F.col("texts") >= least)
    often = stored(often.select("value", "holders"), "often")
    values = stored(with_small(values, often, ["value"], "inner"), "repeated")
    # A word in more documents than any value can make up a share of is ruled out before words meet values.
    most = (often.agg(F.max("holders")).first()[0] or 0) / share
    held = docs.select("id", "hash", F.explode(F.array_distinct(F.split("text", NO_TERM))).alias("term"))
    counts = held.where("term <> ''").groupBy("term").count().where(F.col("count").between(least, most))
    near = with_small(found, values.select("hash").distinct(), ["hash"], "left_semi")
    near = near.groupBy("hash").agg(F.any_value("words").alias("words")).select("hash", F.explode("words").alias("term"))
    counts = stored(counts, "counts")
    near = with_small(near, counts, ["term"], "inner")
    pairs = with_small(near, values, ["hash"], "inner").where(F.col("holders") >= share * F.col("count"))
    both = pairs.groupBy("value", "term", "count", "holders").agg(F.count("*").alias("texts"), F.sum("n").alias("both"))
    sure = both.where((F.col("texts") >= least) & (F.col("both") >= share * F.col("count")))
    with_term, anywhere = F.col("both") / F.col("count"), F.col("holders") / total
    sure = sure.where((with_term >= 2 * anywhere) & (_surprise("count", with_term, anywhere) >= math.log(100 * (counts.count() or 1))))
    sure = stored(sure.select("term").distinct(), "sure")
    return with_small(held, sure, ["term"], "left_semi").groupBy("id", "hash").agg(F.collect_set("term").alias("terms"))


def find_personal(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", least: int = 5, share: float = 0.5
) -> DataFrame:
    """Add ``personal``: the spans of personal data in each whole text.

    Each span has a kind (email, ip, card, phone or term), start and end in code
    points, end exclusive. Spans come by kind in that order, then by start; those
    of different pattern kinds may overlap. A term is a word that reveals a found
    value: see ``revealing_terms`` for ``least`` and ``share``. Terms inside
    pattern matches are not marked again.

    A null or empty text has no spans. Rows that repeat an id and text count as
    one document. A column named personal is replaced.
    """
    rows = docs.select(F.col(doc_id).alias("id"), text_hash(docs[text]).alias("hash"), docs[text].alias("text"))
    # Only texts with a digit or an @ can hold a match; others need not leave the JVM.
    likely = rows.where(F.col("text").rlike("[0-9@]"))
    found = likely.select("id", "hash", F.arrow_udf(_find, FOUND_SQL)("text").alias("found")).where(F.size("found.spans") > 0)
    words = F.array_distinct(F.split("found.rest", NO_TERM))
    found = found.groupBy("id", "hash").agg(
        F.any_value("found.spans").alias("spans"), F.any_value(words).alias("words"), F.count("*").alias("n")
    )
    found = stored(found, "found")
    terms = stored(revealing_terms(rows, found, least, share), "revealing")
    marked = docs.drop("personal").withColumns({"_id": docs[doc_id], "_hash": text_hash(docs[text])})
    right = found.select(F.col("id").alias("_id"), F.col("hash").alias("_hash"), F.col("spans").alias("_spans"))
    marked = with_small(marked, right, ["_id", "_hash"])
    marked = with_small(marked, terms.withColumnsRenamed({"id": "_id", "hash": "_hash", "terms": "_terms"}), ["_id", "_hash"])
    # Texts without revealing words need not leave the JVM.
    personal = F.arrow_udf(_with_terms, PERSONAL_SQL)(F.when(F.col("_terms").isNotNull(), F.col(text)), "_spans", "_terms")
    return marked.withColumn("personal", personal).drop("_id", "_hash", "_terms", "_spans")


def _redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, marks in zip(texts.to_pylist(), spans.to_pylist()):
        parts, done = [], 0
        for s in sorted(marks or (), key=lambda s: (s["start"], -s["end"])):
            if s["start"] >= done:
                parts += [text[done : s["start"]], f"[{s['kind'].upper()}]"]
            done = max(done, s["end"])
        out.append(None if text is None else "".join(parts) + text[done:])
    return pa.array(out, pa.string())


def without_personal(text: Column | str, personal: Column | str = "personal") -> Column:
    """The text with each span replaced by its kind, such as ``[EMAIL]``; overlapping spans become one."""
    return F.arrow_udf(_redact, "string")(text, personal)
