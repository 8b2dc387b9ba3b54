"""Operators on texts, pages and chats: brute force, exact round trips and odd rows. All inputs are made up."""

import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from patronage.llm import chats, language, mixing, personal, pieces, queries, url_rules

ODD_TEXTS = [
    None, "", " ", "  a", "a ", "a  b", "▁a▁", "\x00x", "a\r\nb\n\n  c", "🎉 é ﬁ", "</s> <s> <0x0A>", "word " * 20_000, "x" * 50_000, "7 @ 7"
]


def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_pieces_equal_the_library(spark):
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{folder()}/documents.parquet").select("text").collect()]
    model = queries.default_model()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    df = df.withColumn("ids", pieces.encode_pieces(df.text, model))
    found = df.select("doc_id", "ids", pieces.decode_pieces(F.col("ids"), model), pieces.round_trip(df.text, model)).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for i, ids, text, both in found:
        assert both == (ids, text)
        assert ids == library.encode(texts[i] or "")
        assert text == library.decode(ids)


def plain_spans(text):
    """The patterns as they are stated, without care for long runs."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(k, *m.span()) for k, p, ok in kinds for m in re.finditer(p, text) if ok(m[0])]


def test_patterns_match_their_plain_form():
    rng = random.Random(8)
    parts = ["a", "b.c", "@", ".", "-", "_", " ", "+1", "4111 1111-1111 1111", "255", "0007", "300", "1", "(", ")", "é", "x.y", "12345678"]
    for _ in range(30_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        assert personal.base_spans(text) == plain_spans(text), text
    for long in ("a" * 300_000, "1" * 300_000, "1." * 100_000, "a@" * 100_000, "+1(" * 100_000):
        personal.base_spans(long)


def test_revealing_words_are_found_and_removed(spark):
    rows = [(i, f"{'Copy' * i} note {i} by Zorblax at z@x.org, and the rest {i}") for i in range(8)]
    rows += [(10 + i, f"note {i} at or by the rest and others") for i in range(30)]
    rows += [(50, "Zorblax wrote this"), (51, None), (52, ""), (None, "z@x.org"), (50, "Zorblax wrote this")]
    rows += [(60 + i, "a copied text with rare Quuxly near q@x.org") for i in range(9)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, spans string")
    found = personal.find_personal(df)
    assert found.columns == [*df.columns, "personal"]
    clean = {r[0]: r[1] for r in found.select("doc_id", personal.without_personal("text")).collect()}
    assert clean[3] == "CopyCopyCopy note 3 by [TERM] at [EMAIL], and the rest 3"
    assert (clean[50], clean[51], clean[52], clean[None]) == ("[TERM] wrote this", None, "", "[EMAIL]")
    assert clean[60] == "a copied text with rare Quuxly near [EMAIL]"
    assert clean[10] == rows[8][1]
    assert personal.find_personal(df.limit(0)).count() == 0


def test_revealing_words_far_from_the_value(spark):
    filler = "some plain words that other notes hold as well " * 5
    rows = [(i, f"Vexmoor {i}\n{filler}\nv@x.org") for i in range(6)] + [(10 + i, f"{filler}{i}") for i in range(30)]
    found = personal.find_personal(spark.createDataFrame(rows, "doc_id long, text string"))
    clean = {r[0]: r[1] for r in found.select("doc_id", personal.without_personal("text")).collect()}
    assert clean == {i: t.replace("Vexmoor", "[TERM]").replace("v@x.org", "[EMAIL]") for i, t in rows}


def test_revealing_words_in_a_shared_passage(spark):
    passage = "some plain words that other notes hold as well " * 2
    rows = [(i, f"{i} {passage}Vexmoor v@x.org {passage}") for i in range(6)] + [(10 + i, f"{passage}{i}") for i in range(30)]
    found = personal.find_personal(spark.createDataFrame(rows, "doc_id long, text string"))
    clean = {r[0]: r[1] for r in found.select("doc_id", personal.without_personal("text")).collect()}
    assert clean == {i: t.replace("Vexmoor", "[TERM]").replace("v@x.org", "[EMAIL]") for i, t in rows}


def test_an_address_in_most_texts_reveals_nothing(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(80)]
    rows = [(i, " ".join(rng.sample(words, 20)) + " info@x.org" * (i % 10 < 7)) for i in range(60)]
    found = personal.find_personal(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("exists(personal, s -> s.kind = 'term')").count() == 0


def test_revealing_words_equal_a_plain_count(spark):
    rng = random.Random(12)
    words = ["".join(rng.choices("klmnopqrst", k=6)) for _ in range(60)]
    names = {f"Name{i}": f"n{i}@x.org" for i in range(6)}
    texts = []
    for _ in range(400):
        held = rng.sample(sorted(names), rng.choice([0, 0, 1, 2]))
        parts = rng.sample(words, 12) + held + [names[n] for n in held if rng.random() < 0.9] + ["all@x.org"] * (rng.random() < 0.5)
        texts.append(" ".join(rng.sample(parts, len(parts))))
    texts += texts[:30]
    docs = [(set(re.findall(r"[^\W_]+", re.sub(r"\S+@\S+", " ", t))), set(re.findall(r"\S+@\S+", t)), t) for t in texts]
    everywhere = [set(re.findall(r"[^\W_]+", t)) for t in texts]
    count = Counter(w for terms in everywhere for w in terms)
    count = {w: n for w, n in count.items() if n >= 5 and n <= 2 * max(Counter(v for _, vs, _ in docs for v in vs).values())}
    holders = Counter(v for _, values, _ in docs for v in values)
    revealing = set()
    for value, held in holders.items():
        for word, n in count.items():
            both = [t for terms, values, t in docs if word in terms and value in values]
            q, p = len(both) / n, held / len(texts)
            if len(set(both)) >= 5 and q >= max(0.5, 2 * p):
                surprise = n * (q * math.log(q / p) + ((1 - q) * math.log((1 - q) / (1 - p)) if q < 1 else 0))
                revealing |= {word} if surprise >= math.log(100 * len(count)) else set()
    found = personal.find_personal(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    marked = {r.text[s.start : s.end] for r in found.collect() for s in r.personal if s.kind == "term"}
    assert marked == revealing and revealing >= set(names)


def test_chats_read_back(spark):
    odd = ["", None, "[INST]", "</s>", "[\\INST]x[\\\\/INST]", "a[", "<", "\\", "[INST] a\nb [/INST] c </s>", "\n", "$1 \\$2", "long " * 9000]
    rng = random.Random(6)
    rows = [(i // 4, i % 4 // 2, rng.choice(["user", "assistant", "system", "odd [INST]\n role", None]), rng.choice(odd)) for i in range(200)]
    rows += [(None, None, "user", "a"), (0, 0, rows[0][2], rows[0][3])]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn int, role string, text string, out string")
    found = chats.format_chats(df.repartition(3)).withColumn("turns", chats.parse_chat(F.col("formatted"))).collect()
    expected = {}
    for conv, turn, role, text in rows:
        expected.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == {c: [t[1:] for t in sorted(ts)] for c, ts in expected.items()}
    assert chats.format_chats(df.limit(0)).count() == 0


def test_urls_meet_their_longest_rule(spark):
    rng = random.Random(9)
    hosts = ["com", "a.com", "b.a.com", "www.B.a.com", "aa.com", "org", "x.org", "", "com:80", "a..com"]
    paths = ["", "/", "/en", "/en/", "/en/x", "/e", "/fr/?q=/en/", "/en/#a", "?x", "#/en/"]
    urls = [f"{s}://{h}{p}" for s in ("http", "x://y") for h in hosts for p in paths] + [None, "", "no scheme", "://", "http://a.com/a\n?b"]
    rules = [(h.lower(), p, rng.choice(["allow", "block"])) for h in hosts[:7] for p in ("/", "/en", "/en/") if rng.random() < 0.6]

    def judged(url):
        if not url or "://" not in url:
            return "", "", None, "allow"
        host, path = re.match("([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = host.lower()
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return host, path, *(max(fits)[2:] if fits else (None, "allow"))

    df = spark.createDataFrame([(u, 1) for u in urls * 2], "url string, host int")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    for ranges in (1, 7):
        found = url_rules.judge_urls(df, table, ranges=ranges).select("url", "host", "path", "rule", "verdict").collect()
        assert sorted(map(str, map(tuple, found))) == sorted(str((u, *judged(u))) for u in urls * 2)
    assert url_rules.judge_urls(df.limit(0), table).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    sizes = {"a": 4000, "b": 300, None: 200, "é": 100, "z": 40}
    rows = [(i, " ".join("w" * rng.randint(1, 60)), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(9000, None, "a"), (9001, "", "only empty"), (None, "one two", "a"), (1, rows[1][1], "a")]
    df = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, size int")
    found = mixing.mix_sources(df)
    taken = found.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")), F.first("target"), F.first("source_size"), F.max("copies"))
    result = {r[0]: tuple(r[1:]) for r in taken.collect()}
    total = sum(r[2] for r in result.values())
    assert sum(r[1] for r in result.values()) == pytest.approx(1.5 * total)
    weights = dict(zip(["a", "b", "only empty", "z", "é", None], [3, 1, 2] * 2))
    level = {s: r[1] / weights[s] for s, r in result.items() if r[1] < 2 * r[2] - 1e-6}
    assert max(level.values()) == pytest.approx(min(level.values()))
    for s, (got, target, size, copies) in result.items():
        assert abs(got - target) <= 0.02 * target + 30 and copies <= 2, s
    copies = mixing.repeat_copies(found)
    assert copies.count() == found.agg(F.sum("copies")).first()[0]
    assert sorted(map(str, found.collect())) == sorted(map(str, mixing.mix_sources(df.repartition(5)).collect()))
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_language_of_held_out_texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = [zlib.crc32(str(r.doc_id).encode()) % 3 == 1 for r in docs.collect()]
    found = queries.document_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    joined = found.where("held_out").join(docs, "doc_id").where("text IS NOT NULL")
    assert joined.count() == sum(held_out)
    assert joined.where("lang = lang_pred").count() >= 0.97 * sum(held_out)
    odd = spark.createDataFrame([(None,), ("",), ("12 ½²Ⅷ !?",), ("the " * 9000,)], "text string")
    one = language.learn_dictionaries(docs.where("lang = 'en'"))
    assert [r[0].lang for r in odd.select(language.identify_language(odd.text, one)).collect()] == ["und", "und", "und", "en"]
    assert language.learn_dictionaries(docs.limit(0)) == {}
    assert language.keep_identified(odd, one).count() == 1
