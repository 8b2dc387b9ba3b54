"""Language identification by compression: the language whose sample text compresses a text best."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")

# Each piece of a long text meets the dictionary anew, so that all of it counts.
PIECE_BYTES = 1 << 14
LEVEL = 7

# Slots for each text of a language's sample; few of its texts then meet another in their slot.
SLOTS = 8


def learn_dictionaries(
    labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = 400, chars: int = 600
) -> dict[str, bytes]:
    """Raw text of each language, to compress others with.

    From ``labelled`` it takes up to ``sample`` texts a language, spread by
    their hashes, and up to ``chars`` characters of each: a bounded sample,
    whatever the size of the table. Null labels and texts are left out, and of
    equal texts only one is taken. Each task first brings its texts down to one
    for each of a fixed number of slots, so no task grows with the table.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    rows = rows.select(F.col(lang).alias("lang"), F.left(F.trim(text), F.lit(chars)).alias("text"))
    keyed = rows.select("lang", "text", F.xxhash64("text").alias("key"))
    slots = keyed.groupBy("lang", F.pmod("key", F.lit(SLOTS * sample)).alias("slot")).agg(F.min(F.struct("key", "text")).alias("t"))
    order = Window.partitionBy("lang").orderBy("t")
    picked = slots.select("lang", "t.text", F.row_number().over(order).alias("n")).where(F.col("n") <= sample)
    parts: dict[str, list[str]] = {}
    for r in picked.orderBy("lang", "n").collect():
        parts.setdefault(r.lang, []).append(r.text)
    return {name: "\n".join(texts).lower().encode() for name, texts in parts.items()}


def _judges(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    found = {}
    for name, data in sorted(dictionaries.items()):
        raw = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, min_match=3, source_size=PIECE_BYTES, dict_size=len(data), write_content_size=False, write_dict_id=False
        )
        raw.precompute_compress(compression_params=settings)
        found[name] = zstandard.ZstdCompressor(compression_params=settings, dict_data=raw)
    return found


def _judge(text: str | None, judges: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    if not text or not judges or not LETTER.search(text):
        return UNKNOWN, 0.0
    data = text.lower().encode()
    pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    sizes = sorted((sum(len(j.compress(p)) for p in pieces), name) for name, j in judges.items())
    if len(sizes) == 1:
        return sizes[0][1], 1.0
    (best, name), (second, _) = sizes[:2]
    return name, (second - best) / second


def identify_language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct of lang and score for each whole text.

    The language is the one whose dictionary compresses the text to the fewest
    bytes, on a tie the first by name. The score, from 0 to 1, is the part of
    those bytes that the runner-up needs more. A text that is null or has no
    letter is ``und`` with score 0.
    """

    def udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        judges = _judges(dictionaries)
        for texts in batches:
            yield pd.DataFrame([_judge(t, judges) for t in texts], columns=["lang", "score"])

    return F.pandas_udf(udf, "lang string, score double")(text)


def keep_identified(
    docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", min_score: float = 0.002
) -> DataFrame:
    """The documents whose language is clear; those without letters or with a narrower margin go."""
    judged = docs.withColumn("_judged", identify_language(docs[text], dictionaries))
    return judged.where((F.col("_judged.lang") != UNKNOWN) & (F.col("_judged.score") >= min_score)).drop("_judged")
