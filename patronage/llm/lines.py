"""Removing lines that repeat an earlier line, exactly or but for one edit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.tables import text_hash, with_small
from patronage.sources.files import stored

LETTER = r"\p{L}"


def _half_keys(line: Column) -> Column:
    """Hashed halves, of which two lines one edit apart share at least one.

    The edit leaves either what stands before the middle of the shorter line or
    what stands after it. A line is cut as the shorter of two lines and as the
    longer one, whose partner has one character less.
    """
    n = F.length(line)

    def keys(shorter: Column) -> list[Column]:
        half = F.floor(shorter / 2).cast("int")
        tail = shorter - half
        return [
            F.xxhash64(shorter, F.lit("head"), F.left(line, half)),
            F.xxhash64(shorter, F.lit("tail"), F.right(line, tail)),
        ]

    return F.array(*keys(n), *keys(n - 1))


def _variants(lines: DataFrame) -> DataFrame:
    """Hashed keys of each line (place -1) and of the line without each of its characters (its place).

    ``lines`` has columns line (a number) and text. A key combines the hashes of characters
    with their places, so that running totals give all keys in one pass.
    """
    chars = lines.select("line", F.posexplode(F.split("text", "")).alias("i", "char"))
    here, moved = F.xxhash64("char", "i"), F.xxhash64("char", F.col("i") - 1)
    place = Window.partitionBy("line").orderBy("i")
    so_far = place.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = place.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = chars.select(
        "line",
        "i",
        F.bit_xor(here).over(so_far).bitwiseXOR(here).alias("before"),
        F.bit_xor(moved).over(whole).bitwiseXOR(F.bit_xor(moved).over(so_far)).alias("after"),
        F.bit_xor(here).over(whole).alias("all"),
    )
    without = F.struct("i", F.col("before").bitwiseXOR(F.col("after")).alias("variant"))
    with_all = F.struct(F.lit(-1).alias("i"), F.col("all").alias("variant"))
    keys = F.when(F.col("i") == 0, F.array(with_all, without)).otherwise(F.array(without))
    return sums.select("line", F.explode(keys).alias("k")).select("line", "k.i", "k.variant")


def _one_edit_later(lines: DataFrame) -> DataFrame:
    """Numbers (column line) of the lines that are one edit from one with a smaller number.

    Two lines that differ in one character are equal without it; a line with
    one character more is equal to the other without it. Lines equal without
    the same character are all one edit apart, so each needs a comparison with
    the earliest only, however many there are.
    """
    keys = stored(_variants(lines), "variants")
    cut = keys.where("i >= 0")
    replaced = (
        cut.groupBy("variant", "i").agg(F.min("line").alias("a"), F.collect_set("line").alias("b")).where(F.size("b") > 1)
        .select("a", F.explode("b").alias("b"))
    )
    inserted = cut.select("variant", F.col("line").alias("a")).join(
        keys.where("i < 0").select("variant", F.col("line").alias("b")), "variant"
    )
    pairs = replaced.union(inserted.select("a", "b")).where("a <> b")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    texts = [lines.select(F.col("line").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab"]
    near = F.levenshtein("text_a", "text_b", 1) >= 0
    return pairs.join(texts[0], "a").join(texts[1], "b").where(near).select(F.col("b").alias("line")).distinct()


def drop_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_chars: int = 20) -> DataFrame:
    """``docs`` without the lines that repeat an earlier line, but for at most one edit.

    An edit inserts, deletes or replaces one character. Lines end at line
    feeds. The earliest line, by document id and place, stays; a line goes if
    any earlier one in the table is equal, or is one edit apart and both have
    ``min_chars`` or more characters besides outer spaces: short lines one edit
    apart often say different things. Shorter lines without a letter always
    stay: blank lines, list marks and brackets repeat in sound texts.

    Every document stays, if need be with an empty text; a null text stays
    null. Null ids come last in the order. Rows that repeat an id and text keep
    the same lines.
    """

    def long(line: Column) -> Column:
        return F.length(F.trim(line)) >= min_chars

    def compared(line: Column) -> Column:
        return long(line) | line.rlike(LETTER)

    line = F.col("text")
    lines = docs.select(
        F.col(doc_id).alias("id"), text_hash(docs[text]).alias("hash"), F.posexplode(F.split(docs[text], "\n")).alias("i", "text")
    ).where(compared(line))
    at = F.struct(F.col("id").isNull().alias("last"), "id", "hash", "i")
    firsts = stored(
        lines.select(
            at.alias("at"), F.xxhash64("text").alias("x"), F.xxhash64(F.lit(1), "text").alias("y"),
            F.when(long(line), _half_keys(line)).alias("halves"),
        )
        .groupBy("x", "y")
        .agg(F.min("at").alias("at"), F.any_value("halves").alias("halves")),
        "lines",
    ).select("at", "halves")
    halves = firsts.select("at", F.explode(F.array_distinct("halves")).alias("half"))
    shared = stored(halves.groupBy("half").count().where("count > 1").select("half"), "halves")
    close = stored(with_small(halves, shared, ["half"], "left_semi").select("at").distinct(), "close")
    places = close.select("at.id", "at.hash", "at.i")
    close = with_small(lines, places, ["id", "hash", "i"], "left_semi").select(at.alias("at"), "text").distinct()
    close = stored(close.orderBy("at").withColumn("line", F.monotonically_increasing_id()), "texts")  # numbered in order
    kept = firsts.join(close.join(_one_edit_later(close), "line", "left_semi"), "at", "left_anti")

    # One character for each line up to the last kept one: 1 if it is kept.
    kept = kept.groupBy("at.id", "at.hash").agg(F.sort_array(F.collect_list("at.i")).alias("i"))
    gaps = F.zip_with("i", F.concat(F.array(F.lit(-1)), "i"), lambda i, last: F.concat(F.repeat(F.lit("0"), i - last - 1), F.lit("1")))
    kept = kept.select(F.col("id").alias("_id"), F.col("hash").alias("_hash"), F.array_join(F.filter(gaps, F.isnotnull), "").alias("_kept"))
    marked = docs.withColumn("_text_hash", text_hash(docs[text]))
    joined = marked.join(kept, marked[doc_id].eqNullSafe(kept._id) & (marked._text_hash == kept._hash), "left")
    stays = F.zip_with(
        F.split(text, "\n"),
        F.split(F.coalesce("_kept", F.lit("")), ""),
        lambda line, kept: F.when(~compared(line) | (kept == "1"), line),
    )
    return joined.withColumn(text, F.array_join(stays, "\n")).drop("_text_hash", "_id", "_hash", "_kept")
