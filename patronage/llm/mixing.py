"""Mixing sources to target weights by repeating documents at each source's rate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.tables import WORD, with_small
from patronage.sources.files import stored


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ranked_weights(sources: DataFrame, source: str, weights: Sequence[float]) -> DataFrame:
    """Give the sources ``weights`` in turn, in code-point order, null last.

    The rank is the row's place in its sorted range plus the rows of the
    ranges before it, so no task sees all sources.
    """
    ranges = stored(
        sources.repartitionByRange(F.col(source).asc_nulls_last()).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    counts = {r[0]: r[1] for r in ranges.groupBy("_range").count().collect()}
    before, total = {}, 0
    for k in sorted(counts):
        before[k], total = total, total + counts[k]
    offset = F.lit(0)
    if before:
        offset = F.element_at(F.create_map(*(F.lit(x) for kv in before.items() for x in kv)), F.col("_range"))
    row = F.row_number().over(Window.partitionBy("_range").orderBy(F.col(source).asc_nulls_last()))
    turn = F.pmod(offset + row - 1, F.lit(len(weights))) + 1
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    return ranges.withColumn("weight", F.element_at(cycle, turn.cast("int"))).drop("_range")


def capped_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Share ``share`` times all words by weight, at most ``most`` times a source's own words.

    The part above a cap is shared among the other sources by weight, again and
    again until none is above its cap. Each step reads two totals.
    """
    if share > most:
        raise ValueError("the sources cannot give more than their caps")
    cap = F.col("source_size") * F.lit(float(most))
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level = 0.0
    while True:
        capped = F.col("weight") * F.lit(level) >= cap
        filled, weight = sources.agg(
            F.sum(F.when(capped, cap).otherwise(0.0)), F.sum(F.when(capped, 0.0).otherwise(F.col("weight")))
        ).first()
        if not weight or (following := (total - filled) / weight) <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))
        level = following


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
    trials: int = 32,
) -> DataFrame:
    """Say how often the mix takes each document.

    Adds size (words), source_size, target (words its source should give) and
    copies. A source's rate is its target over its size; a document is taken
    floor(rate) times, and once more if a number hashed from the document falls
    below the fraction. Of ``trials`` hash seeds each source uses the one whose
    total lands nearest its target, which keeps small sources close to it.

    A null source is a source of its own; a null text has size 0. Rows that
    repeat an id and text are taken alike. Reruns agree. Columns named like the
    added ones are replaced.
    """
    kept = docs.drop("size", "source_size", "target", "copies")
    sized = kept.withColumns({"size": word_count(kept[text]), "_draw": F.xxhash64(kept[doc_id], kept[text])})
    thin = stored(sized.select(F.col(source).alias("source"), "size", "_draw"), "sizes")
    sources = thin.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = stored(
        capped_targets(stored(ranked_weights(sources, "source", weights), "weights"), share, most).withColumn(
            "_rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
        ),
        "rates",
    )
    totals = (
        with_small(thin, rates.select("source", "_rate", "target"), ["source"])
        .groupBy("source")
        .agg(*(F.sum(F.col("size") * _copies(F.lit(k))).alias(f"_{k}") for k in range(trials)), F.first("target").alias("t"))
    )
    misses = F.array(*(F.struct(F.abs(F.col(f"_{k}") - F.col("t")), F.lit(k).alias("seed")) for k in range(trials)))
    chosen = stored(totals.select("source", F.array_min(misses)["seed"].alias("_seed")), "seeds")
    rates = stored(with_small(rates, chosen, ["source"]), "plan")
    right = rates.select(F.col("source").alias("_source"), "source_size", "target", "_rate", "_seed")
    joined = with_small(sized.withColumn("_source", F.col(source)), right, ["_source"])
    return joined.withColumn("copies", _copies(F.col("_seed"))).drop("_draw", "_source", "_rate", "_seed")


def _copies(seed: Column) -> Column:
    """floor(rate), plus one if the document's number in [0, 1) for this seed is below the fraction."""
    number = F.shiftrightunsigned(F.xxhash64("_draw", seed.cast("int")), 11) / F.lit(float(1 << 53))
    whole = F.floor("_rate")
    return whole + F.when(number < F.col("_rate") - whole, 1).otherwise(0)


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """One row for each copy; documents taken zero times go."""
    copies = F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies").cast("int")))
    return mixed.withColumn("_copy", F.explode(copies)).drop("_copy")
