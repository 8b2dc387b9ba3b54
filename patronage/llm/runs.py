"""Runs of words that repeat with a fixed period, such as a chorus or a table row said over and over.

Periods are sought by octave. For each octave a document is cut into overlapping
tiles that any task can solve alone, and what the tiles find of a run is joined
again by document and period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from patronage.llm.tables import text_hash, with_small
from patronage.sources.files import stored

# A run repeats its period at least this often and has at least this many words.
LEAST_TIMES = 4
LEAST_WORDS = 6

# Documents are numbered word by word until about so many bytes are together; a longer document stands alone.
GROUP_BYTES = 1 << 23
TILE_WORDS = 512

SPACE = r"[\x20\x09-\x0D]+"

RUNS_SQL = "array<struct<start long, length long, period long>>"
FRAGMENTS = pa.list_(pa.struct([("period", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))
FRAGMENTS_SQL = "array<struct<period long, start long, end long>>"


def z_function(word: list) -> list[int]:
    """For each place, how many items from there on equal the items from the beginning on."""
    n = len(word)
    z = [n] + [0] * (n - 1)
    left = right = 0
    for i in range(1, n):
        k = min(z[i - left], right - i) if i < right else 0
        if i + k >= right:
            while i + k < n and word[k] == word[i + k]:
                k += 1
            left, right = i, i + k
        z[i] = k
    return z


def _is_power(z: list[int], period: int) -> bool:
    """Whether the first ``period`` items are a shorter block several times over."""
    left, factor = period, 2
    while left > 1:
        if factor * factor > left:
            factor = left
        if left % factor == 0:
            if z[period // factor] >= period - period // factor:
                return True
            while left % factor == 0:
                left //= factor
        factor += 1
    return False


def tile_fragments(words: list[int], boundaries: list[int], octave: int) -> list[dict]:
    """Stretches of places whose word returns a period later, around each boundary of a tile.

    Periods lie between ``octave`` and twice that. From each boundary, one
    Z-function tells how far the words after it go on returning, and one on the
    reversed words tells the same for those before it; both look two octaves
    far, up to the next boundary. Periods that are multiples of a shorter one
    are left out.
    """
    found: dict[int, list[list[int]]] = {}
    far = 2 * octave
    for at in boundaries:
        ahead = z_function(words[at : at + 2 * far])
        first = max(0, at - far)
        before, around = words[first:at][::-1], words[first : at + far][::-1]
        behind = z_function([*before, None, *around])[len(before) + 1 :]
        for period in range(octave, min(far, len(words) - at + 1)):
            back = behind[len(around) - len(before) - period]
            on = min(ahead[period], far) if at + period < len(words) else 0
            if back + on >= far and not _is_power(ahead, period):
                parts = found.setdefault(period, [])
                if parts and at - back <= parts[-1][1]:
                    parts[-1][1] = at + on
                else:
                    parts.append([at - back, at + on])
    return [{"period": p, "start": a, "end": b} for p, parts in found.items() for a, b in parts]


def _solve(words: pa.Array, boundaries: pa.Array, octaves: pa.Array) -> pa.Array:
    tiles = zip(words, boundaries, octaves.to_pylist())
    return pa.array([tile_fragments(w.as_py(), b.as_py(), o) for w, b, o in tiles], FRAGMENTS)


def _meeting_boundaries(names: np.ndarray, octave: int) -> np.ndarray:
    """Boundaries, two octaves apart, beside which a block of two octaves returns within the octave's periods.

    ``names`` holds a number for the block that starts at each place. A run has
    such blocks on every side of its boundaries, so none of its boundaries is missed.
    """
    rows = -(-len(names) // octave)
    padded = np.zeros((rows + 1) * octave, np.uint64)
    padded[: len(names)] = names
    blocks = padded.reshape(-1, octave)
    returns = np.flatnonzero((blocks[1:] == blocks[:-1, :1]).any(axis=1))
    near = np.unique(np.concatenate([returns, returns + 1, returns + 2]))
    return near[near % 2 == 0] * octave


def cut_tiles(texts: list[str | None]) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """(text number, octave, place of the first word, words as numbers, boundaries) of all tiles that may hold a run."""
    split = [(t or "").encode().split() for t in texts]  # bytes are split at the six ASCII white-space characters
    sizes = np.array([len(s) for s in split])
    starts = np.cumsum(sizes + 1) - sizes  # one number that never returns stands before each text
    words = np.arange(-1, -1 - starts[-1] - sizes[-1] - 1, -1, dtype=np.int64)
    inside = np.ones(len(words), bool)
    inside[np.append(starts - 1, len(words) - 1)] = False
    words[inside] = pd.factorize(np.array([w for s in split for w in s], object))[0]
    del split
    names, octave = words.astype(np.uint64), 1
    while LEAST_TIMES * octave <= sizes.max() and len(names) > octave:
        # From here on a name stands for a block of two octaves. Equal blocks have equal names.
        names = names[:-octave] * np.uint64(0x9E3779B97F4A7C15) + names[octave:]
        names = (names ^ (names >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        bounds = _meeting_boundaries(names, octave)
        text = np.searchsorted(starts, bounds, "right") - 1
        tile = bounds // max(8 * octave, TILE_WORDS)
        for part in np.split(np.arange(len(bounds)), np.flatnonzero(np.diff(text) | np.diff(tile)) + 1) if len(bounds) else ():
            of = text[part[0]]
            first = max(starts[of], bounds[part[0]] - 2 * octave)
            last = min(starts[of] + sizes[of], bounds[part[-1]] + 4 * octave)
            yield of, octave, first - starts[of], words[first:last].astype(np.int32), bounds[part] - first
        octave *= 2


def _tiles(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        group = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()) // GROUP_BYTES
        for at in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(group)) + 1):
            tiles = list(cut_tiles(texts.take(at).to_pylist())) if len(at) else []
            if tiles:
                of, octave, first, words, bounds = zip(*tiles)
                keys = batch.select(["id", "hash"]).take(at[list(of)])
                yield pa.RecordBatch.from_arrays([*keys.columns, *map(pa.array, (octave, first, words, bounds))], schema=schema)


def _stitched(fragments: DataFrame) -> DataFrame:
    """Runs from the stretches that tiles found: those of one period that touch are one."""
    by_start = Window.partitionBy("id", "hash", "period").orderBy("start", "end")
    so_far = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    parts = fragments.withColumn("new", F.when(F.col("start") <= so_far, 0).otherwise(1))
    parts = parts.withColumn("run", F.sum("new").over(by_start))
    whole = parts.groupBy("id", "hash", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    length = F.col("end") - F.col("start") + F.col("period")
    return whole.select("id", "hash", "start", length.alias("length"), "period").where(
        (F.col("length") >= LEAST_WORDS) & (F.col("length") >= LEAST_TIMES * F.col("period"))
    )


def find_runs(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Add ``runs``: every run of words in each whole text, by start, then period.

    Words are what white space (the six ASCII characters) separates, numbered
    from 0. A run is a stretch in which each word equals the one ``period``
    words before, of at least four periods and six words, as long as the text
    allows; ``period`` is the smallest that fits.

    A null or empty text has no runs. Rows that repeat an id and text get the
    same runs. A column named runs is replaced.
    """
    # Of rows that repeat an id and text, fragments are the same and fall together when joined.
    rows = docs.select(F.col(doc_id).alias("id"), text_hash(docs[text]).alias("hash"), docs[text].alias("text"))
    schema = StructType(
        [
            *rows.drop("text").schema,
            StructField("octave", LongType()),
            StructField("first", LongType()),
            StructField("words", ArrayType(IntegerType())),
            StructField("boundaries", ArrayType(LongType())),
        ]
    )
    arrow = to_arrow_schema(schema)
    # A long text's tiles are spread over tasks before they are solved.
    tiles = rows.mapInArrow(lambda batches: _tiles(batches, arrow), schema).repartition("id", "hash", "octave", "first")
    solved = tiles.select("id", "hash", "first", F.arrow_udf(_solve, FRAGMENTS_SQL)("words", "boundaries", "octave").alias("found"))
    found = solved.select("id", "hash", "first", F.explode("found").alias("f"))
    runs = _stitched(found.select("id", "hash", "f.period", (F.col("first") + F.col("f.start")).alias("start"), (F.col("first") + F.col("f.end")).alias("end")))
    runs = runs.groupBy("id", "hash").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    runs = stored(runs.withColumnsRenamed({"id": "_id", "hash": "_hash", "runs": "_runs"}), "runs")
    marked = docs.drop("runs").withColumns({"_id": docs[doc_id], "_hash": text_hash(docs[text])})
    found = F.coalesce("_runs", F.array().cast(RUNS_SQL))
    return with_small(marked, runs, ["_id", "_hash"]).withColumn("runs", found).drop("_id", "_hash", "_runs")


def _collapse(texts: pa.Array, runs: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts.to_pylist(), runs.to_pylist()):
        words = (text or "").encode().split()
        depth = np.zeros(len(words) + 1, int)
        for r in found or ():
            depth[r["start"] + r["period"]] += 1
            depth[r["start"] + r["length"]] -= 1
        kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
        out.append(b" ".join([words[i] for i in kept]).decode())
    return pa.array(out, pa.string())


def collapse_runs(text: Column | str, runs: Column | str = "runs") -> Column:
    """The text's words with one space between them, each run cut down to its first period; empty for null."""
    text, runs = (F.col(c) if isinstance(c, str) else c for c in (text, runs))
    has_runs = F.size(runs) > 0
    # Texts without runs need not leave the JVM.
    cut = F.arrow_udf(_collapse, "string")(F.when(has_runs, text), F.when(has_runs, runs))
    return F.when(has_runs, cut).otherwise(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")))
