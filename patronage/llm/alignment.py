"""Aligning two tokenizers on the same texts, and scoring each link by how many documents hold it.

Tokens are linked where their bytes meet. An inverted index keeps for each pair
of token ids the documents that link it, as compressed bitmaps over blocks of
documents: one for each binary digit of how often a document does so.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.sources.files import stored

# Both tokenizers start a new token at a single space between two characters that are none.
WORD_START = re.compile(r"(?<=[^ ]) (?=\S)")

# A block of documents ends at about so many bytes of text, or where 16 bits can number no more of them.
BLOCK_BYTES = 1 << 23
BLOCK_DOCUMENTS = 1 << 16
ENCODED_AT_ONCE = 20_000

# A document's row has the first columns, a pair's row the others.
INDEX_SQL = (
    "number long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "first long, size long, a long, b long, documents long, planes array<binary>"
)
SCORES = pa.schema([(c, pa.int64()) for c in ("number", "count_sum", "n_best")])
SCORES_SQL = "number long, count_sum long, n_best long"


class ByteLevel:
    """A byte-level BPE from a file of the tokenizers library; special tokens are ordinary text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        self.model = tokenizers.Tokenizer.from_file(path)
        self.model.encode_special_tokens = True
        # Visible characters stand for their own byte, those from 256 on for the other bytes in turn.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = (b for b in range(256) if b not in visible)
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}
        vocabulary = self.model.get_vocab()
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(byte[c] for c in token)

    def encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.model.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]


class Pieces:
    """A SentencePiece model, which puts a space before each text by itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))
        ]

    def encode(self, words: list[str]) -> list[list[int]]:
        return self.model.encode(words, num_threads=1)


byte_level, pieces = cache(ByteLevel), cache(Pieces)


@cache
def _written(size: int) -> list[str]:
    """Each id followed by a comma, then each followed by a bar, then by a semicolon."""
    return [f"{i}{mark}" for mark in ",|;" for i in range(size)]


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items that are repeated ``counts`` times: the item of each copy, and the copy's place among its item's."""
    item = np.repeat(np.arange(len(counts)), counts)
    return item, np.arange(len(item)) - (np.cumsum(counts) - counts)[item]


def _flat(ids: Iterable[list[int]], n: int) -> np.ndarray:
    return np.fromiter(chain.from_iterable(ids), np.int64, n)


@dataclass
class Aligned:
    """Distinct words with their counts, written groups, and pairs of linked ids (those of word i from ``starts[i]`` on)."""

    usable: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    starts: np.ndarray
    a: np.ndarray
    b: np.ndarray
    times: np.ndarray


def align_words(words: list[str], first: ByteLevel, second: Pieces) -> Aligned:
    """Align the two tokenizers on each word with the space before it.

    All words are laid end to end, so that places where tokens of both end cut
    them into groups in one pass. A word whose bytes a tokenizer does not give back
    is not usable and has no tokens.
    """
    a, b, usable = [], [], []
    for at in range(0, len(words), ENCODED_AT_ONCE):
        part = words[at : at + ENCODED_AT_ONCE]
        for word, x, y in zip(part, first.encode(part), second.encode(part)):
            text = b" " + word.encode()
            same = b"".join([first.bytes[i] for i in x]) == text == b"".join([second.bytes[i] for i in y])
            usable.append(same)
            a.append(x if same else [])
            b.append(y if same else [])
    n_a, n_b = (np.fromiter(map(len, side), np.int64, len(words)) for side in (a, b))
    id_a, id_b = _flat(a, n_a.sum()), _flat(b, n_b.sum())
    del a, b
    ends_a, ends_b = (np.cumsum(np.fromiter(map(len, t.bytes), np.int64)[i]) for t, i in ((first, id_a), (second, id_b)))
    meet = np.searchsorted(ends_b, ends_a)
    closes_a = ends_b[meet] == ends_a if len(ends_a) else np.zeros(0, bool)
    closes_b = np.zeros(len(id_b), bool)
    closes_b[meet[closes_a]] = True
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    size_a, size_b = np.bincount(group_a), np.bincount(group_b)
    word_of = np.repeat(np.arange(len(words)), n_a)[closes_a]

    # Tokens in the order in which groups are written: those of the first tokenizer, a bar, those of the second.
    ids = max(len(first.bytes), len(second.bytes))
    order = np.empty(len(id_a) + len(id_b), np.int64)
    order[np.arange(len(id_a)) + (np.cumsum(size_b) - size_b)[group_a]] = id_a + closes_a * ids
    order[np.arange(len(id_b)) + np.cumsum(size_a)[group_b]] = id_b + closes_b * 2 * ids
    written = list(map(_written(ids).__getitem__, order.tolist()))
    cuts = np.cumsum(n_a + n_b).tolist()
    groups = ["".join(written[i:j]) for i, j in zip([0, *cuts], cuts)]

    # Within a group, each distinct id of one side is linked with each of the other.
    key_a, times_a = np.unique(group_a * ids + id_a, return_counts=True)
    key_b, times_b = np.unique(group_b * ids + id_b, return_counts=True)
    distinct_b = np.bincount(key_b // ids, minlength=len(size_b))
    left, place = _spread(distinct_b[key_a // ids])
    right = (np.cumsum(distinct_b) - distinct_b)[key_a[left] // ids] + place
    links = np.bincount(word_of[key_a[left] // ids], minlength=len(words))
    return Aligned(
        np.array(usable, bool),
        n_a,
        n_b,
        np.bincount(word_of, minlength=len(words)),
        np.bincount(word_of, size_a * size_b, len(words)).astype(np.int64),
        groups,
        np.append(0, np.cumsum(links)),
        key_a[left] % ids,
        key_b[right] % ids,
        times_a[left] * times_b[right],
    )


def pack_planes(row: np.ndarray, place: np.ndarray, times: np.ndarray, size: int) -> tuple[np.ndarray, pa.ListArray]:
    """Documents of each row, and its bitmaps: that of digit d holds the places whose ``times`` has the binary digit d.

    ``row`` ascends, and ``place`` within it; places lie below ``size``. A bitmap that would be longer than its places
    at two bytes each is stored as these.
    """
    rows = row[-1] + 1
    digits = int(times.max()).bit_length()
    chosen = [np.flatnonzero(times >> d & 1) for d in range(digits)]
    plane = np.concatenate([row[c] * digits + d for d, c in enumerate(chosen)])
    order = np.argsort(plane, kind="stable")
    plane, place = plane[order], place[np.concatenate(chosen)][order]
    count = np.bincount(plane, minlength=rows * digits)
    whole = -(-size // 16)  # a bitmap's length in units of two bytes
    dense = count >= whole
    length = np.where(dense, whole, count)
    start = np.cumsum(length) - length
    data = np.zeros(length.sum(), np.uint16)
    at = np.arange(len(plane)) - (np.cumsum(count) - count)[plane]
    few = ~dense[plane]
    data[start[plane[few]] + at[few]] = place[few]
    many = np.flatnonzero(dense)
    for some in np.array_split(many, len(many) * whole // (1 << 20) + 1):
        bits = np.zeros((len(some), whole * 16), bool)
        inside = np.isin(plane, some) if len(some) else np.zeros(len(plane), bool)
        bits[np.searchsorted(some, plane[inside]), place[inside]] = True
        data[(start[some][:, None] + np.arange(whole)).ravel()] = np.packbits(bits, axis=1).view(np.uint16).ravel()
    # The last digits of a row are often unset by all its documents; such bitmaps are left out.
    used = np.where(count.reshape(rows, digits) > 0, np.arange(1, digits + 1), 0).max(axis=1)
    kept = (np.arange(digits) < used[:, None]).ravel()
    ends = np.append(0, np.cumsum(2 * length[kept])).astype(np.int32)
    bitmaps = pa.Array.from_buffers(pa.binary(), int(kept.sum()), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return np.bincount(row), pa.ListArray.from_arrays(np.append(0, np.cumsum(used)).astype(np.int32), bitmaps)


def unpack_planes(planes: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, place, times) of what ``pack_planes`` packed; a place comes once for each of its binary digits."""
    flat = planes.flatten()
    row, digit = _spread(planes.value_lengths().to_numpy())
    ends = np.frombuffer(flat.buffers()[1], np.int32)[flat.offset : flat.offset + len(flat) + 1] // 2
    data = np.frombuffer(flat.buffers()[2], np.uint16, ends[-1]) if len(flat) else np.zeros(0, np.uint16)
    whole = -(-size // 16)
    length = np.diff(ends)
    sparse, dense = np.flatnonzero(length < whole), np.flatnonzero(length == whole)
    item, at = _spread(length[sparse])
    found = [(sparse[item], data[ends[sparse][item] + at])]
    for some in np.array_split(dense, len(dense) * whole // (1 << 20) + 1):
        words = data[(ends[some][:, None] + np.arange(whole)).ravel()].reshape(len(some), whole)
        item, place = np.nonzero(np.unpackbits(words.view(np.uint8), axis=1)) if len(some) else (some, some)
        found.append((some[item], place))
    plane, place = (np.concatenate(x).astype(np.int64) for x in zip(*found))
    return row[plane], place, 1 << digit[plane]


def _columns(schema: pa.Schema, values: dict) -> pa.RecordBatch:
    n = len(next(iter(values.values())))
    return pa.RecordBatch.from_arrays([pa.array(values[f.name], f.type) if f.name in values else pa.nulls(n, f.type) for f in schema], schema=schema)


def index_block(
    numbers: np.ndarray, texts: list[str | None], first: ByteLevel, second: Pieces, keep: bool
) -> tuple[dict, dict]:
    """Columns for the documents of a block, and for the pairs of ids that the block links."""
    table: dict[str, int] = {}
    number = table.setdefault
    words = [np.array([number(w, len(table)) for w in WORD_START.split(t)] if t else [], np.int64) for t in texts]
    aligned = align_words(list(table), first, second)
    words = [w if aligned.usable[w].all() else w[:0] for w in words]
    groups = ["".join([aligned.groups[i] for i in w.tolist()])[:-1] for w in words]
    if not keep:
        groups = [g and hashlib.sha256(g.encode()).hexdigest() for g in groups]
    doc, word = np.repeat(np.arange(len(words)), list(map(len, words))), np.concatenate(words)
    sums = {c: np.bincount(doc, getattr(aligned, c)[word], len(words)).astype(np.int64) for c in ("n_a", "n_b", "n_groups", "n_links")}
    documents = {"number": numbers, "groups": groups, **sums}
    if not len(word):
        return documents, {}
    code, pair = np.unique(aligned.a << 32 | aligned.b, return_inverse=True)
    held, often = np.unique(doc * len(table) + word, return_counts=True)
    doc, word = held // len(table), held % len(table)
    item, at = _spread(np.diff(aligned.starts)[word])
    at += aligned.starts[word][item]
    key, times = pair[at] * len(words) + doc[item], aligned.times[at] * often[item]
    order = np.argsort(key, kind="stable")
    key = key[order]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    times, key = np.add.reduceat(times[order], starts), key[starts]
    linked, row = np.unique(key // len(words), return_inverse=True)
    holders, planes = pack_planes(row, key % len(words), times, len(words))
    ids = {"a": code[linked] >> 32, "b": code[linked] & 0xFFFFFFFF}
    block = {"first": np.full(len(linked), numbers[0]), "size": np.full(len(linked), len(words))}
    return documents, {**block, **ids, "documents": holders, "planes": planes}


def _index(batches: Iterator[pa.RecordBatch], schema: pa.Schema, first: str, second: str, keep: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        numbers, texts = batch.column("number").to_numpy(), batch.column("text")
        size = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
        block = np.cumsum(size) // BLOCK_BYTES + np.arange(len(size)) // BLOCK_DOCUMENTS * len(size)
        for at in np.split(np.arange(len(size)), np.flatnonzero(np.diff(block)) + 1):
            if len(at):
                part = texts.slice(at[0], len(at)).to_pylist()
                documents, pairs = index_block(numbers[at], part, byte_level(first), pieces(second), keep)
                yield _columns(schema, documents | {"id": batch.column("id").slice(at[0], len(at))})
                if pairs:
                    yield _columns(schema, pairs)


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what the pairs of each block give its documents; a block's rows come one after another."""
    block, total = None, None

    def done() -> Iterator[pa.RecordBatch]:
        if block is not None:
            yield _columns(SCORES, {"number": block + np.arange(len(total[0])), "count_sum": total[0], "n_best": total[1]})

    for batch in batches:
        first, size, count, best = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("first", "size", "count", "best"))
        for at in np.split(np.arange(len(first)), np.flatnonzero(np.diff(first)) + 1) if len(first) else ():
            if first[at[0]] != block:
                yield from done()
                block, total = first[at[0]], np.zeros((2, size[at[0]]), np.int64)
            row, place, times = unpack_planes(batch.column("planes").slice(at[0], len(at)), size[at[0]])
            for i, value in enumerate((count, best)):
                total[i] += np.bincount(place, value[at][row] * times, size[at[0]]).astype(np.int64)
    yield from done()


def align_tokenizers(docs: DataFrame, first: str, second: str, text: str = "text", doc_id: str = "doc_id", keep_groups: bool = False) -> DataFrame:
    """Align a byte-level BPE (a tokenizers file) with a SentencePiece model on each whole text.

    Both encode the text with a space before it. Places where a token of each
    ends cut the text into groups, and every token of one is linked with every
    token of the other in its group. A link counts as many documents as link its
    two ids anywhere. Returns for each row doc_id and

    * n_a, n_b, n_groups, n_links: tokens of each, groups and links;
    * groups: SHA-256 of the groups written ``a1,a2|b1;a3|b2,b3``, or these themselves with ``keep_groups``;
    * n_best: links whose count is the highest of their first id in all documents;
    * count_sum: the counts of all links together.

    A text that is null or empty, or that one of the tokenizers does not give
    back byte by byte, has no tokens: zeros and empty groups. Rows that repeat an
    id count as documents of their own. Both files must be readable by every executor.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.monotonically_increasing_id().alias("number"), docs[text].alias("text"))
    schema = StructType([rows.schema["id"], *StructType.fromDDL(INDEX_SQL)])
    arrow = to_arrow_schema(schema)
    # Numbers differ between two reads of a table, so documents and index are made in one pass and stored.
    index = stored(rows.mapInArrow(lambda batches: _index(batches, arrow, first, second, keep_groups), schema), "alignment")
    pairs = index.where("a IS NOT NULL").select("first", "size", "a", "b", "documents", "planes")
    # No document lies in two blocks, so a pair's bitmaps have as many bits together as apart.
    counts = pairs.groupBy("a", "b").agg(F.sum("documents").alias("count"))
    highest = F.max("count").over(Window.partitionBy("a"))
    counts = stored(counts.withColumn("best", (F.col("count") == highest).cast("long")), "pair-counts")
    # Both sides grow with the texts, so both are shuffled, at every size.
    counted = pairs.join(counts.hint("merge"), ["a", "b"]).select("first", "size", "planes", "count", "best")
    scores = counted.repartition("first").sortWithinPartitions("first").mapInArrow(_score, SCORES_SQL)
    documents = index.where("number IS NOT NULL").select("id", "number", "n_a", "n_b", "n_groups", "n_links", "groups")
    return documents.join(scores, "number", "left").select(
        F.col("id").alias(doc_id),
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups",
    )
