"""SentencePiece ids of whole texts, and texts back from ids."""

from __future__ import annotations

import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

# Spaces become this marker, and one more stands before the text.
MARKER = "▁"

# A worker that remembers more distinct chunks than this starts its table anew (about 200 bytes each).
TABLE_CHUNKS = 1_000_000


@cache
def processor(model: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model)


class ChunkTable(dict):
    """Packed ids of each distinct marked word, segmented once, when first met.

    A chunk is a run of markers with the characters up to the next marker; its
    key lacks the first marker. No piece of the model may hold a marker after
    another character, so merging never crosses from one chunk to the next, and
    a text's ids are its chunks' ids in order.
    """

    def __init__(self, model: str):
        self.encode = processor(model).encode
        pieces = map(processor(model).id_to_piece, range(processor(model).get_piece_size()))
        if any(MARKER in p.lstrip(MARKER) or ("\n" in p and len(p) > 1) for p in pieces):
            raise ValueError("the model has pieces that cross white space or line breaks")
        self.start = len(self.encode("\n"))

    def __missing__(self, key: str) -> bytes:
        # After a line break the model puts no marker of its own before the chunk.
        ids = self[key] = array("i", self.encode("\n " + key)[self.start :]).tobytes()
        return ids

    def packed(self, text: str) -> bytes:
        if not text:
            return b""
        text = text.replace(MARKER, " ")
        runs = text[0] == " " or "  " in text
        return b"".join(map(self.__getitem__, re.findall(" ( *[^ ]*)", " " + text) if runs else text.split(" ")))


@cache
def _table(model: str) -> ChunkTable:
    return ChunkTable(model)


def _encode(texts: pa.Array, model: str) -> pa.Array:
    table = _table(model)
    if len(table) > TABLE_CHUNKS:
        table.clear()
    ids = [table.packed(t or "") for t in texts.to_pylist()]
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(ids), np.int32))


def _decode(ids: pa.Array, model: str) -> pa.Array:
    decode = processor(model).decode
    return pa.array([decode(x.values.to_numpy().tolist()) if x.is_valid and len(x) else "" for x in ids], pa.string())


def encode_pieces(text: Column, model: str) -> Column:
    """The model's ids for each whole text, without begin or end ids.

    They equal the library's own encoding. Each task keeps a table of the
    distinct marked words that it has met and segments only new ones; texts
    stay where they are and nothing is shuffled. A null or empty text has no
    ids. ``model`` is a path that every executor can open.
    """

    def udf(texts: pa.Array) -> pa.Array:
        return _encode(texts, model)

    return F.arrow_udf(udf, "array<int>")(text)


def decode_pieces(ids: Column, model: str) -> Column:
    """The text that the library decodes from the ids; empty for null or no ids."""

    def udf(ids: pa.Array) -> pa.Array:
        return _decode(ids, model)

    return F.arrow_udf(udf, "string")(ids)


def round_trip(text: Column, model: str) -> Column:
    """Struct of a text's ``ids`` and of the text ``decoded`` from them, as the two functions above give them.

    Each text is encoded once, which asking for both in turn would do twice.
    """

    def udf(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, model)
        return pa.StructArray.from_arrays([ids, _decode(ids, model)], ["ids", "decoded"])

    return F.arrow_udf(udf, "ids array<int>, decoded string")(text)
