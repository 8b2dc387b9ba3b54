"""Aligned tokenizers against the libraries' encodings of whole texts. Odd texts are made up."""

import os
import random
from collections import defaultdict

import numpy as np
import sentencepiece
import tokenizers

from patronage.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts):
    """What the operator returns, by encoding whole texts and comparing every link."""
    first = tokenizers.Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    level = alignment.ByteLevel(FILES[0]).bytes

    def piece_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    rows, holders = [], defaultdict(set)
    for n, text in enumerate(texts):
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        whole = (" " + (text or "")).encode()
        if b"".join(level[i] for i in a) != whole or b"".join(map(piece_bytes, b)) != whole:
            a, b = [], []
        ends_a, ends_b = np.cumsum([len(level[i]) for i in a]), np.cumsum([len(piece_bytes(i)) for i in b])
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            k, m = np.searchsorted(ends_a, end) + 1, np.searchsorted(ends_b, end) + 1
            groups.append((a[i:k], b[j:m]))
            i, j = k, m
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        for link in links:
            holders[link].add(n)
        rows.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (x, _), docs in holders.items():
        best[x] = max(best[x], len(docs))
    out = []
    for n_a, n_b, groups, links in rows:
        counts = [len(holders[link]) for link in links]
        n_best = sum(c == best[link[0]] for c, link in zip(counts, links))
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append((n_a, n_b, len(groups), len(links), n_best, sum(counts), written))
    return out


def test_links_equal_those_of_whole_texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    texts = [r.text for r in docs.select("text").collect()]
    rng = random.Random(2)
    parts = ["a", "Word", " ", "  ", "\n", "\t", "é", "ﬁ", "🎉", "\x1c", "\x85", "　", "'s", "12", "345", "...", "<s>", "<|endoftext|>", "<0x0A>", "\r\n"]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(1500)]
    texts += [None, "", " ", "▁", "a▁b", "x" * 20_000, "word " * 20_000, "no " * 3 + "\x00"]
    df = spark.createDataFrame([(i, t, 1, "clash") for i, t in enumerate(texts)], "doc_id long, text string, number int, a string")
    found = alignment.align_tokenizers(df.repartition(3), *FILES, keep_groups=True).orderBy("doc_id").collect()
    want = plain(texts)
    assert len(found) == len(texts)
    for row, expected in zip(found, want):
        assert tuple(row)[1:] == expected, texts[row.doc_id]


def test_repeated_and_null_ids_count_apart(spark):
    df = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same")], "doc_id long, text string")
    found = alignment.align_tokenizers(df, *FILES)
    assert sorted((r.n_links, r.count_sum) for r in found.collect()) == [(1, 3), (2, 5), (2, 5)]
    assert alignment.align_tokenizers(df.limit(0), *FILES).count() == 0


def test_bitmaps_read_back():
    rng = np.random.default_rng(3)
    for size in (1, 15, 16, 1000, 65_536):
        held = np.unique(rng.integers(0, 40 * size, min(60 * size, 400_000)) * rng.integers(0, 2, 1))
        held = np.unique(np.concatenate([held, np.arange(min(size, 5000)), size * np.arange(40)]))
        row, place, times = held // size, held % size, rng.integers(1, 9, len(held))
        documents, planes = alignment.pack_planes(row, place, times, size)
        assert (documents == np.bincount(row)).all()
        for part in (slice(0, 40), slice(7, 30)):
            back = np.zeros((40, size), int)
            r, p, t = alignment.unpack_planes(planes.slice(part.start, part.stop - part.start), size)
            np.add.at(back, (r + part.start, p), t)
            want = np.zeros((40, size), int)
            want[row, place] = times
            assert (back[part] == want[part]).all()
