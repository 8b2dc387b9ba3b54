"""Line dedup against a brute-force version on small made-up rows."""

import random

from patronage.llm.lines import drop_repeated_lines


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :]


def plain(rows, least):
    seen, out = [], {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        if text is None:
            continue
        kept = []
        for line in text.split("\n"):
            long = len(line.strip(" ")) >= least
            if not long and not any(c.isalpha() for c in line):
                kept.append(line)
                continue
            if not any(line == s or long and len(s.strip(" ")) >= least and one_edit(line, s) for s in seen):
                kept.append(line)
            seen.append(line)
        out[doc_id] = "\n".join(kept)
    return out


def test_same_lines_as_brute_force(spark):
    rng = random.Random(5)
    base = ["".join(rng.choice("ab é🎉") for _ in range(rng.randint(6, 30))) for _ in range(8)]

    def line():
        s = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            at = rng.randrange(len(s))
            s[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "ü"])
        return "".join(s)

    rows = [(i, "\n".join(line() for _ in range(rng.randint(1, 9)))) for i in range(40)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "x\n" * 3), (None, base[0] + "\n" + "q" * 40), (104, "long " * 30_000)]
    expected = plain(rows, 6)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, hash string").repartition(5)
    found = drop_repeated_lines(docs, min_chars=6)
    assert found.columns == docs.columns
    assert {r.doc_id: r.text for r in found.collect()} == expected | {100: None}


def test_short_lines_go_only_if_equal(spark):
    docs = spark.createDataFrame([(1, "By To.\n\n- \nBy To.\nBy Jo.\n- "), (2, "é\nBy To.\n\n7\n7\né")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == {1: "By To.\n\n- \nBy Jo.\n- ", 2: "é\n\n7\n7"}


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a line that repeats here"), (1, "a line that repeats here")], "doc_id long, text string")
    assert [r.text for r in drop_repeated_lines(docs).collect()] == ["a line that repeats here"] * 2
    assert drop_repeated_lines(docs.limit(0)).count() == 0
