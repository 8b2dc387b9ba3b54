"""Each stage of the corpus pipeline on odd rows, an empty table and columns with clashing names. Odd rows are made up."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
CLASHES = ("hash", "id", "size", "copies", "component_id", "fingerprint", "line", "target")


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.read.parquet(f"{FOLDER}/documents.parquet").drop("n_chars")
    odd = [(9001, None, None, None), (9002, "", "en", "web"), (9003, "12 ½", "en", None), (9004, "word " * 20_000, "en", "web"), (9004, None, "de", "x")]
    rows = rows.select("doc_id", "text", "lang", "source").union(spark.createDataFrame(odd, "doc_id long, text string, lang string, source string"))
    return rows.withColumns({c: F.lit("clash") for c in CLASHES})


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=lambda x: x if isinstance(x, str) else "")
def test_stage(spark, docs, name, stage):
    for rows in (docs, docs.limit(0)):
        found = stage(spark, rows, FOLDER)
        added = ["token_ids"] if name == corpus_pipeline.STAGES[-1][0] else []
        assert found.columns == [*docs.columns, *added]
        kept = found.select("doc_id", "text", "hash").collect()
        assert {r.hash for r in kept} <= {"clash"} and bool(kept) == (rows is docs)
        ids = {r.doc_id for r in kept}
        if rows is docs and name == "language identification":
            assert not ids & {9001, 9002, 9003} and 9004 in ids
        if rows is docs and name in ("line dedup", "token ids"):
            assert len(kept) == docs.count()


def test_stages_follow_one_another(spark):
    found = corpus_pipeline.run(spark, FOLDER)
    source = spark.read.parquet(f"{FOLDER}/documents.parquet")
    assert found.columns == [*source.columns, "token_ids"]
    assert found.where("size(token_ids) = 0 AND text <> ''").count() == 0
    assert found.where("n_chars <> length(text)").count() == 0
    assert 0 < found.select("doc_id").distinct().count() < source.count()
