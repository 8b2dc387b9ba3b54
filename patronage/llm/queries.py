"""The text, vector, page and chat jobs over a folder of tables.

Each takes a session and the folder and returns its operator's rows, with
digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import alignment, chats, embeddings, language, lines, mixing, personal, pieces, runs, secret_scan, simhash, top_k, url_rules
from patronage.sources.files import source_table

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near duplicates."""
    groups = simhash.simhash_groups(source_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", "fingerprint", "component_id")


def piece_tokens(spark: SparkSession, sf_dir: str, model: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    model = model or default_model()
    docs = source_table(spark, sf_dir, "documents")
    ids = docs.select("doc_id", pieces.round_trip(docs.text, model).alias("t")).select("doc_id", "t.*")
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that a mix of the sources by weight takes from each document."""
    mixed = mixing.mix_sources(source_table(spark, sf_dir, "documents"))
    taken = (F.col("copies") * F.col("size")).cast("long").alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)


def chat_digests(turns: DataFrame) -> DataFrame:
    """What formatted conversations give back when read: their turns and the text to train on."""
    read = chats.format_chats(turns).withColumn("parsed", chats.parse_chat(F.col("formatted")))
    said = F.transform("parsed", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    loss = chats.trained_text(F.col("parsed"))
    return read.select(
        "conv_id",
        F.size("parsed").cast("long").alias("n_turns"),
        _sha256(F.array_join(said, "")).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        _sha256(loss).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and places of the personal data in each document."""
    found = personal.find_personal(source_table(spark, sf_dir, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("personal", lambda s: s.kind.isin(*kinds))

    counts = (F.size(of(k)).cast("long").alias(f"n_{k}") for k in personal.KINDS)
    return found.select(
        "doc_id", *counts, _sha256(_listed(of(*personal.KINDS))).alias("base_sha256"), _listed(F.col("personal")).alias("spans")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rule that decides on each page's url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_rules.judge_urls(source_table(spark, sf_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def distinct_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document without the lines that repeat an earlier one."""
    return lines.drop_repeated_lines(source_table(spark, sf_dir, "documents")).select("doc_id", "text")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the labelled documents, by hash of their id."""
    docs = source_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    dictionaries = language.learn_dictionaries(docs.where(~held_out))
    judged = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), language.identify_language(docs.text, dictionaries).alias("j"))
    return judged.select("doc_id", "held_out", F.col("j.lang").alias("lang_pred"), F.col("j.score").alias("score"))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector's near duplicates of the same label, and whether it is the one to keep."""
    return embeddings.near_duplicate_vectors(source_table(spark, sf_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, sf_dir: str, every: int = 100) -> DataFrame:
    """The ten vectors with the highest inner product, for each vector whose id ``every`` divides."""
    vectors = source_table(spark, sf_dir, "embeddings")
    return top_k.top_k(vectors, vectors.where(F.col("vec_id") % every == 0))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's runs of repeated words: their number, the one that repeats most often, and digests."""
    found = runs.find_runs(docs.select("doc_id", "text"))
    ranked = F.transform("runs", lambda r: F.struct(-r.length / r.period, r.start, r.period, r.length))
    best = F.array_min(ranked)
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best.start.alias("start"),
        best.length.alias("length"),
        best.period.alias("period"),
        F.floor(1000 * best.length / best.period).alias("exponent_milli"),
        _sha256(F.array_join(listed, "")).alias("runs_sha256"),
        _sha256(runs.collapse_runs("text")).alias("collapsed_sha256"),
    )


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and places of the secrets in each document, judged by what the documents' own strings look like."""
    docs = source_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.learn_characters(secret_scan.labelled_strings(docs)))

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s.kind.isin(*kinds))

    base = secret_scan.KINDS[:3]
    counts = (F.size(of(k)).cast("long").alias(f"n_{k}") for k in base)
    return found.select("doc_id", *counts, _sha256(_listed(of(*base))).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def aligned_tokens(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer align on each document, with digests of the groups."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    first, second = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = alignment.align_tokenizers(source_table(spark, sf_dir, "documents"), first, second)
    return found.withColumnRenamed("groups", "groups_sha256")
