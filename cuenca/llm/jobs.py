"""Jobs ``job(spark, data_dir) -> DataFrame`` over the text, page, vector and dialogue tables."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.llm import (
    chat_perspectives,
    decontamination,
    language_profiles,
    license_rules,
    near_duplicates,
    page_content,
    posting_search,
    quality_network,
    secret_ledger,
    subword_pieces,
    target_resampling,
    toxicity_votes,
    vector_codes,
)

# Texts with this probability of good quality or more are predicted to be good.
GOOD_QUALITY = 0.7
# Texts with this probability of being toxic or more are predicted to be toxic.
TOXIC = 0.5
# The file of SentencePiece pieces in the tokenizer folder.
PIECES_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def _fold(n_folds: int, fold: int) -> Column:
    """True for the documents whose id, hashed as text, falls into a fold."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n_folds)) == fold


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in each document, and the licence sentences found there."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", license_rules.licenses_of(F.col("text")).alias("found")).select("doc_id", "found.*")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document from a model trained on the labels outside the held-out fold."""
    docs, held_out = read_table(spark, data_dir, "documents"), _fold(4, 2)
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = quality_network.train_quality(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_network.quality_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat a benchmark passage, with a digest of the items concerned."""
    found = decontamination.find_test_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items",
        "near_items",
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document by kind, as spans and as a digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ledger = secret_ledger.update_ledger(docs)
    hashed = docs.select("doc_id", secret_ledger.content_id(F.col("text")).alias("content"))
    found = secret_ledger.with_findings(hashed, ledger)

    def spans(findings) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secret_findings", lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("secret_findings", lambda f: f["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(spans(base), 256).alias("base_sha256"), spans(F.col("secret_findings")).alias("spans"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document by profiles learned outside the held-out fold."""
    docs, held_out = read_table(spark, data_dir, "documents"), _fold(3, 1)
    profiles = language_profiles.learn_profiles(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language_profiles.language_of(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def load_pieces(tokenizer_dir: str | None = None) -> subword_pieces.Pieces:
    """The SentencePiece vocabulary in a folder, by default the one that TOKENIZER_DIR names."""
    return subword_pieces.Pieces.load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES_FILE))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document, their number, and whether they decode to the same text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = subword_pieces.with_piece_ids(docs, load_pieces(), keep=["doc_id"], checked=True)
    return encoded.withColumn("n_pieces", F.size("piece_ids"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return posting_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of each document; the smallest id of a group is kept, and so is a document without an id."""
    found = near_duplicates.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    text = page_content.main_text(F.col("html"), page_content.train_page_model())
    found = read_table(spark, data_dir, "pages").select("page_id", "url", text.alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def render_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dialogue from the perspective of each participant."""
    return chat_perspectives.render_perspectives(read_table(spark, data_dir, "conversations"))


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the longer documents, drawn by how much their words resemble the benchmark's."""
    drawn = target_resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def code_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte code of each vector, its error, and the error of all vectors with the same label."""
    codes, books = vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"))
    digits = F.array_join(F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    return vector_codes.with_label_error(codes).select(
        "vec_id", digits.alias("code"), "error", "label_error", F.lit(vector_codes.books_digest(books)).alias("codebooks_sha256")
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document from a model trained outside the held-out fold."""
    docs, held_out = read_table(spark, data_dir, "documents"), _fold(5, 0)
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity_votes.train_toxicity(docs.where(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_votes.toxicity_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
