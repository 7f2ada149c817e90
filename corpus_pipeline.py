"""Turn a folder's ``documents`` into deduplicated, clean, encoded training text.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written as
Parquet and read again as the next stage's ``docs``. All stages but the last return the
columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.llm import decontamination, language_profiles, near_duplicates, secret_ledger, subword_pieces
from cuenca.llm.jobs import load_pieces, read_table
from cuenca.sources.workspace import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that share no n-gram with any language; correct ``lang``.

    Profiles come from the documents' own ``lang`` labels, whose few errors a profile absorbs.
    """
    profiles = language_profiles.learn_profiles(docs.select("doc_id", "text", "lang"))
    found = docs.select(F.struct("*").alias("doc"), language_profiles.language_of(F.col("text"), profiles).alias("found"))
    return found.where("found.score > 0").select(F.col("doc").withField("lang", F.col("found.lang")).alias("doc")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id. Documents without an id stay."""
    groups = near_duplicates.group_near_duplicates(docs)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, known by their text since an id may be missing."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = decontamination.find_test_passages(texts, read_table(spark, data_dir, "benchmark"))
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias("hit"))
    return docs.join(hit, F.xxhash64(docs["text"]) == hit["hit"], "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark; every document stays."""
    ledger = secret_ledger.update_ledger(docs)
    found = secret_ledger.with_findings(docs, ledger)
    text = secret_ledger.masked(F.col("text"), F.col("secret_findings"))
    masked = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.size("secret_findings") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return masked.select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the SentencePiece ids of every text and their number, in place of any columns ``piece_ids`` and ``n_pieces``."""
    return subword_pieces.with_piece_ids(docs, load_pieces()).withColumn("n_pieces", F.size("piece_ids"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``, each written to the shared work folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), "corpus", name.replace(" ", "_"))
    return docs
