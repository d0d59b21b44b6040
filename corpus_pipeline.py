"""Prepares a text corpus for training: from raw documents to piece ids.

Each stage takes what the one before it kept.  Between stages the documents are
written as Parquet and read again, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetreport.llm import decontamination, language_id, piece_transducer, secret_scan, simhash_anchors
from fleetreport.llm.identity import told_apart
from fleetreport.llm.queries import PIECE_MODEL, tokenizer_file
from fleetreport.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language can't be told: null texts and texts without a letter."""
    found = language_id.identify_languages(docs, language_id.train(docs))
    return found.where(found["lang_pred"] != language_id.UNDETERMINED).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the least id if all have their own.

    Documents without an id, and different texts with one id, are told apart by their texts.
    """
    rows = told_apart(docs)
    groups = simhash_anchors.near_duplicates(rows.select("doc_id", "text"), shingle_words=3, max_distance=3)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return rows.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    rows = told_apart(docs)
    leaks = decontamination.leaked_items(rows.select("doc_id", "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return rows.join(stored(leaks.select("doc_id").distinct(), "leaked-documents"), "doc_id", "left_anti").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks credentials in the texts; every document stays, with its new length."""
    secrets = stored(secret_scan.find_secrets(docs), "secrets")
    masked = secret_scan.mask_secrets(docs, secrets)
    return masked.selectExpr(*[f"cast(length(text) as long) as {c}" if c == "n_chars" else c for c in docs.columns])


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document."""
    return piece_transducer.encode_documents(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
