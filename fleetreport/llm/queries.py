"""Jobs on a text corpus, each taking a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetreport.llm import (
    bit_sliced_search,
    contour_whitening,
    decontamination,
    language_id,
    piece_transducer,
    preference_chat,
    secret_scan,
    simhash_anchors,
    toxicity,
    url_rules,
    vector_graph,
)
from fleetreport.llm.samples import held_out

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 2048
# Addresses that are always allowed or blocked.
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the share of the item that a document holds."""
    return decontamination.leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of credentials in documents."""
    return secret_scan.find_secrets(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links among embeddings, and the one of each linked group that stays."""
    return vector_graph.link_vectors(_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, and whether its own label was kept from the training."""
    docs = _table(spark, folder, "documents")
    found = language_id.identify_languages(docs.select("doc_id", "text"), language_id.train(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is abusive, and whether its own label was kept from the training."""
    docs = _table(spark, folder, "documents")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed; those that a given rule decides are the examples to learn from."""
    pages = _table(spark, folder, "pages")
    return url_rules.judge_urls(pages, url_rules.labels_from_rules(pages, URL_RULES), URL_RULES)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of each document and the group of near duplicates that it belongs to."""
    return simhash_anchors.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_distance=3)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of each document, and the text that they decode to."""
    model = tokenizer_file(PIECE_MODEL)
    return piece_transducer.decode_documents(piece_transducer.encode_documents(_table(spark, folder, "documents"), model), model)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return bit_sliced_search.top_matches(vectors, vectors.where("vec_id % 50 = 0"), 5)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings along the eight directions of most variance, with equal variance in each."""
    return contour_whitening.whiten(_table(spark, folder, "embeddings"))
