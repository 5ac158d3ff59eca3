"""Predefined jobs, each applying one operator to a full table in a data directory.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as
``<table>.parquet``. The jobs return flat reports, with digests in place of large values, so that
runs are easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, crc32, length, sha2, size

from docketry.llm import (
    embedding_duplicates,
    html_extraction,
    licenses,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    tokenizing,
    toxicity,
)
from docketry.llm.labels import HoldOut
from docketry.llm.shingles import Shingling

QUALITY_HOLD_OUT = HoldOut(fold=2, folds=4)
MIN_QUALITY = 0.7
TOXICITY_HOLD_OUT = HoldOut(fold=0, folds=5)
TOXIC_FROM = 0.5


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def default_tokenizer() -> str:
    """Return the path of the word-level tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the ids and text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return tokenizing.round_trip(docs, tokenizer_file or default_tokenizer()).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, similarity: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents by five-word shingles and flag the ones to keep."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicates(docs, Shingling(similarity))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences, from their full text or a standard notice."""
    report = licenses.license_report(read_corpus_table(spark, data_dir, "documents"))
    return report.withColumn("licenses", array_join("licenses", ","))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and rule results, using cutoffs calibrated per language."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality_rules.apply_quality_rules(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "level",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def train_quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.QualityModel:
    """Train the quality model on the labelled documents, excluding the 25% hold-out set."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality_classifier.fit_quality_model(
        docs, labels.filter(~QUALITY_HOLD_OUT.holds())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, flagging held-out rows for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = quality_classifier.score_quality(
        docs, train_quality_model(spark, data_dir)
    )
    return _select_predictions(scored, QUALITY_HOLD_OUT, MIN_QUALITY)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, without menus, adverts, comments or other boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = html_extraction.extract_main_text(
        pages, html_extraction.fit_block_labeller(pages)
    )
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the 20% hold-out set."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_toxicity_model(docs, labels.filter(~TOXICITY_HOLD_OUT.holds()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, flagging held-out rows for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir))
    return _select_predictions(scored, TOXICITY_HOLD_OUT, TOXIC_FROM)


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
) -> DataFrame:
    """Return each document piece's position in the training sequences, with its checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.split_into_pieces(
        docs, tokenizer_file or default_tokenizer(), capacity
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("tokens")).drop("tokens")
    return packing.place_pieces(
        checksummed, capacity, order=("doc_id", "piece", "ids_crc32")
    )


def embedding_duplicate_groups(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.9
) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it is kept."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return embedding_duplicates.find_embedding_duplicates(embeddings, min_cosine)


def _select_predictions(
    scored: DataFrame, hold_out: HoldOut, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", hold_out.holds().alias("held_out"), "score", predicted
    )
