"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the data directory, from
which the two classifiers load their labelled examples. All stages but the last preserve the input
columns. See the docstring of each stage's operator for how it handles null and empty texts,
duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from docketry.llm import queries
from docketry.llm.near_duplicates import drop_near_duplicates
from docketry.llm.packing import split_into_pieces, place_pieces
from docketry.llm.quality_classifier import drop_low_quality
from docketry.llm.secret_scan import frequent_words, redact_secrets
from docketry.llm.shingles import Shingling
from docketry.llm.toxicity import drop_toxic
from docketry.session import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity probability of at least 0.5."""
    return drop_toxic(
        docs, queries.train_toxicity_model(spark, sf_dir), queries.TOXIC_FROM
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose predicted quality score is below the threshold."""
    return drop_low_quality(
        docs, queries.train_quality_model(spark, sf_dir), queries.MIN_QUALITY
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, Shingling(similarity=0.8, width=5))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping documents, and recompute ``n_chars`` if present."""
    redacted_df = redact_secrets(docs, frequent_words(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its tokens and position in a 2048-token sequence."""
    pieces_df = split_into_pieces(docs, queries.default_tokenizer())
    checksummed_df = pieces_df.withColumn("ids_crc32", crc32("tokens"))
    return place_pieces(checksummed_df, order=("doc_id", "piece", "ids_crc32"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage writes Parquet to ``<output_dir>/<stage>``, which must not exist yet, and the next
    stage reads it back. ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
