"""Build training examples from a table of labels."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, pmod, xxhash64

from docketry.distributed.skew import skew_join
from docketry.functions.columns import is_true, or_default


class HoldOut(NamedTuple):
    """A holdout split: the documents where ``crc32(str(doc_id)) % folds == fold``."""

    fold: int
    folds: int

    def holds(self) -> Column:
        """Return whether a row's ``doc_id`` is in the holdout split. Null ids never are."""
        return is_true(crc32(col("doc_id").cast("string")) % self.folds == self.fold)


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary ``label`` (0 or 1) per ``doc_id``.

    Null ids, null or non-binary labels, and documents with conflicting labels are dropped.
    """
    label = col(label_col).cast("int")
    return (
        labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(col("label") == col("highest"))
        .drop("highest")
    )


def get_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return the ``text`` and ``label`` of the labelled documents.

    If there are more than ``max_examples`` labels, roughly that many are sampled by id hash.
    """
    is_sampled = pmod(xxhash64("doc_id"), lit(max(1, labels.count()))) < max_examples
    texts = docs.select("doc_id", or_default("text", "").alias("text"))
    sampled_labels = get_consistent_labels(labels.filter(is_sampled), label_col)
    return skew_join(texts, sampled_labels, ["doc_id"], "inner", spread_by="text").drop(
        "doc_id"
    )
