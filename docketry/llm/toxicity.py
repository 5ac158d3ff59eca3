"""Score toxicity with a linear model on character n-grams scaled by naive Bayes log-count ratios.

This is the NB-scaled classifier of Wang and Manning, "Baselines and Bigrams" (ACL 2012), with the
logistic loss. Each feature is an n-gram's damped count multiplied by its log-count ratio, so
individually discriminative n-grams are regularised less. Character n-grams need no word list, are
language-independent, and are robust to inflection and most deliberate misspellings.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    log,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from docketry.llm.arrays import sigmoid
from docketry.llm.labels import get_labelled_texts
from docketry.llm.workers import (
    decoded,
    apply_text_udf,
    prepare_workers,
    clear_stale_stage_caches,
)
from docketry.session import materialize_as_table

_SHORTEST, _LONGEST = 3, 8
_BUCKET_BITS = 23
_MIX = np.uint32(0x9E3779B1)

# Number of n-grams in a text of a few hundred words. Counts in longer texts are down-weighted.
_TYPICAL_NGRAM_COUNT = 8000

# An n-gram qualifies as a feature if its log-count ratio exceeds this by two standard errors.
_MIN_LOG_COUNT_RATIO = 0.5

# Per-n-gram aggregates: damped counts for each class, and document frequency in toxic texts.
_MEASURES = ("clean", "toxic", "toxic_texts")
_BUCKET_BATCH_SIZE = 1 << 18

# Type tag for sparse vectors in Spark's serialised VectorUDT format.
_SPARSE = 0

_SEPARATORS = (string.punctuation + string.whitespace).encode()
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over sorted, hashed ``ngrams``. Weights are log-odds per unit damped count."""

    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        dot_products = [
            self.weights[indices] @ counts
            for indices, counts in _count_ngrams(self.ngrams, texts)
        ]
        return sigmoid(np.array(dot_products) + self.intercept)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_features: int = 20_000,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Fit a model that predicts ``toxic`` in ``labels`` (1 for toxic) from ``text`` in ``docs``.

    Uses up to roughly ``max_examples`` labels and the ``max_features`` n-grams most confidently
    associated with toxicity. Null and conflicting labels are ignored, and texts are deduplicated.
    The model always scores 0 if no examples are toxic, and 1 if all of them are.
    """
    examples = materialize_as_table(
        get_labelled_texts(docs, labels, "toxic", max_examples).distinct()
    )
    num_toxic, num_examples = examples.agg(
        count_if(col("label") == 1), count("*")
    ).first()
    empty_features = np.empty(0, np.uint32), np.empty(0)
    if num_toxic in (0, num_examples):
        return ToxicityModel(
            *empty_features, intercept=np.inf if num_toxic else -np.inf
        )
    ngrams, ratios = _log_count_ratios(
        examples, num_toxic, num_examples - num_toxic, max_features
    )
    if not len(ngrams):
        return ToxicityModel(
            *empty_features, intercept=np.log(num_toxic / (num_examples - num_toxic))
        )

    def vectorize(texts: list[bytes]) -> list[dict]:
        return [
            {
                "type": _SPARSE,
                "size": len(ngrams),
                "indices": indices,
                "values": ratios[indices] * counts,
            }
            for indices, counts in _count_ngrams(ngrams, texts)
        ]

    features = apply_text_udf(examples, vectorize, VectorUDT()).alias("features")
    train_df = materialize_as_table(examples.select("label", features))
    lr_model = LogisticRegression(
        regParam=penalty / num_examples,
        elasticNetParam=0.9,
        standardization=False,
        maxIter=100,
        tol=1e-5,
    ).fit(train_df)
    weights = lr_model.coefficients.toArray() * ratios
    return ToxicityModel(
        ngrams[weights != 0], weights[weights != 0], lr_model.intercept
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score`` with the probability that each row's full ``text`` is toxic.

    Null text is scored as an empty string. All rows and other columns are preserved.
    """
    return docs.withColumn("score", apply_text_udf(docs, model.score, "double"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return docs.filter(apply_text_udf(docs, model.score, "double") < threshold)


def hashed_ngrams(text: bytes) -> np.ndarray:
    """Return the hash bucket of every character n-gram in each case-folded, space-padded word."""
    padded = f" {decoded(text.translate(_SEPARATORS_TO_SPACES)).casefold()} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    is_word_char = code_points != ord(" ")
    hashes = (code_points[:-1] * _MIX + code_points[1:]) * _MIX
    is_within_word = np.ones(len(hashes), bool)
    ngram_hashes = []
    for size in range(_SHORTEST, _LONGEST + 1):
        hashes = (hashes[:-1] + code_points[size - 1 :]) * _MIX
        is_within_word = is_within_word[:-1] & is_word_char[size - 2 : -1]
        ngram_hashes.append(hashes[is_within_word])
    return np.concatenate(ngram_hashes) >> (32 - _BUCKET_BITS)


def _damp_counts(
    buckets: np.ndarray, total_ngrams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct buckets and their damped (length-normalised, log-scaled) counts.

    Damping discounts isolated matches in long texts and gives repeats diminishing weight. Counts
    are rounded up to multiples of 1/16 so that their sums are exact in any order.
    """
    buckets, counts = np.unique(buckets, return_counts=True)
    damped = np.log2(1 + counts / np.sqrt(0.5 + total_ngrams / _TYPICAL_NGRAM_COUNT))
    return buckets, np.ceil(16 * damped) / 16


def _count_ngrams(
    ngrams: np.ndarray, texts: list[bytes]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, yield the indices of its matches in ``ngrams`` and their damped counts."""
    is_feature = np.zeros(1 << _BUCKET_BITS, bool)
    is_feature[ngrams] = True
    for buckets in map(hashed_ngrams, texts):
        matched_buckets, counts = _damp_counts(
            buckets[is_feature[buckets]], len(buckets)
        )
        yield np.searchsorted(ngrams, matched_buckets).astype(np.int32), counts


def _log_count_ratios(
    examples: DataFrame, num_toxic: int, num_clean: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top n-grams by the lower confidence bound of their log-count ratio.

    Returns the n-grams, sorted by hash bucket, and their ratios.
    """
    prepare_workers(examples.sparkSession)
    # Smooth in proportion to class size so that an unseen n-gram has a log-count ratio of 0.
    prior = 2 / (num_toxic + num_clean)
    measures = when(col("label") == 1, lit(["toxic", "toxic_texts"]))
    measure = explode(measures.otherwise(lit(["clean"]))).alias("measure")
    counts = (
        examples.select(col("text").cast("binary"), measure)
        .sortWithinPartitions("measure")
        .mapInArrow(
            _sum_counts, "ngram int, clean float, toxic float, toxic_texts float"
        )
        .groupBy("ngram")
        .agg(
            (F.sum("clean") + prior * num_clean).alias("clean"),
            (F.sum("toxic") + prior * num_toxic).alias("toxic"),
            F.sum("toxic_texts").alias("toxic_texts"),
        )
    )
    ratio = log(col("toxic") / num_toxic) - log(col("clean") / num_clean)
    lower_bound = ratio - 2 * sqrt(try_divide(lit(1), "toxic_texts") + 1 / col("clean"))
    candidates = counts.filter(
        (col("toxic_texts") > 1) & (lower_bound > _MIN_LOG_COUNT_RATIO)
    )
    top_ngrams = candidates.orderBy(lower_bound.desc(), "ngram").limit(max_features)
    # Aggregate into one list so the per-partition top-k is merged on an executor, not the driver.
    (pairs,) = top_ngrams.agg(sort_array(collect_list(array("ngram", ratio)))).first()
    selected = np.reshape(pairs, (-1, 2))
    return selected[:, 0].astype(np.uint32), selected[:, 1]


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial sums per n-gram, reusing one buffer for each measure in turn."""
    clear_stale_stage_caches()
    rows = (row for batch in batches for row in batch.to_pylist())
    sums = np.empty(1 << _BUCKET_BITS, np.float32)
    for measure, group in groupby(rows, itemgetter("measure")):
        sums.fill(0)
        for row in group:
            buckets = hashed_ngrams(row["text"])
            distinct_buckets, counts = _damp_counts(buckets, len(buckets))
            sums[distinct_buckets] += 1 if measure == "toxic_texts" else counts
        for start in range(0, len(sums), _BUCKET_BATCH_SIZE):
            nonzero_buckets = start + np.flatnonzero(
                sums[start : start + _BUCKET_BATCH_SIZE] > 0
            )
            measure_columns = {
                name: sums[nonzero_buckets] * (name == measure) for name in _MEASURES
            }
            yield pa.record_batch(
                {"ngram": nonzero_buckets.astype(np.int32), **measure_columns}
            )
