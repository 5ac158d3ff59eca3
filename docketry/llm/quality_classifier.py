"""Score document quality by kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Fitting then needs
only the normal equations, which are summed per partition and whose size is independent of the
data. The sums are kept per fold, so that every example gets an out-of-fold score. An isotonic
regression of the labels on those scores calibrates the scores into probabilities.
"""

import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    lit,
    pmod,
    stddev_pop,
    struct,
    xxhash64,
    zip_with,
)

from docketry.llm.labels import get_labelled_texts
from docketry.llm.workers import apply_batch_udf, decoded, apply_text_udf
from docketry.session import materialize_as_table

# Floor on the standard deviation, so that scaling doesn't amplify noise in near-constant features.
_MIN_STD = 0.1

_NUM_FOLDS = 5
_SCORE_BINS = 500

# Few examples score between the classes, so one outlier could dominate the calibration curve there.
# The curve is shrunk towards the raw ridge score by a prior with the weight of this many examples.
_PRIOR_EXAMPLES = 20

# Unicode categories: lower-case and caseless letters, capitals, digits, punctuation, symbols.
_CHARACTER_CATEGORIES = (("Ll", "Lm", "Lo", "M"), ("Lu", "Lt"), ("N",), ("P",), ("S",))


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return the feature matrix, with a constant last column for the intercept."""
        cosines = np.cos((statistics - self.centre) @ self.frequencies + self.phases)
        return np.column_stack(
            [cosines * np.sqrt(2 / len(self.phases)), np.ones(len(cosines))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and a calibration curve: the probability (``chances``) at each boundary."""

    features: FourierFeatures
    weights: np.ndarray
    boundaries: np.ndarray
    chances: np.ndarray

    def score(self, texts: list[bytes]) -> np.ndarray:
        raw_scores = (
            self.features(np.array(_text_statistics_batch(texts))) @ self.weights
        )
        return np.interp(raw_scores, self.boundaries, self.chances).clip(0, 1)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    ridge: float = 0.1,
    max_examples: int = 1_000_000,
) -> QualityModel:
    """Fit a model that predicts ``quality`` in ``labels`` (1 = good) from ``text`` in ``docs``.

    At most about ``max_examples`` labels are used. Null and conflicting labels are ignored, and
    duplicate texts count once. With no training examples, the model scores every text as good.
    """
    texts = get_labelled_texts(docs, labels, "quality", max_examples)
    statistics = apply_text_udf(texts, _text_statistics_batch, "array<double>").alias(
        "statistics"
    )
    examples = materialize_as_table(
        texts.select(statistics, "label")
        .distinct()
        .withColumn("fold", pmod(xxhash64("statistics"), lit(_NUM_FOLDS)))
    )
    features = _sample_fourier_features(examples, n_features)
    if examples.isEmpty():
        return QualityModel(features, np.zeros(n_features + 1), np.zeros(1), np.ones(1))

    fold_sums = _normal_equations(examples, features)
    total = fold_sums.sum(axis=0)
    fold_weights = np.array([_solve_ridge(total - fold, ridge) for fold in fold_sums])
    return QualityModel(
        features,
        _solve_ridge(total, ridge),
        *_calibrate(examples, features, fold_weights),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability that each row's full ``text`` is of good quality.

    A null text is scored as an empty string. All rows and all other columns are passed through.
    """
    return docs.withColumn("score", apply_text_udf(docs, model.score, "double"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    return docs.filter(apply_text_udf(docs, model.score, "double") >= min_score)


def text_statistics(text: bytes) -> np.ndarray:
    """Compute language-independent statistics of length, character distribution and repetition."""
    code_points = np.frombuffer(decoded(text).encode("utf-32-le"), np.uint32)
    category_counts = np.bincount(
        _build_category_table()[code_points], minlength=len(_CHARACTER_CATEGORIES) + 1
    )
    words = text.split()
    lines = [line for line in text.splitlines() if line.strip()]
    word_counts = Counter(words)
    n_words, n_lines, n_characters = (
        max(1, len(items)) for items in (words, lines, code_points)
    )
    ratios = [
        *(category_counts / n_characters),
        (len(words) - len(word_counts)) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        (n_words - 1 - len(set(pairwise(words)))) / n_words,
        sum(map(bytes.__eq__, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
    ]
    return np.array(
        [*ratios, *np.log1p([len(words), n_characters / n_words, n_words / n_lines])]
    )


def _text_statistics_batch(texts: list[bytes]) -> list[np.ndarray]:
    return [text_statistics(text) for text in texts]


@cache
def _build_category_table() -> np.ndarray:
    """Map each code point to a category index. Whitespace and unlisted ones share the last."""

    @cache
    def get_category_index(category: str) -> int:
        return [*map(category.startswith, _CHARACTER_CATEGORIES), True].index(True)

    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(map(get_category_index, categories), np.uint8)


def _sample_fourier_features(examples: DataFrame, n_features: int) -> FourierFeatures:
    """Sample the features, using the typical norm of standardised statistics as the bandwidth."""
    n_stats = len(text_statistics(b""))
    columns = [col("statistics")[index] for index in range(n_stats)]
    moments = (
        examples.agg(*map(avg, columns), *map(stddev_pop, columns)).fillna(0).first()
    )
    mean, std = np.reshape(moments, (2, n_stats))
    bandwidth = np.maximum(std, _MIN_STD) * np.sqrt(n_stats)
    rng = np.random.default_rng(0)
    frequencies = rng.standard_normal((n_stats, n_features)) / bandwidth[:, None]
    return FourierFeatures(mean, frequencies, rng.uniform(0, 2 * np.pi, n_features))


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Return the augmented matrix [X'X | X'y] per fold. Partial sums are merged on executors."""
    size = len(features.phases) + 1
    total = aggregate(
        collect_list("sums"),
        array_repeat(lit(0.0), size + 1),
        lambda acc, sums: zip_with(acc, sums, lambda a, b: a + b),
    )
    partial_sums = examples.mapInArrow(
        partial(_partition_sums, features), "line long, sums array<double>"
    )
    equations = np.zeros((_NUM_FOLDS * size, size + 1))
    for row_index, sums in partial_sums.groupBy("line").agg(total).collect():
        equations[row_index] = sums
    return equations.reshape(_NUM_FOLDS, size, size + 1)


def _partition_sums(
    features: FourierFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    size = len(features.phases) + 1
    sums = np.zeros((_NUM_FOLDS, size, size + 1))
    for batch in batches:
        rows = np.column_stack(
            [features(_to_matrix(batch["statistics"])), batch["label"]]
        )
        for fold in range(_NUM_FOLDS):
            fold_rows = rows[batch["fold"].to_numpy() == fold]
            sums[fold] += fold_rows[:, :size].T @ fold_rows
    matrix_rows = sums.reshape(-1, size + 1)
    yield pa.record_batch(
        {"line": np.arange(len(matrix_rows)), "sums": list(matrix_rows)}
    )


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _calibrate(
    examples: DataFrame, features: FourierFeatures, fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the isotonic calibration curve to a histogram of binned out-of-fold scores."""

    def score_out_of_fold(batch: pa.StructArray) -> np.ndarray:
        weights = fold_weights[batch.field("fold").to_numpy()]
        return (
            (features(_to_matrix(batch.field("statistics"))) * weights)
            .sum(axis=1)
            .clip(0, 1)
        )

    score = apply_batch_udf(
        examples, struct("statistics", "fold"), score_out_of_fold, "double"
    )
    histogram = (
        examples.select(
            (F.round(score * _SCORE_BINS) / _SCORE_BINS).alias("features"), "label"
        )
        .groupBy("features")
        .agg(avg("label").alias("label"), count("*").alias("weight"))
    )
    bins = examples.sparkSession.range(_SCORE_BINS + 1, numPartitions=1)
    bin_score = col("id") / _SCORE_BINS
    prior = bins.select(bin_score, bin_score, lit(_PRIOR_EXAMPLES / _SCORE_BINS))
    curve = IsotonicRegression(weightCol="weight").fit(histogram.union(prior))
    return curve.boundaries.toArray(), curve.predictions.toArray()


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
