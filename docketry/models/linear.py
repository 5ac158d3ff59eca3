"""Linear models that are fitted with MLlib and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, when

from docketry import domain
from docketry.functions.columns import create_literal_df

TRAIN, TEST, PENDING = "train", "test", "pending"

_HOLDOUT_MODULUS = 5
_PRIOR_WEIGHT = 0.01


def case_split(has_outcome: Column) -> Column:
    """Assign cases with an outcome to ``train`` or ``test`` (one in five), others to ``pending``."""
    is_holdout = col("id") % _HOLDOUT_MODULUS == 0
    return (
        when(has_outcome & is_holdout, TEST).when(has_outcome, TRAIN).otherwise(PENDING)
    )


def one_hot_encode(*columns: str) -> list[Column]:
    """Return a 0/1 feature per known category of each column. Unknown categories are all zeros."""
    return [
        (col(name) == category).cast("double")
        for name in columns
        for category in domain.KNOWN_LABELS[name]
    ]


def fit_probability(
    rows: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    penalty: float,
) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression."""
    estimator = LogisticRegression(
        weightCol="weight", regParam=penalty, maxIter=25, tol=1e-4
    )
    model = estimator.fit(_build_training_data(rows, features, label, weight))
    return 1 / (
        1 + exp(-_linear_predictor(model.intercept, model.coefficients, features))
    )


def fit_ridge_regression(
    rows: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    penalty: float,
) -> Column:
    """Fit a ridge regression and return its prediction as a column expression."""
    estimator = LinearRegression(weightCol="weight", regParam=penalty, solver="normal")
    model = estimator.fit(_build_training_data(rows, features, label, weight))
    return _linear_predictor(model.intercept, model.coefficients, features)


def _build_training_data(
    rows: DataFrame, features: Sequence[Column], label: Column, weight: Column
) -> DataFrame:
    """Build the MLlib training set from ``rows``.

    Two pseudo-observations of negligible weight keep the fit defined on tiny or single-class input.
    """
    prior_rows = create_literal_df(
        rows.sparkSession,
        (
            {"features": [0] * len(features), "label": y, "weight": _PRIOR_WEIGHT}
            for y in (0, 1)
        ),
        "features array<double>, label double, weight double",
    )
    examples = rows.select(
        array(*features).cast("array<double>").alias("features"),
        label.cast("double").alias("label"),
        weight.cast("double").alias("weight"),
    )
    return examples.unionByName(prior_rows).withColumn(
        "features", array_to_vector("features")
    )


def _linear_predictor(
    intercept: float, coefficients: Sequence[float], features: Sequence[Column]
) -> Column:
    terms = (
        float(coefficients[index]) * feature for index, feature in enumerate(features)
    )
    return sum(terms, lit(intercept))
