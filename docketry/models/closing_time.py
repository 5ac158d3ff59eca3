"""Predict a case's time to close from its type, priority and officer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expm1, greatest, lit, log1p, when

from docketry.distributed.skew import HotKeys
from docketry.functions.cases import officer_label, time_to_close
from docketry.functions.columns import or_default
from docketry.functions.times import DAY
from docketry.models.linear import (
    TRAIN,
    case_split,
    fit_ridge_regression,
    one_hot_encode,
)
from docketry.session import materialize

# Pseudo-count of average cases used to shrink each officer's effect towards the mean.
_PRIOR_CASES = 3


def predict_days_to_close(cases: DataFrame) -> DataFrame:
    """Return ``predicted_days`` and ``actual_days`` from creation to closing for every case.

    Effects are multiplicative and durations are long-tailed, so the model is fitted in log space
    and estimates a typical duration rather than a mean. Type and priority are fitted by regression.
    The officer effect (``pace``) is the shrunken mean residual, which scales to any number of
    officers.
    """
    is_finished = time_to_close() >= 0
    labelled = cases.withColumns(
        {
            "officer": officer_label(),
            "split": case_split(is_finished),
            "actual_days": when(is_finished, time_to_close() / DAY),
        }
    )
    group_stats = materialize(
        labelled.filter(col("split") == TRAIN)
        .groupBy("case_type", "priority", "officer")
        .agg(avg(log1p("actual_days")).alias("log_days"), count("*").alias("cases"))
    )
    features = one_hot_encode("case_type", "priority")
    baseline = fit_ridge_regression(
        group_stats, features, col("log_days"), col("cases"), penalty=0.001
    )

    officer_effect = F.sum((col("log_days") - baseline) * col("cases")) / (
        F.sum("cases") + _PRIOR_CASES
    )
    predicted_days = greatest(expm1(baseline + or_default("pace", 0.0)), lit(0.0))
    return (
        HotKeys.find(labelled, "officer")
        .join(
            labelled,
            group_stats.groupBy("officer").agg(officer_effect.alias("pace")),
            "left",
            "id",
        )
        .select("id", "split", "actual_days", predicted_days.alias("predicted_days"))
    )
