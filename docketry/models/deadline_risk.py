"""Predict the risk that a filing will miss its SLA deadline from features known at intake."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, greatest, isnotnull, lit, log1p, when

from docketry.functions.cases import is_past_due
from docketry.functions.columns import or_default
from docketry.functions.times import DAY, micros_between
from docketry.models.linear import TRAIN, case_split, fit_probability, one_hot_encode
from docketry.session import materialize


def predict_sla_miss(cases: DataFrame, as_of: datetime) -> DataFrame:
    """Return the ``risk`` for every case with a deadline, and the ``missed`` label once it is due.

    Fits a logistic regression on type, priority and time allowed, using the ``train`` split. Cases
    with identical features and label are aggregated into one weighted row, so the training set
    doesn't grow with the table.
    """
    days_allowed = greatest(micros_between("created_at", "sla_due_date") / DAY, lit(0))
    is_missed = or_default(col("closed_at") > col("sla_due_date"), True)
    filings = cases.filter(isnotnull("sla_due_date")).withColumns(
        {
            "allowance": floor(10 * log1p(days_allowed)) / 10,
            "split": case_split(is_past_due(as_of)),
            "missed": when(is_past_due(as_of), is_missed),
        }
    )
    train_groups = filings.filter(col("split") == TRAIN).groupBy(
        "case_type", "priority", "allowance", "missed"
    )
    risk = fit_probability(
        materialize(train_groups.count()),
        features=[*one_hot_encode("case_type", "priority"), col("allowance")],
        label=col("missed"),
        weight=col("count"),
        penalty=0.001,
    )
    return filings.select("id", "split", "missed", risk.alias("risk"))
