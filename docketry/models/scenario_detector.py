"""Detect which fault scenarios are enabled using only request outcomes."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    avg,
    col,
    explode,
    isnotnull,
    lit,
    log1p,
    when,
)

from docketry import domain
from docketry.functions.columns import explode_records, or_default, make_struct
from docketry.functions.requests import is_server_error, measured_duration
from docketry.functions.times import MINUTE, floor_time, timestamp_literal, add_micros
from docketry.models.linear import TEST, TRAIN, fit_probability
from docketry.operators.settings import SWITCH, settings_as_of
from docketry.operators.traffic import deduplicate_requests
from docketry.session import materialize, run_concurrently

# Flows in a group depend on the same services, so their latencies are correlated.
_FLOW_GROUPS = {
    "listing": ("browseQueue", "dashboard", "search"),
    "opening": ("openCase",),
    "filing": ("createCase",),
    "editing": ("changeStatus", "addNote"),
}

# The label is the state at the start of a minute, so the previous minute is equally informative.
_LAG_MINUTES = (0, 1)


def detect_scenarios(
    requests: DataFrame, settings: DataFrame, patches: DataFrame, train_until: datetime
) -> DataFrame:
    """Return a ``score`` and the ``enabled`` label for each scenario and minute with traffic.

    Fits one logistic regression per scenario on the error rate and each flow group's mean log
    duration. Settings only supply the labels, and training uses only minutes before ``train_until``.
    """
    split = when(col("ts") < timestamp_literal(train_until), TRAIN).otherwise(TEST)
    signals = materialize(_signals_per_minute(requests))
    labelled = settings_as_of(
        signals, settings, patches, domain.SCENARIO_PREFIXES, [SWITCH]
    )
    examples = materialize(labelled.withColumn("split", split))
    train_df = examples.filter(col("split") == TRAIN)

    # Impute the training median when a flow group has no requests in a minute.
    signal_names = signals.drop("ts").columns
    medians = train_df.agg(
        *(approx_percentile(name, 0.5).alias(name) for name in signal_names)
    ).first()
    features = [
        or_default(col(name) - (medians[name] or 0.0), 0.0) for name in signal_names
    ]

    labels = {
        name: col(f"{prefix}_on") for name, prefix in domain.SCENARIO_PREFIXES.items()
    }
    fit_tasks = {
        name: partial(fit_probability, train_df, features, label, lit(1), penalty=0.01)
        for name, label in labels.items()
    }
    scores = run_concurrently(requests.sparkSession, fit_tasks)
    predictions = (
        make_struct(setting=name, split=col("split"), enabled=label, score=scores[name])
        for name, label in labels.items()
    )
    return examples.select(col("ts").alias("minute"), explode_records(*predictions))


def _signals_per_minute(requests: DataFrame) -> DataFrame:
    """Return the current and one-minute-lagged signals for each minute ``ts`` with traffic."""
    log_duration = log1p(measured_duration())
    signals = {"errors": avg(is_server_error().cast("int"))} | {
        group: avg(when(col("flow").isin(*flows), log_duration))
        for group, flows in _FLOW_GROUPS.items()
    }
    lag_col = col("back")
    lagged_signals = (
        F.max(when(lag_col == lag, col(name))).alias(f"{name}_{lag}")
        for name in signals
        for lag in _LAG_MINUTES
    )
    return (
        deduplicate_requests(requests, "ts", "flow", "status", "duration_ms")
        .groupBy(floor_time("ts", MINUTE).alias("minute"))
        .agg(*(signal.alias(name) for name, signal in signals.items()))
        .withColumn("back", explode(lit(list(_LAG_MINUTES))))
        .groupBy(add_micros("minute", lag_col * MINUTE).alias("ts"))
        .agg(*lagged_signals)
        .filter(isnotnull("errors_0"))
    )
