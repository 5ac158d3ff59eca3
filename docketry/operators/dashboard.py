"""Aggregations for the caseload dashboard: four KPIs and three distributions."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from docketry import domain
from docketry.functions.cases import is_open, sla_breached, time_to_close
from docketry.functions.columns import create_literal_df, explode_records, make_struct
from docketry.functions.times import DAY, wide

_TOTALS = "totals"
_COUNT_METRICS = ("total", "open", "sla_breaches")
_MEAN_METRIC = "avg_days_to_close"


def count_by(cases: DataFrame, *dimensions: str) -> DataFrame:
    """Count cases per label for any of ``status``, ``case_type`` and ``priority`` in one scan."""
    metrics = (
        _metric_struct(dimension, col(dimension), "count") for dimension in dimensions
    )
    counts = (
        cases.groupBy(*dimensions)
        .count()
        .select(explode_records(*metrics))
        .drop("span")
    )
    return zero_fill(counts, {name: domain.KNOWN_LABELS[name] for name in dimensions})


def zero_fill(
    counts: DataFrame, known_labels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Sum by ``dimension`` and ``label``, giving missing ``known_labels`` a ``case_count`` of 0."""
    zeros = create_literal_df(
        counts.sparkSession,
        (
            {"dimension": dimension, "label": label, "case_count": 0}
            for dimension, labels in known_labels.items()
            for label in labels
        ),
        "dimension string, label string, case_count bigint",
    )
    sums = (
        F.sum(name).alias(name) for name in counts.drop("dimension", "label").columns
    )
    filled = counts.unionByName(zeros, allowMissingColumns=True)
    return filled.groupBy("dimension", "label").agg(*sums)


def compute_case_totals(cases: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with ``total``, ``open``, ``sla_breaches`` and ``avg_days_to_close``."""
    return cases.agg(*_kpi_aggregates(as_of)).select(
        *_COUNT_METRICS, _mean_days("closed").alias(_MEAN_METRIC)
    )


def dashboard(cases: DataFrame, as_of: datetime) -> DataFrame:
    """Compute all metrics in one scan, as ``dimension``, ``label``, ``case_count``, ``avg_days``.

    KPI rows have the dimension ``totals``. ``avg_days`` is set only for ``avg_days_to_close``,
    which covers every case with a close time, regardless of status.
    """
    metrics = explode_records(
        *(
            _metric_struct(dimension, col(dimension), "total")
            for dimension in domain.KNOWN_LABELS
        ),
        *(_metric_struct(_TOTALS, name, name) for name in _COUNT_METRICS),
        _metric_struct(_TOTALS, _MEAN_METRIC, "closed", col("span")),
    )
    aggregated = cases.groupBy(*domain.KNOWN_LABELS).agg(*_kpi_aggregates(as_of))
    filled = zero_fill(
        aggregated.select(metrics),
        {**domain.KNOWN_LABELS, _TOTALS: (*_COUNT_METRICS, _MEAN_METRIC)},
    )
    return filled.withColumn("avg_days", _mean_days("case_count")).drop("span")


def build_dashboard_document(metrics: DataFrame) -> DataFrame:
    """Pivot the output of ``dashboard`` into a single response record for the front end."""

    def kpi(label: str, value_column: str = "case_count") -> Column:
        is_kpi_row = (col("dimension") == _TOTALS) & (col("label") == label)
        return F.max(when(is_kpi_row, col(value_column)))

    def distribution(dimension: str) -> Column:
        entry = when(col("dimension") == dimension, struct("label", "case_count"))
        return map_from_entries(sort_array(collect_list(entry)))

    return metrics.agg(
        kpi("total").alias("total"),
        kpi("open").alias("open"),
        kpi("sla_breaches").alias("slaBreaches"),
        kpi(_MEAN_METRIC, "avg_days").alias("avgDaysToClose"),
        distribution("status").alias("byStatus"),
        distribution("case_type").alias("byType"),
        distribution("priority").alias("byPriority"),
    )


def with_percent_of_max(counts: DataFrame) -> DataFrame:
    """Add each count as an integer ``percent`` of the maximum in its dimension, for bar charts.

    Divides before multiplying to match floating-point rounding in the browser: 29 of 200 gives 14
    percent, not 15.
    """
    max_count = greatest(
        F.max("case_count").over(Window.partitionBy("dimension")), lit(1)
    )
    return counts.withColumn(
        "percent", F.round(col("case_count") / max_count * 100).cast("int")
    )


def _metric_struct(
    dimension: str, label: Column | str, count_column: str, span: Column | None = None
) -> Column:
    return make_struct(
        dimension=dimension, label=label, case_count=col(count_column), span=span
    )


def _kpi_aggregates(as_of: datetime) -> list[Column]:
    return [
        count("*").alias("total"),
        count_if(is_open()).alias("open"),
        count_if(sla_breached(as_of)).alias("sla_breaches"),
        count("closed_at").alias("closed"),
        F.sum(wide(time_to_close())).alias("span"),
    ]


def _mean_days(count_column: str) -> Column:
    """Return the mean ``span`` in days, rounded exactly to one decimal, half away from zero."""
    divisor = col(count_column).cast("decimal(20,0)") * (DAY // 10)
    tenths = call_function("div", 2 * F.abs("span") + divisor, 2 * divisor)
    return when(
        col(count_column) > 0, when(col("span") < 0, -tenths).otherwise(tenths) / 10
    )
