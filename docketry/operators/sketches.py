"""Approximate aggregations using mergeable sketches, which shuffle fixed-size state per group."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    approx_percentile,
    call_function,
    col,
    count,
    inline,
    isnotnull,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from docketry.functions.cases import time_to_close
from docketry.functions.columns import explode_records, make_struct
from docketry.functions.requests import is_ok
from docketry.functions.times import DAY, HOUR, SECOND, floor_div, floor_time
from docketry.operators.traffic import deduplicate_requests

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000

# Distinct counts are exact up to 2^14 values, and have a standard error of 0.8% beyond.
_THETA_LG_NOM_ENTRIES = 14

# Counters tracked per top-k result. With k counters in total, the count error is at most 3.5 n/k.
_COUNTERS_PER_CASE = 32


def estimate_latency_percentiles(requests: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency per hour and flow."""
    timed_requests = requests.filter(col("duration_ms") >= 0)
    hour = floor_time("ts", HOUR).alias("hour")
    grouped = deduplicate_requests(timed_requests, hour, "flow", "duration_ms").groupBy(
        "hour", "flow"
    )
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return _aggregate_percentiles(grouped, "duration_ms", "requests", percentiles)


def estimate_close_time_percentiles(cases: DataFrame) -> DataFrame:
    """Estimate p50 and p90 time to close, in seconds, per case type and priority."""
    closed_cases = cases.filter(time_to_close() >= 0)
    durations = closed_cases.withColumn("seconds", floor_div(time_to_close(), SECOND))
    percentiles = {"p50_seconds": 0.5, "p90_seconds": 0.9}
    return _aggregate_percentiles(
        durations.groupBy("case_type", "priority"), "seconds", "case_count", percentiles
    )


def estimate_distinct_cases_viewed(requests: DataFrame) -> DataFrame:
    """Estimate the distinct cases viewed and distinct clients viewing them, per hour and per day.

    Daily estimates are merged from the hourly sketches. A merged theta sketch depends only on the
    set of values, so the input does not need to be deduplicated.
    """
    sketch_inputs = {
        "distinct_cases": col("case_id"),
        # Hash the address first, because the sketch ignores empty strings.
        "distinct_clients": when(isnotnull("client_addr"), xxhash64("client_addr")),
    }
    lg_entries = lit(_THETA_LG_NOM_ENTRIES)
    periods = explode_records(
        make_struct(grain="hour", period_start=col("hour")),
        make_struct(grain="day", period_start=floor_time("hour", DAY)),
    )
    estimates = (
        theta_sketch_estimate(theta_union_agg(n, lg_entries)).alias(n)
        for n in sketch_inputs
    )
    return (
        requests.filter((col("flow") == "openCase") & is_ok())
        .groupBy(floor_time("ts", HOUR).alias("hour"))
        .agg(
            *(
                theta_sketch_agg(value, lg_entries).alias(name)
                for name, value in sketch_inputs.items()
            )
        )
        .select(periods, *sketch_inputs)
        .groupBy("grain", "period_start")
        .agg(*estimates)
    )


def find_hot_cases(requests: DataFrame, min_share: float) -> DataFrame:
    """Find cases that receive at least ``min_share`` of a flow's single-case requests.

    The threshold is 75% of ``min_share`` to allow for sketch error: no qualifying case is missed,
    and no case below half of ``min_share`` is included.
    """
    threshold = 0.75 * min_share
    max_results = int(1 / threshold) + 1
    num_counters = max_results * _COUNTERS_PER_CASE
    top_k = call_function(
        "approx_top_k", col("case_id"), lit(max_results), lit(num_counters)
    )
    return (
        deduplicate_requests(requests.filter(isnotnull("case_id")), "flow", "case_id")
        .groupBy("flow")
        .agg(count("*").alias("requests"), top_k.alias("top"))
        .select(
            "flow", "requests", inline("top").alias("case_id", "estimated_requests")
        )
        .filter(col("estimated_requests") >= threshold * col("requests"))
        .drop("requests")
    )


def _aggregate_percentiles(
    grouped: GroupedData,
    value_column: str,
    count_column: str,
    percentiles: Mapping[str, float],
) -> DataFrame:
    """Compute each group's exact row count and, from one sketch, a column per percentile."""
    estimates = approx_percentile(
        value_column, list(percentiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        grouped.agg(count("*").alias(count_column), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(percentiles)}
        )
        .drop("estimates")
    )
