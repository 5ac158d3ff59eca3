"""Approximate aggregations with known error bounds, at a fraction of the cost of exact ones."""

from pyspark.sql import DataFrame, SparkSession

from docketry.operators import sketches
from docketry.sources.tables import read_table


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency per hour and flow."""
    return sketches.estimate_latency_percentiles(
        read_table(spark, data_dir, "api_requests")
    )


def approx_close_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time-to-close percentiles per type and priority, since a mean hides the tail."""
    return sketches.estimate_close_time_percentiles(
        read_table(spark, data_dir, "cases")
    )


def approx_distinct_cases_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of cases viewed and workstations viewing them, by hour and by day."""
    return sketches.estimate_distinct_cases_viewed(
        read_table(spark, data_dir, "api_requests")
    )


def approx_hot_cases(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: cases that receive a disproportionate share of a flow's requests."""
    return sketches.find_hot_cases(read_table(spark, data_dir, "api_requests"), share)
