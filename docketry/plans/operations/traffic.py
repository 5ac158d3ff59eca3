"""Jobs that analyze client-side request metrics and downstream service calls."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from docketry.domain import FLOW_WEIGHTS, MAX_IN_FLIGHT
from docketry.operators import tracing, traffic
from docketry.sources.tables import read_table, read_tables

_TRACE_TABLES = ("api_requests", "service_calls")


def request_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, successful and failed requests, per flow and overall."""
    return traffic.request_counters(read_table(spark, data_dir, "api_requests"))


def flow_mix(
    spark: SparkSession, data_dir: str, weights: Mapping[str, int] = FLOW_WEIGHTS
) -> DataFrame:
    """Compare each flow's actual share of traffic with the share expected from ``weights``."""
    return traffic.flow_mix(read_table(spark, data_dir, "api_requests"), weights)


def traffic_report(
    spark: SparkSession, data_dir: str, every_seconds: int = 15
) -> DataFrame:
    """Report cumulative request counts at fixed intervals: in total, by outcome and by flow."""
    requests = read_table(spark, data_dir, "api_requests")
    return traffic.build_cumulative_report(requests, timedelta(seconds=every_seconds))


def requests_in_flight(
    spark: SparkSession, data_dir: str, cap: int = MAX_IN_FLIGHT
) -> DataFrame:
    """Return the concurrency at the start of each request, and whether it had reached ``cap``."""
    return traffic.in_flight(read_table(spark, data_dir, "api_requests"), cap)


def client_sessions(
    spark: SparkSession, data_dir: str, pause_seconds: int = 300
) -> DataFrame:
    """Sessionize each workstation's requests and summarize the activity in each session."""
    requests = read_table(spark, data_dir, "api_requests")
    return traffic.client_sessions(requests, timedelta(seconds=pause_seconds))


def traffic_anomaly_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag minutes in which a flow had anomalous latency or failure rates, from traffic alone."""
    return traffic.flag_anomalous_minutes(read_table(spark, data_dir, "api_requests"))


def propagate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the expected and actual gateway response status for each traced request."""
    return tracing.propagate_status(*read_tables(spark, data_dir, *_TRACE_TABLES))


def assemble_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each traced request to its calls, flagging traces missing the request or an expected call."""
    return tracing.assemble_traces(*read_tables(spark, data_dir, *_TRACE_TABLES))


def service_dependency_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the services that each flow depends on, with performance metrics for each."""
    return tracing.build_dependency_map(*read_tables(spark, data_dir, *_TRACE_TABLES))


def slow_request_attribution(
    spark: SparkSession, data_dir: str, min_duration_ms: int = 500
) -> DataFrame:
    """Attribute the latency of each slow traced request to a downstream service or the gateway."""
    requests, calls = read_tables(spark, data_dir, *_TRACE_TABLES)
    return tracing.attribute_time(requests, calls, min_duration_ms).drop(
        "ts", "status", "let_down"
    )
