"""Correlate requests with the downstream calls that the gateway made for them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    bool_or,
    col,
    count,
    count_if,
    exists,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    size,
    struct,
    when,
)

from docketry import domain
from docketry.distributed.lists import collect_ordered_lists
from docketry.distributed.measures import PrecedingMax
from docketry.distributed.ordering import Ordering
from docketry.distributed.skew import HotKeys
from docketry.functions.columns import is_true
from docketry.functions.requests import (
    end_time,
    is_ok,
    is_server_error,
    measured_duration,
)
from docketry.functions.times import MILLISECOND, floor_div, micros_between

_BAD_GATEWAY = 502


def propagate_status(requests: DataFrame, calls: DataFrame) -> DataFrame:
    """Derive each traced request's status from its calls and compare it with the client's status.

    The first failed required call determines the status. A failed optional call only marks the
    response as degraded.
    """
    is_required = col("is_required")
    traces = calls.groupBy("request_id").agg(
        F.min(when(is_required & ~is_ok(), struct("pos", "service", "status"))).alias(
            "failure"
        ),
        bool_or(~is_required & ~is_ok()).alias("degraded"),
    )
    derived_status = (
        when(col("failure.status") >= 400, col("failure.status"))
        .when(isnotnull("failure"), _BAD_GATEWAY)
        .when(col("flow").isin(*domain.CREATING_FLOWS), 201)
        .otherwise(200)
    )
    return (
        _deduplicate_by_request_id(requests, "flow", "status")
        .join(traces, "request_id")
        .select(
            "request_id",
            "flow",
            derived_status.alias("derived_status"),
            col("failure.service").alias("failed_service"),
            "degraded",
            is_true(col("status") == derived_status).alias("matches_client"),
        )
    )


def assemble_traces(requests: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each traced request with its ordered calls as ``spans`` and its completeness.

    ``state`` is orphan if the request record is missing, incomplete if there are
    ``missing_services`` that its flow should have called, and complete otherwise.
    """
    span = struct(
        "pos", "service", "is_required", "started_at", "status", "duration_ms"
    )
    ordering = Ordering.fit(calls, by=["pos"], within=["request_id"])
    unique_requests = _deduplicate_by_request_id(
        requests, "flow", "ts", "status", "duration_ms"
    )
    state = (
        when(isnull("flow"), "orphan")
        .when(size("missing_services") > 0, "incomplete")
        .otherwise("complete")
    )
    return (
        collect_ordered_lists(calls.distinct(), ordering, span, "spans")
        .join(unique_requests, "request_id", "left")
        .select(
            *unique_requests.columns,
            "spans",
            _missing_services().alias("missing_services")
        )
        .withColumn("state", state)
    )


def build_call_ordering(calls: DataFrame) -> Ordering:
    """Build a per-request ordering by start time, reusable across operators on the same calls."""
    return Ordering.fit(calls, by=["started_at", "pos"], within=["request_id"])


def calls_with_flow(
    requests: DataFrame, calls: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Deduplicate calls and add their request's ``flow``, or ``unknown`` if it was not recorded."""
    hot_keys = hot_keys or HotKeys.find(calls, "request_id")
    joined = hot_keys.join(
        calls.distinct(), _deduplicate_by_request_id(requests, "flow"), "left", "pos"
    )
    return joined.fillna({"flow": "unknown"})


def build_dependency_map(requests: DataFrame, calls: DataFrame) -> DataFrame:
    """Aggregate call counts, failures and durations for the services that each flow calls."""
    return (
        calls_with_flow(requests, calls.drop("started_at"))
        .groupBy("flow", "service", "is_required")
        .agg(
            count("*").alias("calls"),
            count_if(~is_ok()).alias("failed"),
            avg(measured_duration()).alias("mean_duration_ms"),
            F.max(measured_duration()).alias("max_duration_ms"),
        )
    )


def attribute_time(
    requests: DataFrame,
    calls: DataFrame,
    min_duration_ms: int,
    ordering: Ordering | None = None,
) -> DataFrame:
    """Split each traced request's duration into downstream wait time and gateway time.

    Calls are clipped to the request's interval, and overlapping time is counted once. ``culprit``
    is the gateway if its own time exceeds the wait time, and otherwise the service of the longest
    call. ``let_down`` is true if a required call failed with a server error.
    """
    above_threshold = requests.filter(col("duration_ms") >= min_duration_ms)
    slow_requests = _deduplicate_by_request_id(
        above_threshold, "ts", "flow", "status", "duration_ms"
    )
    spans = calls.select(
        "request_id",
        "pos",
        "service",
        "started_at",
        end_time("started_at").alias("ended_at"),
        (col("is_required") & is_server_error()).alias("let_down"),
    ).distinct()
    ordering = ordering or build_call_ordering(calls)
    clipped_spans = ordering.hot.join(spans, slow_requests, "inner", "pos").withColumns(
        {"start": greatest("started_at", "ts"), "end": least("ended_at", end_time())}
    )

    span_micros = greatest(micros_between("start", "end"), lit(0))
    non_overlapping_micros = greatest(
        micros_between(greatest("start", "reached"), "end"), lit(0)
    )
    gateway_ms = col("duration_ms") - col("waiting_ms")
    bottleneck = when(gateway_ms > col("waiting_ms"), domain.GATEWAY).otherwise(
        col("longest")
    )
    return (
        ordering.scan(clipped_spans, reached=PrecedingMax("end"))
        .groupBy(*slow_requests.columns)
        .agg(
            floor_div(F.sum(non_overlapping_micros), MILLISECOND).alias("waiting_ms"),
            min_by("service", struct(-span_micros, "pos")).alias("longest"),
            bool_or("let_down").alias("let_down"),
        )
        .withColumns({"gateway_ms": gateway_ms, "culprit": bottleneck})
        .drop("longest")
    )


def _missing_services() -> Column:
    """Return the services expected for ``flow`` but absent from ``spans``, sorted by name."""
    upload_failed = (col("flow") == "createCase") & exists(
        "spans",
        lambda span: (span["service"] == domain.DOCUMENT_SERVICE)
        & ~is_true(span["status"].between(200, 299)),
    )
    expected = {
        name: col("flow").isin(*flows) for name, flows in domain.CALLING_FLOWS.items()
    }
    # No case is created after a failed upload, so no case service call is expected.
    expected[domain.CASE_SERVICE] &= ~upload_failed
    missing = (
        when(expected[name] & ~array_contains("spans.service", name), name)
        for name in sorted(expected)
    )
    return array_compact(array(*missing))


def _deduplicate_by_request_id(requests: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on ``request_id`` alone, so that a join on that key can reuse the shuffle."""
    return requests.select("request_id", *columns).dropDuplicates(["request_id"])
