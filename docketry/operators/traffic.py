"""Counts, rates and concurrency of client requests."""

import re
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lag,
    median,
    struct,
    try_divide,
    when,
)

from docketry import domain
from docketry.distributed.measures import RunningSum
from docketry.distributed.medians import with_median_component
from docketry.distributed.ordering import Ordering
from docketry.distributed.skew import HotKeys
from docketry.functions.columns import (
    create_literal_df,
    explode_records,
    is_true,
    or_default,
    make_struct,
    translate,
)
from docketry.functions.requests import (
    end_time,
    is_ok,
    is_server_error,
    measured_duration,
)
from docketry.functions.times import (
    MINUTE,
    floor_time,
    micros_between,
    add_micros,
    to_micros,
)
from docketry.session import materialize

# A minute is slow if its median latency exceeds _SLOW_FACTOR times the baseline. It is failing if
# it has at least _MIN_ERRORS errors and an error rate of at least 1 / _ERROR_RATE_DENOMINATOR.
_SLOW_FACTOR = 5
_MIN_ERRORS = 2
_ERROR_RATE_DENOMINATOR = 5


def deduplicate_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate requests, selecting only the id and ``columns`` first to minimize the shuffle."""
    return requests.select("request_id", *columns).distinct()


def request_counters(requests: DataFrame) -> DataFrame:
    """Count total, successful and failed requests per flow and overall."""
    per_flow = (
        deduplicate_requests(requests, "flow", is_ok().alias("is_ok"))
        .groupBy("flow")
        .agg(count("*").alias("total"), count_if("is_ok").alias("ok"))
    )
    overall = {"scope": "overall", "flow": "ALL"}
    zero_counts = create_literal_df(
        requests.sparkSession,
        [{**overall, "total": 0, "ok": 0}],
        "scope string, flow string, total bigint, ok bigint",
    )
    scopes = explode_records(
        make_struct(scope="flow", flow=col("flow")), make_struct(**overall)
    )
    return (
        per_flow.select(scopes, "total", "ok")
        .unionByName(zero_counts)
        .groupBy("scope", "flow")
        .agg(F.sum("total").alias("total"), F.sum("ok").alias("ok"))
        .withColumn("failed", col("total") - col("ok"))
    )


def flow_mix(requests: DataFrame, weights: Mapping[str, int]) -> DataFrame:
    """Compare each flow's observed share of requests with the share configured by its weight."""
    configured_flows = create_literal_df(
        requests.sparkSession, ({"flow": f} for f in weights), "flow string"
    )
    counts = (
        deduplicate_requests(requests, "flow")
        .unionByName(configured_flows, allowMissingColumns=True)
        .groupBy("flow")
        .agg(count("request_id").alias("requests"))
    )
    total = counts.agg(F.sum("requests")).scalar()
    return counts.withColumns(
        {
            "observed_share": try_divide("requests", total),
            "configured_share": translate("flow", weights, default=0)
            / sum(weights.values()),
        }
    )


def count_by_window(unique_requests: DataFrame, every: timedelta) -> DataFrame:
    """Count the requests that ``started``, and that ended ``ok`` or ``failed``, per window and flow."""
    outcome = when(is_ok(), "ok").otherwise("failed")
    events = explode_records(
        make_struct(event="started", at=col("ts")),
        make_struct(event=outcome, at=end_time()),
    )
    counts = (count_if(col("event") == e).alias(e) for e in ("started", "ok", "failed"))
    return (
        unique_requests.select("flow", events)
        .groupBy(floor_time("at", to_micros(every)).alias("window_start"), "flow")
        .agg(*counts)
    )


def build_cumulative_report(requests: DataFrame, every: timedelta) -> DataFrame:
    """Return cumulative request counters as of the end of each period with activity."""
    overall = {"total": "started", "ok": "ok", "failed": "failed"}
    per_flow = {
        re.sub("([A-Z])", r"_\1", flow).lower(): when(
            col("flow") == flow, col("started")
        )
        for flow in domain.FLOW_WEIGHTS
    }
    counters = overall | per_flow
    period_counts = materialize(
        count_by_window(
            deduplicate_requests(requests, "ts", "flow", "status", "duration_ms"), every
        )
        .groupBy(add_micros("window_start", to_micros(every)).alias("period_end"))
        .agg(*(F.sum(counts).alias(name) for name, counts in counters.items()))
    )
    running_totals = Ordering.fit(period_counts, by=["period_end"]).scan(
        period_counts, **{name: RunningSum(name) for name in counters}
    )
    in_flight_count = col("total") - col("ok") - col("failed")
    return running_totals.select(
        "period_end", *overall, in_flight_count.alias("in_flight"), *per_flow
    )


def in_flight(requests: DataFrame, max_concurrency: int) -> DataFrame:
    """Count the earlier requests still in flight as each request starts, using a sweep line."""

    def explode_events(df: DataFrame) -> DataFrame:
        delta = (end_time() > col("ts")).cast("int")
        start = make_struct(ts=col("ts"), is_start=True, step=delta)
        end = make_struct(ts=end_time(), is_start=False, step=-delta)
        return df.select("request_id", explode_records(start, end))

    # False sorts first, so end events precede start events with the same timestamp.
    ordering = Ordering.fit(
        explode_events(requests), by=["ts", "is_start", "request_id"]
    )
    running_counts = ordering.scan(
        explode_events(deduplicate_requests(requests, "ts", "duration_ms")),
        running=RunningSum("step"),
    )
    in_flight_count = col("running") - col("step")
    return running_counts.filter("is_start").select(
        "request_id",
        "ts",
        in_flight_count.alias("in_flight"),
        (in_flight_count >= max_concurrency).alias("at_cap"),
    )


def client_sessions(requests: DataFrame, session_gap: timedelta) -> DataFrame:
    """Sessionize each client's requests, splitting at gaps longer than ``session_gap``.

    Time is bucketed into periods of length ``session_gap``. A bucket cannot contain two sessions,
    so requests are pre-aggregated per bucket and only those aggregates are sorted.
    """
    gap_micros = to_micros(session_gap)
    bucket_keys = ["client_addr", "period"]
    client_requests = requests.filter(isnotnull("client_addr")).withColumn(
        "period", floor_time("ts", gap_micros)
    )

    client_window = Window.partitionBy("client_addr").orderBy("period")
    is_same_session = is_true(
        micros_between(lag("last_ts").over(client_window), "first.ts") <= gap_micros
    )
    buckets = materialize(
        deduplicate_requests(
            client_requests, *bucket_keys, "ts", "flow", is_ok().alias("is_ok")
        )
        .groupBy(*bucket_keys)
        .agg(
            F.min(struct("ts", "request_id", "flow")).alias("first"),
            F.max("ts").alias("last_ts"),
            count("*").alias("requests"),
            count_if(col("flow").isin(*domain.WRITE_FLOWS)).alias("writes"),
            count_if(~col("is_ok")).alias("failed"),
        )
        .withColumn("opening", when(~is_same_session, col("first.ts")))
        .withColumn("session_start", F.max("opening").over(client_window))
    )

    session_keys = ["client_addr", "session_start"]
    case_visits = client_requests.select(*bucket_keys, "case_id").dropna().distinct()
    case_counts = (
        HotKeys.find(client_requests, *bucket_keys)
        .join(
            case_visits,
            buckets.select(*bucket_keys, "session_start"),
            "inner",
            "case_id",
        )
        .groupBy(*session_keys)
        .agg(count_distinct("case_id").alias("cases_touched"))
    )
    sum_columns = ("requests", "writes", "failed")
    return (
        buckets.groupBy(*session_keys)
        .agg(
            F.max("last_ts").alias("session_end"),
            *(F.sum(name).alias(name) for name in sum_columns),
            F.min("first")["flow"].alias("first_flow"),
        )
        .join(case_counts, session_keys, "left")
        .withColumn("cases_touched", or_default("cases_touched", 0))
        .select(
            *session_keys, "session_end", *sum_columns, "cases_touched", "first_flow"
        )
    )


def flag_anomalous_minutes(requests: DataFrame) -> DataFrame:
    """Aggregate requests per minute and flow, flagging unusually high latency or error rates."""
    histogram = (
        deduplicate_requests(requests, "ts", "flow", "status", "duration_ms")
        .groupBy(
            floor_time("ts", MINUTE).alias("minute"),
            "flow",
            measured_duration().alias("ms"),
        )
        .agg(count("*").alias("requests"), count_if(is_server_error()).alias("errors"))
    )
    errors = col("errors")
    is_slow = is_true(col("median_ms") > _SLOW_FACTOR * col("baseline_ms"))
    is_failing = (errors >= _MIN_ERRORS) & (
        errors * _ERROR_RATE_DENOMINATOR >= col("requests")
    )
    return (
        with_median_component(histogram, ["minute", "flow"], "ms", "requests")
        .groupBy("minute", "flow")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
            avg("middle").alias("median_ms"),
        )
        # Each window partition has at most one row per minute, regardless of traffic volume.
        .withColumn("baseline_ms", median("median_ms").over(Window.partitionBy("flow")))
        .withColumns({"slow": is_slow, "failing": is_failing})
    )
