"""Windowed counts over the request and access log streams."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from docketry.functions.columns import is_true
from docketry.functions.times import to_micros
from docketry.operators.traffic import count_by_window
from docketry.session import materialize
from docketry.sources.access_log import parse_access_log
from docketry.sources.lookups import build_key_range_filter
from docketry.sources.store import Append, Empty, Update, Upsert, Version
from docketry.streaming.sink import Sink

# Alert thresholds per window: a minimum server error count and a minimum error rate of 1 in N.
_MIN_ERRORS = 3
_ERROR_RATE_DENOMINATOR = 10


def count_requests(
    requests: DataFrame, every: timedelta, lateness: timedelta | None, sink: Sink
) -> StreamingQuery:
    """Maintain the ``counters`` table: started, successful and failed requests per window and flow.

    Requests are deduplicated against the ``seen`` table, so the query is stateless and duplicates
    are dropped however late they arrive. Reads of ``seen`` are pruned by the batch's start times.
    If ``lateness`` is set, a request that started more than ``lateness`` before the latest start
    time of previous batches is written to the ``late`` table instead of being counted.
    """
    key = ["window_start", "flow"]

    def update_counters(batch_df: DataFrame, version: Version) -> Update:
        seen = version.table("seen").filter(
            build_key_range_filter(batch_df, "start_micros")
        )
        deduplicated = batch_df.dropDuplicates(["request_id"])
        new_requests = materialize(deduplicated.join(seen, "request_id", "left_anti"))
        changes = {"seen": Append(new_requests.select(*seen.columns))}
        labels = {}
        if lateness is not None:
            previous_clock = lit(version.labels.get("clock")).cast("bigint")
            (labels["clock"],) = new_requests.agg(
                greatest(F.max("start_micros"), previous_clock)
            ).first()
            is_late = is_true(
                col("start_micros") < previous_clock - to_micros(lateness)
            )
            changes["late"] = Append(new_requests.filter(is_late).drop("start_micros"))
            new_requests = new_requests.filter(~is_late)

        increments = count_by_window(new_requests, every)
        existing = version.table("counters").join(increments, key, "left_semi")
        sums = (F.sum(name).alias(name) for name in increments.drop(*key).columns)
        changes["counters"] = Upsert(
            existing.unionByName(increments).groupBy(*key).agg(*sums), key
        )
        return Update(changes, labels)

    outcomes = requests.select("request_id", "ts", "flow", "status", "duration_ms")
    with_start_micros = outcomes.withColumn("start_micros", unix_micros("ts"))
    dedup_keys = with_start_micros.select("request_id", "start_micros")
    sink.begin_with(
        {
            "counters": Empty(count_by_window(outcomes, every).schema),
            "seen": Empty(dedup_keys.schema, sort_by=["start_micros"]),
            "late": Empty(outcomes.schema),
        }
    )
    return sink.start(with_start_micros, update_counters)


def alert_on_log_errors(
    lines: DataFrame, lateness: timedelta | None, sink: Sink
) -> StreamingQuery:
    """Maintain the ``alerts`` table: five-minute sliding windows with too many server errors.

    Later lines can lower a window's error rate, so ``stands`` marks whether an alert is still active.
    ``lateness`` sets the watermark delay: older windows are evicted and accept no more lines.
    Without it, every line is counted and state grows by one window per minute per service.
    """
    parsed = parse_access_log(lines).filter("parsed").select("service", "ts", "status")
    if lateness is not None:
        parsed = parsed.withWatermark("ts", f"{to_micros(lateness)} microseconds")
    errors = col("errors")
    alerts = (
        parsed.groupBy("service", window("ts", "5 minutes", "1 minute"))
        .agg(
            count("*").alias("requests"), count_if(col("status") >= 500).alias("errors")
        )
        .filter(errors >= _MIN_ERRORS)
        .select(
            "service",
            col("window.start").alias("window_start"),
            "requests",
            errors,
            (errors * _ERROR_RATE_DENOMINATOR >= col("requests")).alias("stands"),
        )
    )
    return sink.upsert(alerts, "alerts", key=["service", "window_start"])
