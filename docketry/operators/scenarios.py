"""Measure how traffic responds to fault scenarios and to the target request rate."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    map_from_entries,
    max_by,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from docketry import domain
from docketry.distributed.measures import Lead, Lag, RunningSum
from docketry.distributed.ordering import Ordering
from docketry.distributed.skew import skew_join
from docketry.functions.columns import explode_records, or_default, make_struct
from docketry.functions.requests import is_ok, measured_duration
from docketry.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    add_micros,
    to_micros,
    wide,
)
from docketry.operators.settings import LEVEL, SWITCH, get_field_history, settings_as_of
from docketry.operators.traffic import deduplicate_requests
from docketry.session import materialize

_MAX_TIMESTAMP = 2**63 - 1


def tag_requests(
    requests: DataFrame,
    settings: DataFrame,
    patches: DataFrame,
    *columns: str,
    fields: Collection[str] = (SWITCH, LEVEL),
) -> DataFrame:
    """Return deduplicated requests with ``columns`` and each scenario's state at request start."""
    facts = deduplicate_requests(requests, "ts", *columns)
    return settings_as_of(
        facts,
        settings,
        patches,
        domain.SCENARIO_PREFIXES,
        fields,
        key="request_id",
        like=requests,
    )


def compute_scenario_impact(
    requests: DataFrame, settings: DataFrame, patches: DataFrame
) -> DataFrame:
    """Compute the failure rate and mean duration per flow, with each scenario on and off."""
    flag_columns = {
        name: f"{prefix}_on" for name, prefix in domain.SCENARIO_PREFIXES.items()
    }
    metrics = _request_metrics()
    per_scenario = (
        make_struct(setting=name, enabled=col(flag))
        for name, flag in flag_columns.items()
    )
    return (
        tag_requests(
            requests,
            settings,
            patches,
            "flow",
            "status",
            "duration_ms",
            fields=[SWITCH],
        )
        .groupBy("flow", *flag_columns.values())
        .agg(*(F.sum(value).alias(name) for name, value in metrics.items()))
        .select(explode_records(*per_scenario), "flow", *metrics)
        .groupBy("setting", "enabled", "flow")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("failed").alias("failed"),
            (F.sum("failed") / F.sum("requests")).alias("failure_rate"),
            _mean(F.sum("total_ms"), F.sum("timed")).alias("mean_duration_ms"),
        )
    )


def find_episodes(settings: DataFrame, patches: DataFrame) -> DataFrame:
    """Return each interval from a patch enabling a scenario to the next disabling it, if any."""
    # When several patches share a timestamp, only the last takes effect.
    is_enabled = max_by(col("value") == 1, or_default("seq", 0))
    states = materialize(
        get_field_history(settings, patches, domain.SCENARIOS, [SWITCH])
        .groupBy("setting", "ts")
        .agg(is_enabled.alias("enabled"))
    )
    ordering = Ordering.fit(states, by=["ts"], within=["setting"])
    with_previous = ordering.scan(ordering.sliced(states), was_enabled=Lag("enabled"))
    transitions = with_previous.filter(col("enabled") != col("was_enabled"))
    return (
        ordering.scan(transitions, ended_at=Lead("ts"))
        .filter("enabled")
        .select("setting", col("ts").alias("started_at"), "ended_at")
    )


def compare_episodes(
    requests: DataFrame, episodes: DataFrame, lookback: timedelta
) -> DataFrame:
    """Compare traffic during each of the ``episodes`` with the ``lookback`` window before it.

    Metrics are differences of running totals at the episode boundaries, so each request is
    processed once regardless of how many episodes overlap it. Requests not separated by a boundary
    are pre-aggregated by minute, so only deduplication shuffles individual requests.
    """
    max_ts = timestamp_micros(lit(_MAX_TIMESTAMP))
    boundaries = materialize(episodes).select(
        "*",
        explode_records(
            make_struct(
                ts=add_micros("started_at", -to_micros(lookback)), before=-1, during=0
            ),
            make_struct(ts=col("started_at"), before=1, during=-1),
            make_struct(ts=coalesce("ended_at", max_ts), before=0, during=1),
        ),
    )
    metrics = _request_metrics()
    timeline = materialize(
        _coarsen_timestamps(
            deduplicate_requests(requests, "ts", "status", "duration_ms"), boundaries
        )
        .groupBy("ts")
        .agg(*(F.sum(value).alias(name) for name, value in metrics.items()))
        .unionByName(boundaries, allowMissingColumns=True)
        .withColumn("is_traffic", isnull("setting"))
    )
    # False sorts first, so a boundary precedes requests with the same timestamp.
    running_totals = Ordering.fit(timeline, by=["ts", "is_traffic"]).scan(
        timeline, **{name: RunningSum(name) for name in metrics}
    )

    def aggregate_period(period: str) -> list[Column]:
        totals = {name: F.sum(col(name) * col(period)) for name in metrics}
        return [
            totals["requests"].alias(f"{period}_requests"),
            totals["failed"].alias(f"{period}_failed"),
            _mean(totals["total_ms"], totals["timed"]).alias(f"{period}_mean_ms"),
        ]

    boundary_totals = running_totals.filter(~col("is_traffic"))
    return boundary_totals.groupBy(*episodes.columns).agg(
        *aggregate_period("during"), *aggregate_period("before")
    )


def compare_rate_to_target(
    requests: DataFrame, settings: DataFrame, patches: DataFrame
) -> DataFrame:
    """Return the observed and target request rates for every minute of each hour with traffic."""
    minute, hour = col("minute"), col("hour")
    minute_counts = materialize(
        deduplicate_requests(
            requests, unix_micros(floor_time("ts", MINUTE)).alias("minute")
        )
        .groupBy("minute")
        .count()
        .groupBy((minute - pmod(minute, lit(HOUR))).alias("hour"))
        .agg(map_from_entries(collect_list(struct(minute, "count"))).alias("counts"))
        .withColumn("minute", explode(sequence(hour, hour + HOUR - 1, lit(MINUTE))))
        .select(
            timestamp_micros(minute).alias("ts"),
            or_default(col("counts")[minute], 0).alias("requests"),
        )
    )
    with_load = settings_as_of(
        minute_counts, settings, patches, {domain.LOAD_SETTING: "load"}
    )
    return with_load.select(
        col("ts").alias("window_start"),
        "requests",
        (col("requests") / (MINUTE // SECOND)).alias("observed_rps"),
        when(col("load_on"), col("load_level"))
        .otherwise(0)
        .cast("int")
        .alias("target_rps"),
    )


def _coarsen_timestamps(requests: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Round each request's ``ts`` down towards the start of its minute without crossing a boundary.

    Only requests between two boundaries in the same minute keep their original timestamp. The
    lookup table has one row per minute with a boundary, so its size is limited by the time range.
    """
    micros = unix_micros("ts")
    minute = unix_micros(floor_time("ts", MINUTE))
    boundary_minutes = boundaries.groupBy(minute.alias("minute")).agg(
        F.min(micros).alias("first_edge"), F.max(micros).alias("last_edge")
    )
    with_minute = requests.withColumn("minute", minute)
    joined = skew_join(
        with_minute, boundary_minutes, ["minute"], "left", spread_by="request_id"
    )
    rounded_micros = (
        when(micros >= col("last_edge"), col("last_edge"))
        .when(micros >= col("first_edge"), micros)
        .otherwise(col("minute"))
    )
    return joined.withColumn("ts", timestamp_micros(rounded_micros)).select(
        *requests.columns
    )


def _request_metrics() -> dict[str, Column]:
    """Return the per-request expression to sum for each metric."""
    return {
        "requests": lit(1),
        "failed": (~is_ok()).cast("int"),
        "timed": measured_duration().isNotNull().cast("int"),
        "total_ms": wide(measured_duration()),
    }


def _mean(total: Column, count: Column) -> Column:
    return try_divide(total.cast("double"), count)
