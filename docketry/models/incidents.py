"""Detect incidents in requests, calls and logs, and rank services as candidate root causes.

1. Treat each request, call and log line as an observation of a service that may be failing or
   slow. Slow means far above the typical latency for that service and flow.
2. Estimate each signal's baseline rate of bad observations from its non-anomalous minutes.
3. Group anomalous minutes that are close in time into incidents.
4. Score each service on evidence about its own behaviour. Symptoms seen by clients or in the
   gateway log propagate from downstream services, so they count for detection but not attribution.

Settings are not an input, so they can be used to validate the result independently.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_set,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    log2,
    percentile,
    row_number,
    sequence,
    sort_array,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from docketry import domain
from docketry.distributed.measures import LastNonNull, Lag
from docketry.distributed.ordering import Ordering
from docketry.functions.columns import explode_records, is_true, or_default, make_struct
from docketry.functions.requests import is_server_error, measured_duration
from docketry.functions.text import null_if_empty
from docketry.functions.times import MINUTE, floor_time, micros_between, add_micros
from docketry.operators.tracing import (
    attribute_time,
    build_call_ordering,
    calls_with_flow,
)
from docketry.operators.traffic import deduplicate_requests
from docketry.session import materialize

# Resolution of the log-scale duration histogram.
_BINS_PER_DOUBLING = 4

# The slow threshold is this many standard deviations above the median, and at least twice the median.
_SLOW_DEVIATIONS = 3

# An anomaly must be both significant (log-likelihood ratio) and large (excess over twice the
# baseline rate). The effect size threshold prevents false alarms from noise under heavy traffic.
_MIN_LOG_LIKELIHOOD_RATIO = 8.0
_MIN_EXCESS_RATE = 0.05

_MAX_INCIDENT_GAP = 4 * MINUTE

_SIGNAL_COLUMNS = ("seen_in", "service", "is_own", "symptom")


def incident_root_causes(
    requests: DataFrame, calls: DataFrame, log: DataFrame
) -> DataFrame:
    """Return one row per incident and service, with the most likely root cause at ``rank`` 1.

    ``symptoms`` lists the service's own symptoms, if any. ``failing_rate`` and ``slow_rate`` are
    the fractions of its observations that failed or were slow, and ``blame`` is its share of the
    incident's ``evidence``. ``hurt_requests`` counts failed or slow requests during the incident,
    and ``load_factor`` is the ratio of actual to typical traffic. ``log`` holds parsed log lines.
    """
    signal_counts = materialize(
        _with_baseline_rate(
            _aggregate_signals(_count_observations(requests, calls, log))
        )
    )
    incident_keys = ["started_at", "ended_at"]
    incident_signals = (
        signal_counts.join(_incident_minutes(signal_counts), "minute")
        .groupBy(*incident_keys, *_SIGNAL_COLUMNS, "normal_rate")
        .agg(*(F.sum(name).alias(name) for name in ("seen", "bad", "usually_seen")))
    )

    baseline = col("normal_rate")
    own_evidence = when(
        col("is_own") & _exceeds_baseline(baseline), _log_likelihood_ratio(baseline)
    )
    symptoms = sort_array(
        collect_set(when(own_evidence >= _MIN_LOG_LIKELIHOOD_RATIO, col("symptom")))
    )

    def own_symptom_rate(symptom: str) -> Column:
        is_own_symptom = col("is_own") & (col("symptom") == symptom)
        return F.sum(when(is_own_symptom, col("bad"))) / F.sum(
            when(is_own_symptom, col("seen"))
        )

    is_client_signal = col("seen_in") == "requests"
    candidates = incident_signals.groupBy(*incident_keys, "service").agg(
        null_if_empty(array_join(symptoms, " and ")).alias("symptoms"),
        own_symptom_rate("failing").alias("failing_rate"),
        own_symptom_rate("slow").alias("slow_rate"),
        or_default(F.sum(own_evidence), 0.0).alias("evidence"),
        F.sum(when(is_client_signal, col("bad"))).alias("hurt"),
        F.max(when(is_client_signal, col("seen") / col("usually_seen"))).alias("load"),
    )
    incident_window = Window.partitionBy(*incident_keys)
    evidence_share = try_divide("evidence", F.sum("evidence").over(incident_window))
    return candidates.select(
        *incident_keys,
        or_default(F.sum("hurt").over(incident_window), 0).alias("hurt_requests"),
        F.max("load").over(incident_window).alias("load_factor"),
        row_number()
        .over(incident_window.orderBy(desc("evidence"), "service"))
        .alias("rank"),
        "service",
        "symptoms",
        "failing_rate",
        "slow_rate",
        "evidence",
        or_default(evidence_share, 0.0).alias("blame"),
    )


def _count_observations(
    requests: DataFrame, calls: DataFrame, log: DataFrame
) -> DataFrame:
    """Count observations by minute, source, service, flow, outcome and duration bin."""

    def to_observations(
        df: DataFrame,
        source: str,
        is_own: Column | bool,
        failed: Column,
        duration_ms: Column,
    ) -> DataFrame:
        return df.select(
            floor_time("ts", MINUTE).alias("minute"),
            lit(source).alias("seen_in"),
            "service",
            lit(is_own).alias("is_own"),
            "flow",
            failed.alias("failed"),
            floor(_BINS_PER_DOUBLING * log2(duration_ms.cast("double") + 1)).alias(
                "bin"
            ),
        )

    gateway = lit(domain.GATEWAY)
    responses = deduplicate_requests(requests, "ts", "flow", "status", "duration_ms")
    responses = responses.withColumn("service", gateway)
    ordering = build_call_ordering(calls)
    downstream_calls = calls_with_flow(requests, calls, ordering.hot).withColumnRenamed(
        "started_at", "ts"
    )
    traces = attribute_time(requests, calls, 0, ordering).withColumn("service", gateway)

    is_error = is_server_error()
    duration_ms = measured_duration()
    # Attribute a failed response to the gateway only if no required downstream call failed.
    is_gateway_error = when(~col("let_down"), is_error)
    sources = (
        to_observations(responses, "requests", False, is_error, duration_ms),
        to_observations(downstream_calls, "calls", True, is_error, duration_ms),
        to_observations(traces, "traces", True, is_gateway_error, col("gateway_ms")),
        to_observations(
            log.filter("parsed"), "logs", col("service") != gateway, is_error, lit(None)
        ),
    )
    observations = reduce(DataFrame.unionByName, sources)
    return materialize(observations.groupBy(*observations.columns).count())


def _aggregate_signals(observations: DataFrame) -> DataFrame:
    """Count total (``seen``) and ``bad`` observations per minute and signal."""
    is_latency_sample = isnotnull("bin") & ~is_true("failed")
    group_keys = ["seen_in", "service", "flow"]

    # Faults only increase latency, so estimate the spread from the unaffected lower half.
    median, one_stddev_below = (percentile("bin", p, col("count")) for p in (0.5, 0.16))
    spread = median - one_stddev_below
    slow_threshold = median + greatest(
        _SLOW_DEVIATIONS * spread, lit(_BINS_PER_DOUBLING)
    )
    thresholds = (
        observations.filter(is_latency_sample)
        .groupBy(*group_keys)
        .agg(slow_threshold.alias("limit"))
    )

    symptoms = explode_records(
        make_struct(symptom="failing", is_bad=col("failed")),
        make_struct(
            symptom="slow", is_bad=when(is_latency_sample, col("bin") > col("limit"))
        ),
    )
    return (
        observations.join(thresholds, group_keys, "left")
        .select("*", symptoms)
        .filter(isnotnull("is_bad"))
        .groupBy("minute", *_SIGNAL_COLUMNS)
        .agg(
            F.sum("count").alias("seen"),
            F.sum(when(col("is_bad"), col("count")).otherwise(0)).alias("bad"),
        )
    )


def _with_baseline_rate(signal_counts: DataFrame) -> DataFrame:
    """Add each signal's average volume and its baseline rate, which excludes outlier minutes.

    Each window partition has at most one row per minute, regardless of traffic volume.
    """
    signal_window = Window.partitionBy(*_SIGNAL_COLUMNS)

    def pooled_rate(condition: Column) -> Column:
        bad_count, total_count = (
            F.sum(when(condition, col(name))).over(signal_window)
            for name in ("bad", "seen")
        )
        return (bad_count + 1) / (total_count + 2)

    is_outlier = _log_likelihood_ratio(col("overall")) >= _MIN_LOG_LIKELIHOOD_RATIO / 4
    return (
        signal_counts.withColumn("overall", pooled_rate(lit(True)))
        .withColumn("normal_rate", pooled_rate(~is_outlier))
        .withColumn("usually_seen", avg("seen").over(signal_window))
        .drop("overall")
    )


def _incident_minutes(signal_counts: DataFrame) -> DataFrame:
    """Return one row per incident ``minute``, with the incident's ``started_at`` and ``ended_at``."""
    baseline = col("normal_rate")
    anomalies = signal_counts.filter(
        _exceeds_baseline(baseline)
        & (_log_likelihood_ratio(baseline) >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
    ordering = Ordering.fit(anomalies, by=["minute"])
    minutes = ordering.sliced(anomalies.select("minute").distinct())
    is_same_incident = is_true(
        micros_between("previous", "minute") <= _MAX_INCIDENT_GAP + MINUTE
    )
    sessionized = ordering.scan(
        ordering.scan(minutes, previous=Lag("minute")),
        started_at=LastNonNull(when(~is_same_incident, col("minute"))),
    )
    minute_range = sequence(unix_micros("started_at"), unix_micros("last"), lit(MINUTE))
    return (
        sessionized.groupBy("started_at")
        .agg(F.max("minute").alias("last"))
        .withColumn("at", explode(minute_range))
        .select(
            "started_at",
            add_micros("last", MINUTE).alias("ended_at"),
            timestamp_micros("at").alias("minute"),
        )
    )


def _bad_rate() -> Column:
    return col("bad") / col("seen")


def _exceeds_baseline(baseline: Column) -> Column:
    return _bad_rate() >= 2 * baseline + _MIN_EXCESS_RATE


def _log_likelihood_ratio(baseline: Column) -> Column:
    """Return the binomial log-likelihood ratio if the rate is above ``baseline``, otherwise 0."""
    bad = col("bad")
    good = col("seen") - col("bad")
    good_term = when(
        good > 0, good * F.log((1 - _bad_rate()) / (1 - baseline))
    ).otherwise(0.0)
    return when(
        _bad_rate() > baseline, bad * F.log(_bad_rate() / baseline) + good_term
    ).otherwise(0.0)
