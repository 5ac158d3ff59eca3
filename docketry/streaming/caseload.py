"""Streaming views of the caseload, updated by status commands that may arrive out of order.

Each view stores, per case, the current status and the ``seq`` that set it. A command is applied
only if its ``seq`` is higher, so duplicate and late commands need no special handling.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from docketry.distributed.skew import HotKeys, broadcast_if_small
from docketry.functions.cases import is_open, is_past_due
from docketry.functions.columns import explode_records, is_true, or_default, make_struct
from docketry.operators.commands import select_status_commands
from docketry.session import materialize
from docketry.sources.lookups import build_key_range_filter
from docketry.sources.store import Empty, Replace, Update, Upsert, Version
from docketry.streaming.sink import Sink


def keep_dashboard(
    commands: DataFrame, cases: DataFrame, as_of: datetime, sink: Sink
) -> StreamingQuery:
    """Maintain the ``counts`` table: case and SLA breach counts per case type and status."""
    states = _build_initial_states(
        cases, "case_type", is_true(is_past_due(as_of)).alias("past_due")
    )
    counts = _sum_counts(_to_weighted_counts(states.withColumn("weight", lit(1))))
    sink.begin_with(
        {"states": Replace(states, sort_by=["case_id"]), "counts": Replace(counts)}
    )
    return sink.start(select_status_commands(commands), _update_counts)


def keep_breach_alerts(
    commands: DataFrame, cases: DataFrame, watch_from: datetime, sink: Sink
) -> StreamingQuery:
    """Alert on each case due at or after ``watch_from`` that is open when its SLA deadline passes.

    The event-time clock is the maximum ``ts`` of all commands. A late command timestamped before a
    deadline corrects or retracts the alert. Read the alerts with ``standing_alerts``.
    """
    monitored = _build_initial_states(
        cases.filter(~is_past_due(watch_from)), "sla_due_date"
    )
    # Range partitioning lets case lookups skip files; sorting lets deadline filters skip pages.
    clustered = monitored.repartitionByRange("case_id").sortWithinPartitions(
        "sla_due_date"
    )
    sink.begin_with(
        {
            "states": Replace(clustered),
            "alerts": Empty(_evaluate_sla_breaches(monitored).schema),
        }
    )
    return sink.start(commands, _update_alerts)


def _build_initial_states(cases: DataFrame, *columns: Column | str) -> DataFrame:
    null_seq = lit(None).cast("bigint").alias("seq")
    return cases.select(col("id").alias("case_id"), *columns, "status", null_seq)


def _change_struct() -> Column:
    return struct("seq", "status")


def _is_newer() -> Column:
    return or_default(col("change.seq") > col("seq"), True)


def _apply_transitions(transitions: DataFrame) -> DataFrame:
    new_values = {"status": col("change.status"), "seq": col("change.seq")}
    return transitions.withColumns(new_values).drop("change")


def _to_weighted_counts(states: DataFrame) -> DataFrame:
    breached = when(col("past_due") & is_open(), col("weight")).otherwise(0)
    return states.select(
        "case_type",
        "status",
        col("weight").alias("case_count"),
        breached.alias("breached"),
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("case_type", "status")
        .agg(
            F.sum("case_count").alias("case_count"), F.sum("breached").alias("breached")
        )
        .filter(col("case_count") > 0)
    )


def _update_counts(requests: DataFrame, version: Version) -> Update:
    by_case = requests.groupBy("case_id")
    latest_changes = broadcast_if_small(
        by_case.agg(F.max(_change_struct()).alias("change"))
    )
    pruned_states = version.table("states").filter(
        build_key_range_filter(latest_changes, "case_id")
    )
    transitions = materialize(
        pruned_states.join(latest_changes, "case_id").filter(_is_newer())
    )
    status_deltas = explode_records(
        make_struct(status=col("status"), weight=-1),
        make_struct(status=col("change.status"), weight=1),
    )
    count_deltas = _to_weighted_counts(
        transitions.select("case_type", "past_due", status_deltas)
    )
    counts = _sum_counts(version.table("counts").unionByName(count_deltas))
    return Update(
        {
            "states": Upsert(_apply_transitions(transitions), ["case_id"]),
            "counts": Replace(counts),
        }
    )


def _evaluate_sla_breaches(states: DataFrame) -> DataFrame:
    return states.select(
        "case_id",
        "sla_due_date",
        col("status").alias("status_at_due"),
        is_open().alias("stands"),
    )


def _update_alerts(commands: DataFrame, version: Version) -> Update:
    previous_clock = lit(version.labels.get("clock"))
    (clock,) = commands.agg(greatest(F.max(unix_micros("ts")), previous_clock)).first()

    states = version.table("states")
    requests = select_status_commands(commands).select(
        "case_id", "ts", _change_struct().alias("change")
    )
    pruned_states = states.filter(build_key_range_filter(commands, "case_id"))
    updated_states = materialize(
        _apply_transitions(
            HotKeys.find(commands, "case_id")
            .join(requests.distinct(), pruned_states, "inner", "change")
            .filter((col("ts") <= col("sla_due_date")) & _is_newer())
            .groupBy(*states.columns)
            .agg(F.max("change").alias("change"))
        )
    )

    due_date = col("sla_due_date")
    is_due = due_date < timestamp_micros(lit(clock))
    was_due = is_true(due_date < timestamp_micros(previous_clock))
    newly_breached = states.filter(is_due & ~was_due & is_open()).join(
        updated_states, "case_id", "left_anti"
    )
    alerts = _evaluate_sla_breaches(
        newly_breached.unionByName(updated_states.filter(is_due))
    )
    changes = {
        "states": Upsert(updated_states, ["case_id"]),
        "alerts": Upsert(alerts, ["case_id"]),
    }
    return Update(changes, {"clock": clock})
