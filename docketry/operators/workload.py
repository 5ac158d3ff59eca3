"""Management reports on case backlog, officer workload and processing times."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_format,
    desc,
    explode,
    greatest,
    grouping_id,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    product,
    sequence,
    struct,
    trunc,
    when,
)

from docketry import domain
from docketry.distributed.medians import with_median_component
from docketry.distributed.skew import HotKeys
from docketry.functions.cases import (
    is_open,
    is_past_due,
    officer_label,
    sla_breached,
    time_to_close,
)
from docketry.functions.columns import explode_records, or_default, make_struct
from docketry.functions.text import null_if_empty
from docketry.functions.times import (
    DAY,
    HOUR,
    floor_div,
    timestamp_literal,
    micros_between,
    utc_date,
    utc_week_start,
)
from docketry.operators.queue import open_cases
from docketry.session import materialize

_OVERDUE_BANDS = (7, 30, 90)


def daily_backlog(cases: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return daily opened and closed counts and end-of-day backlog and overdue counts per type.

    Each case emits at most four events, regardless of how long it stays open. The backlog and
    overdue counts are running sums over those events.
    """
    opened_date = utc_date("created_at")
    closed_date = when(
        isnotnull("closed_at"), greatest(opened_date, utc_date("closed_at"))
    )
    due_date = when(
        isnotnull("sla_due_date"), greatest(opened_date, utc_date("sla_due_date"))
    )
    becomes_overdue = due_date.isNotNull() & (
        closed_date.isNull() | (due_date < closed_date)
    )
    event_dates = {
        "opened": opened_date,
        "closed": closed_date,
        "fell_overdue": when(becomes_overdue, due_date),
        "closed_overdue": when(becomes_overdue, closed_date),
    }
    events = explode_records(
        *(make_struct(event=name, day=day) for name, day in event_dates.items())
    )
    day_before = lit(first_day - timedelta(days=1))
    day_after = lit(last_day + timedelta(days=1))
    event_counts = make_struct(
        **{name: count_if(col("event") == name) for name in event_dates}
    )
    daily_counts = (
        cases.select("case_type", events)
        .filter(isnotnull("day"))
        .groupBy(
            "case_type", least(greatest("day", day_before), day_after).alias("day")
        )
        .agg(event_counts.alias("tally"))
    )

    # Each case type has at most one row per report day, plus one before and one after the range.
    running_window = Window.partitionBy("case_type").orderBy("day")
    return (
        daily_counts.groupBy("case_type")
        .agg(map_from_entries(collect_list(struct("day", "tally"))).alias("by_day"))
        .withColumn("day", explode(sequence(day_before, lit(last_day))))
        .withColumns(
            {
                name: or_default(col("by_day")[col("day")][name], 0)
                for name in event_dates
            }
        )
        .select(
            "day",
            "case_type",
            "opened",
            "closed",
            F.sum(col("opened") - col("closed")).over(running_window).alias("backlog"),
            F.sum(col("fell_overdue") - col("closed_overdue"))
            .over(running_window)
            .alias("overdue"),
        )
        .filter(col("day") > day_before)
    )


def compute_backlog_aging(cases: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate open cases by type, priority and ``band`` of days overdue."""
    overdue_micros = micros_between("sla_due_date", timestamp_literal(as_of))
    band = when(overdue_micros.isNull(), "no_deadline").when(
        overdue_micros <= 0, "not_due"
    )
    for days in _OVERDUE_BANDS:
        band = band.when(overdue_micros <= days * DAY, f"overdue_{days}")
    return (
        open_cases(cases)
        .groupBy("case_type", "priority", band.otherwise("overdue_more").alias("band"))
        .agg(
            count("*").alias("case_count"),
            count_if(null_if_empty("assigned_officer").isNull()).alias("unassigned"),
            (avg(micros_between("created_at", timestamp_literal(as_of))) / DAY).alias(
                "mean_age_days"
            ),
        )
    )


def compute_officer_workload(
    cases: DataFrame, notes: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each officer's dashboard metrics, note count and rank by number of open cases."""
    case_metrics = cases.groupBy(officer_label().alias("officer")).agg(
        count("*").alias("total_cases"),
        count_if(is_open()).alias("open_cases"),
        count_if(sla_breached(as_of)).alias("breached"),
        (avg(time_to_close()) / DAY).alias("mean_days_to_close"),
    )
    note_counts = notes.groupBy(col("author").alias("officer")).count()
    officers = materialize(
        case_metrics.join(note_counts, "officer", "left").select(
            *case_metrics.columns, or_default("count", 0).alias("notes_written")
        )
    )

    # For n cases, open counts sum to at most n, so this ranks at most sqrt(2n) + 1 distinct values.
    cumulative_officers = F.sum("count").over(Window.orderBy(desc("open_cases")))
    ranks = (
        officers.groupBy("open_cases")
        .count()
        .select(
            "open_cases", (cumulative_officers - col("count") + 1).alias("load_rank")
        )
    )
    return officers.join(broadcast(ranks), "open_cases").select(
        *officers.columns, "load_rank"
    )


def compute_sla_compliance(cases: DataFrame, as_of: datetime) -> DataFrame:
    """Roll up SLA compliance by month, type and priority for cases whose deadline has passed."""
    group_cols = ("month", "case_type", "priority")
    outcomes = {
        "on_time": col("closed_at") <= col("sla_due_date"),
        "closed_late": col("closed_at") > col("sla_due_date"),
        "not_closed": isnull("closed_at"),
    }
    outcome_counts = (
        cases.filter(is_past_due(as_of))
        .withColumn("month", trunc(utc_date("created_at"), "month"))
        .groupBy(*group_cols)
        .agg(*(count_if(condition).alias(name) for name, condition in outcomes.items()))
        .withColumn("month", date_format("month", "yyyy-MM"))
    )
    depth = len(group_cols) - bit_count(grouping_id())
    return (
        outcome_counts.rollup(*group_cols)
        .agg(depth.alias("depth"), *(F.sum(name).alias(name) for name in outcomes))
        .select(
            "depth",
            *(or_default(name, "ALL").alias(name) for name in group_cols),
            *outcomes,
            (col("on_time") / sum(map(col, outcomes))).alias("compliance"),
        )
    )


def find_stale_open_cases(
    cases: DataFrame, notes: DataFrame, as_of: datetime, idle_threshold: timedelta
) -> DataFrame:
    """Return open cases that have had no update or note for longer than ``idle_threshold``."""
    latest_notes = notes.groupBy("case_id").agg(
        F.max(struct("created_at", "id", "author")).alias("note")
    )
    cutoff = timestamp_literal(as_of - idle_threshold)
    last_activity = greatest("updated_at", "note.created_at")
    return (
        open_cases(cases)
        .filter(col("updated_at") < cutoff)
        .join(latest_notes, col("id") == col("case_id"), "left")
        .filter(last_activity < cutoff)
        .select(
            "id",
            "status",
            "assigned_officer",
            last_activity.alias("last_activity"),
            floor_div(
                micros_between(last_activity, timestamp_literal(as_of)), DAY
            ).alias("idle_days"),
            col("note.id").alias("last_note_id"),
            col("note.author").alias("last_author"),
        )
    )


def first_response_times(cases: DataFrame, notes: DataFrame) -> DataFrame:
    """Return the mean and exact median time to first human note, per intake week and priority."""
    human_notes = notes.filter(
        ~col("author").isin(domain.INTAKE_AUTHOR, domain.DECISION_AUTHOR)
    )
    responses = human_notes.select("case_id", "id", col("created_at").alias("noted_at"))
    filings = cases.select(col("id").alias("case_id"), "priority", "created_at")
    week = utc_week_start("created_at").alias("week")
    response_times = (
        HotKeys.find(notes, "case_id")
        .join(responses, filings, "inner", "id")
        .filter(col("noted_at") >= col("created_at"))
        .groupBy("case_id", week, "priority")
        .agg(F.min(micros_between("created_at", "noted_at")).alias("wait"))
    )

    # In each group, the row with a null wait holds the total case count.
    histogram = (
        response_times.drop("case_id")
        .unionByName(filings.select(week, "priority"), allowMissingColumns=True)
        .groupBy("week", "priority", "wait")
        .count()
    )
    responded_count = _sum_counts_where(isnotnull("wait"))
    total_wait = F.sum(col("wait").cast("double") * col("count"))
    return (
        with_median_component(histogram, ["week", "priority"], "wait", "count")
        .groupBy("week", "priority")
        .agg(
            _sum_counts_where(isnull("wait")).alias("case_count"),
            or_default(responded_count, 0).alias("responded"),
            (total_wait / responded_count / HOUR).alias("mean_hours"),
            (avg("middle") / HOUR).alias("median_hours"),
        )
    )


def closure_curve(cases: DataFrame, as_of: datetime) -> DataFrame:
    """Return the Kaplan-Meier estimate of the fraction of cases still open, by type and age in days.

    Unlike a mean over closed cases, this includes unclosed cases, right-censored at ``as_of``.
    """
    observed_micros = micros_between(
        "created_at", coalesce("closed_at", timestamp_literal(as_of))
    )
    type_window = Window.partitionBy("case_type")
    survival_rate = 1 - col("closed") / col("at_risk")
    return (
        cases.filter(observed_micros >= 0)
        .groupBy("case_type", floor_div(observed_micros, DAY).cast("int").alias("days"))
        .agg(count("*").alias("last_seen"), count("closed_at").alias("closed"))
        .withColumn(
            "at_risk", F.sum("last_seen").over(type_window.orderBy(desc("days")))
        )
        .filter(col("closed") > 0)
        .withColumn(
            "still_open", product(survival_rate).over(type_window.orderBy("days"))
        )
        .select("case_type", "days", "at_risk", "closed", "still_open")
    )


def _sum_counts_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")))
