"""Mine case notes for status transitions, workflow paths and groups of linked cases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from docketry import domain
from docketry.distributed.components import connected_components
from docketry.distributed.measures import PrecedingMax, LastNonNull, Lag
from docketry.distributed.skew import HotKeys
from docketry.functions.cases import (
    parse_audit_status,
    extract_case_numbers,
    is_audit_note,
    is_terminal,
)
from docketry.functions.columns import (
    explode_records,
    or_default,
    make_struct,
    translate,
)
from docketry.functions.draws import option_at
from docketry.functions.times import HOUR, micros_between
from docketry.operators.detail import note_order
from docketry.session import materialize

# Routes are encoded as strings with one digit per status.
_STATUS_TO_DIGIT = {status: str(index) for index, status in enumerate(domain.STATUSES)}
_OPEN_STATUS_DIGITS = "".join(
    _STATUS_TO_DIGIT[status] for status in domain.OPEN_STATUSES
)

# Sink state for cases that reach a status with no observed outgoing transition.
_NO_OUTCOME = "nowhere"


def extract_status_changes(cases: DataFrame, notes: DataFrame) -> DataFrame:
    """Return one status transition per audit note of a known case, with its ``wait`` time.

    ``decided`` is true if the case had already reached a terminal status before the transition.
    """
    # The case row has a null note timestamp, so it sorts first and supplies the initial New status.
    event_time = col("created_at").alias("at")
    initial_events = cases.select(
        col("id").alias("case_id"),
        "case_type",
        lit(domain.INITIAL_STATUS).alias("status"),
        event_time,
    )
    audit_events = notes.filter(is_audit_note()).select(
        "case_id", "created_at", "id", parse_audit_status().alias("status"), event_time
    )
    history = note_order(notes).scan(
        audit_events.unionByName(initial_events, allowMissingColumns=True),
        case_type=LastNonNull("case_type"),
        previous=Lag(struct("status", "at")),
        decided=PrecedingMax(is_terminal()),
    )
    return history.filter(isnotnull("case_type") & isnotnull("previous")).select(
        "case_id",
        "case_type",
        col("previous.status").alias("from_status"),
        col("status").alias("to_status"),
        micros_between("previous.at", "at").alias("wait"),
        "decided",
    )


def status_transitions(transitions: DataFrame) -> DataFrame:
    """Aggregate each transition per case type: count, distinct cases, mean wait and share."""
    from_status_window = Window.partitionBy("case_type", "from_status")
    return (
        transitions.groupBy("case_type", "from_status", "to_status")
        .agg(
            count("*").alias("moves"),
            count_distinct("case_id").alias("case_count"),
            (avg("wait") / HOUR).alias("mean_hours"),
        )
        .withColumn("share", col("moves") / F.sum("moves").over(from_status_window))
    )


def outcome_odds(cases: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compute the probability of each first decision from each open status, per case type.

    The transitions up to a first decision define an absorbing Markov chain. It is solved exactly by
    state elimination: each open status is removed in turn and its incoming flow is redistributed to
    its successors. This needs no subtraction, so it is numerically stable and handles statuses from
    which no decision is reachable.
    """
    targets = [*domain.STATUSES, _NO_OUTCOME]

    def edge_name(source: str, target: str) -> str:
        return f"{source} to {target}"

    def edge_count(source: str, target: str) -> Column:
        is_edge = (col("from_status") == source) & (col("to_status") == target)
        return F.sum(when(is_edge, col("count")).otherwise(0.0)).alias(
            edge_name(source, target)
        )

    counts = (
        transitions.filter(~col("decided"))
        .groupBy("case_type", "from_status", "to_status")
        .count()
    )
    matrix = (
        counts.unionByName(
            cases.select("case_type").distinct(), allowMissingColumns=True
        )
        .groupBy("case_type")
        .agg(
            *(
                edge_count(source, target)
                for source in domain.OPEN_STATUSES
                for target in targets
            )
        )
    )
    for eliminated in domain.OPEN_STATUSES:
        targets.remove(eliminated)
        outflow = sum(col(edge_name(eliminated, target)) for target in targets)
        normalized = {
            edge_name(eliminated, target): or_default(
                try_divide(edge_name(eliminated, target), outflow),
                float(target == _NO_OUTCOME),
            )
            for target in targets
        }
        redistributed = {
            edge_name(source, target): col(edge_name(source, target))
            + col(edge_name(source, eliminated)) * col(edge_name(eliminated, target))
            for source in domain.OPEN_STATUSES
            for target in targets
            if source != eliminated
        }
        matrix = matrix.withColumns(normalized).withColumns(redistributed)

    probabilities = (
        make_struct(
            from_status=source,
            outcome=outcome,
            probability=col(edge_name(source, outcome)),
        )
        for source in domain.OPEN_STATUSES
        for outcome in domain.TERMINAL_STATUSES
    )
    return matrix.select("case_type", explode_records(*probabilities))


def workflow_paths(cases: DataFrame, notes: DataFrame) -> DataFrame:
    """Count the cases on each distinct status path and flag the paths that reopen a case.

    Cases with many notes (hot keys) are pre-aggregated per slice to one digit per status change.
    """
    ordering = note_order(notes)
    audit_events = notes.filter(is_audit_note()).select(
        "case_id",
        "created_at",
        "id",
        translate(parse_audit_status(), _STATUS_TO_DIGIT).alias("route"),
    )
    is_hot_key = ordering.hot.is_hot()
    hot_segments = (
        ordering.sliced(audit_events.filter(is_hot_key))
        .groupBy("case_id", ordering.slice_column)
        .agg(
            F.min(struct("created_at", "id")).alias("first"),
            _concat_route_segments().alias("route"),
        )
        .select("case_id", "first.*", "route")
    )
    initial_events = cases.select(
        col("id").alias("case_id"),
        lit(_STATUS_TO_DIGIT[domain.INITIAL_STATUS]).alias("route"),
    )
    routes = (
        audit_events.filter(~is_hot_key)
        .unionByName(hot_segments)
        .unionByName(initial_events, allowMissingColumns=True)
        .groupBy("case_id")
        .agg(
            _concat_route_segments().alias("route"),
            bool_or(isnull("id")).alias("is_known"),
        )
        .filter("is_known")
    )
    statuses = transform(
        split("route", ""), lambda digit: option_at(domain.STATUSES, digit)
    )
    return (
        routes.groupBy("route")
        .count()
        .select(
            array_join(statuses, ">").alias("path"),
            length("route").alias("path_length"),
            col("count").alias("case_count"),
            col("route")
            .rlike(f"[^{_OPEN_STATUS_DIGITS}][{_OPEN_STATUS_DIGITS}]")
            .alias("reopened"),
        )
    )


def linked_case_groups(cases: DataFrame, notes: DataFrame) -> DataFrame:
    """Assign each case to its connected component, using case mentions in notes as edges."""
    mentions = materialize(
        notes.filter(col("body").contains(domain.CASE_NUMBER_PREFIX))
        .select(
            col("case_id").alias("a"),
            explode(extract_case_numbers()).alias("case_number"),
        )
        .distinct()
    )
    target_cases = cases.select("case_number", col("id").alias("b"))
    source_cases = cases.select(col("id").alias("a"))
    edges = HotKeys.find(mentions, "case_number").join(
        mentions, target_cases, "inner", "a"
    )
    edges = HotKeys.find(mentions, "a").join(edges, source_cases, "left_semi", "b")
    return (
        cases.select(col("id").alias("node"))
        .join(connected_components(edges).hint("merge"), "node", "left")
        .select(
            col("node").alias("case_id"),
            coalesce("group_id", "node").alias("group_id"),
            or_default("group_size", 1).alias("group_size"),
        )
    )


def _concat_route_segments() -> Column:
    """Concatenate route segments in order, collapsing consecutive duplicate statuses."""
    segments = sort_array(collect_list(struct("created_at", "id", "route")))["route"]
    return regexp_replace(array_join(segments, ""), r"(.)(?=\1)", "")
