"""Filter, rank and paginate the cases in the work queue."""

import re
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    rlike,
    row_number,
    sort_array,
    struct,
    unix_micros,
    when,
)

from docketry import domain
from docketry.distributed.measures import RowNumber
from docketry.distributed.ordering import Ordering
from docketry.functions.cases import is_open, officer_label, priority_rank, sla_breached
from docketry.functions.columns import all_of, any_of, or_default
from docketry.functions.text import pattern_to_regex, search_pattern
from docketry.functions.times import floor_div
from docketry.sources.schemas import CASE_COLUMNS

# Highest priority first, then earliest deadline. The id breaks ties for deterministic pagination.
QUEUE_ORDER = ("priority_rank", "due_rank", "id")

_NO_DEADLINE = 2**63 - 1

# Positions beyond this page would overflow a bigint.
_MAX_PAGE_NUMBER = (2**63 - 1) // domain.MAX_PAGE_SIZE

# Top-k buffers offset + page size rows in each task, so deeper pages use a global ranking instead.
_MAX_TOP_K = 1_000


@dataclass(frozen=True)
class QueueFilter:
    """Filter conditions, combined with AND. None, empty strings and False are ignored."""

    status: str | None = None
    case_type: str | None = None
    priority: str | None = None
    q: str | None = None
    sla_breached: bool = False


@dataclass(frozen=True)
class Page:
    number: int = 1
    size: int = domain.DEFAULT_PAGE_SIZE

    @classmethod
    def parse(cls, number: int | str | None, size: int | str | None) -> Self:
        """Parse pagination parameters, applying defaults and clamping to the allowed range."""
        number = _parse_int(number, "page", default=1)
        size = _parse_int(size, "page size", default=domain.DEFAULT_PAGE_SIZE)
        return cls(
            min(_MAX_PAGE_NUMBER, max(1, number)),
            min(domain.MAX_PAGE_SIZE, max(1, size)),
        )

    @property
    def offset(self) -> int:
        return (self.number - 1) * self.size


def filter_by_attributes(
    cases: DataFrame,
    status: str | None = None,
    case_type: str | None = None,
    priority: str | None = None,
) -> DataFrame:
    """Filter cases by exact match on each attribute provided."""
    criteria = {"status": status, "case_type": case_type, "priority": priority}
    return cases.filter(
        all_of(col(name) == value for name, value in criteria.items() if value)
    )


def search_cases(cases: DataFrame, query: str) -> DataFrame:
    """Return cases whose citizen name or case number contains ``query`` (wildcards allowed)."""
    regex = pattern_to_regex(search_pattern(lit(query)))
    search_columns = ("citizen_name", "case_number")
    return cases.filter(
        any_of(rlike(lower(column), regex) for column in search_columns)
    )


def open_cases(cases: DataFrame) -> DataFrame:
    return cases.filter(is_open())


def filter_breached_cases(cases: DataFrame, as_of: datetime) -> DataFrame:
    return cases.filter(sla_breached(as_of))


def with_sla_breached(cases: DataFrame, as_of: datetime) -> DataFrame:
    return cases.withColumn("sla_breached", sla_breached(as_of))


def filter_queue(
    cases: DataFrame, queue_filter: QueueFilter, as_of: datetime
) -> DataFrame:
    """Return the cases that match every condition in ``queue_filter``."""
    matches = filter_by_attributes(
        cases, queue_filter.status, queue_filter.case_type, queue_filter.priority
    )
    if queue_filter.sla_breached:
        matches = filter_breached_cases(matches, as_of)
    return search_cases(matches, queue_filter.q) if queue_filter.q else matches


def count_queue_matches(
    cases: DataFrame, queue_filter: QueueFilter, as_of: datetime
) -> DataFrame:
    """Return one row with the ``total`` number of matches before pagination."""
    return filter_queue(cases, queue_filter, as_of).agg(count("*").alias("total"))


def with_queue_sort_key(cases: DataFrame) -> DataFrame:
    """Add the ``QUEUE_ORDER`` sort columns. Null deadlines sort last."""
    due_rank = or_default(unix_micros("sla_due_date"), _NO_DEADLINE)
    return cases.withColumns({"priority_rank": priority_rank(), "due_rank": due_rank})


def triage_order(
    cases: DataFrame, page_size: int = domain.DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Add each case's ``priority_rank``, queue ``position`` and ``page``."""
    keyed_cases = with_queue_sort_key(cases)
    ranked = Ordering.fit(keyed_cases, QUEUE_ORDER).scan(
        keyed_cases, position=RowNumber()
    )
    page = floor_div(col("position") - 1, page_size) + 1
    return ranked.withColumn("page", page).drop("due_rank")


def build_queue_document(
    cases: DataFrame, queue_filter: QueueFilter, as_of: datetime, page: Page
) -> DataFrame:
    """Return one page as a single front-end response record, with ``items`` and ``total``."""
    matches = filter_queue(cases, queue_filter, as_of)
    if page.offset + page.size <= _MAX_TOP_K:
        page_rows = (
            with_queue_sort_key(matches)
            .orderBy(*QUEUE_ORDER)
            .offset(page.offset)
            .limit(page.size)
        )
    else:
        page_rows = with_queue_sort_key(
            triage_order(matches, page.size).filter(col("page") == page.number)
        )

    item = struct(*CASE_COLUMNS, sla_breached(as_of).alias("sla_breached")).alias(
        "item"
    )
    items = sort_array(collect_list(struct(*QUEUE_ORDER, item)))["item"]
    return page_rows.agg(items.alias("items")).select(
        "items",
        count_queue_matches(cases, queue_filter, as_of).scalar().alias("total"),
        lit(page.number).alias("page"),
        lit(page.size).alias("pageSize"),
    )


def get_queue_page(
    cases: DataFrame, queue_filter: QueueFilter, as_of: datetime, page: Page
) -> DataFrame:
    """Return one page of matches, each with its ``position``, SLA breach flag and the ``total``."""
    position = col("pos").cast("bigint") + page.offset + 1
    exploded = build_queue_document(cases, queue_filter, as_of, page).select(
        posexplode("items"), "total"
    )
    return exploded.select(position.alias("position"), "col.*", "total")


def get_page_summary(
    cases: DataFrame, queue_filter: QueueFilter, as_of: datetime, page: Page
) -> DataFrame:
    """Return one row of pagination metadata for ``page``."""
    total = count_queue_matches(cases, queue_filter, as_of)
    return total.select(
        *pagination_columns(col("total"), lit(page.number), lit(page.size))
    )


def pagination_columns(total: Column, page: Column, size: Column) -> list[Column]:
    """Build pagination metadata columns. Past the last page, ``first_row`` exceeds ``last_row``."""
    page = page.cast("bigint")
    return [
        page.alias("page"),
        size.cast("int").alias("page_size"),
        total.alias("total"),
        when(total == 0, 0).otherwise((page - 1) * size + 1).alias("first_row"),
        least(total, page * size).alias("last_row"),
        greatest(floor_div(total + size - 1, size), lit(1)).alias("page_count"),
    ]


def build_officer_worklists(cases: DataFrame, as_of: datetime, limit: int) -> DataFrame:
    """Return the top ``limit`` open cases per officer, in queue order.

    Spark applies the per-officer limit to each input partition before the shuffle.
    """
    officer_window = Window.partitionBy("officer").orderBy(*QUEUE_ORDER)
    return (
        with_queue_sort_key(open_cases(cases))
        .withColumn("officer", officer_label())
        .withColumn("position", row_number().over(officer_window))
        .filter(col("position") <= limit)
        .select(
            "officer",
            "position",
            col("id").alias("case_id"),
            "priority",
            "sla_due_date",
            sla_breached(as_of).alias("sla_breached"),
        )
    )


def _parse_int(value: int | str | None, param_name: str, default: int) -> int:
    if value is None or value == "":
        return default
    if not re.fullmatch("-?[0-9]+", str(value)):
        raise ValueError(f"{param_name} must be a whole number, not {value!r}")
    return int(value)
