"""Work queue jobs, for a single request or for all logged requests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docketry.domain import DEFAULT_PAGE_SIZE, SNAPSHOT_TIME
from docketry.operators import queue, queue_requests
from docketry.operators.search import find_search_hits
from docketry.sources.tables import read_table, read_tables


def overdue_queue_page(
    spark: SparkSession,
    data_dir: str,
    status: str | None = None,
    case_type: str | None = None,
    priority: str | None = None,
    q: str | None = None,
    only_overdue: bool = True,
    page: int | str = 1,
    page_size: int | str = DEFAULT_PAGE_SIZE,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Return one page of overdue cases, most urgent first, with the total match count."""
    queue_filter = queue.QueueFilter(status, case_type, priority, q, only_overdue)
    cases = read_table(spark, data_dir, "cases")
    return queue.get_queue_page(
        cases, queue_filter, as_of, queue.Page.parse(page, page_size)
    )


def page_summary(
    spark: SparkSession,
    data_dir: str,
    status: str | None = None,
    case_type: str | None = None,
    priority: str | None = None,
    q: str | None = None,
    only_overdue: bool = True,
    page: int | str = 1,
    page_size: int | str = DEFAULT_PAGE_SIZE,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Return one row of pagination metadata for ``overdue_queue_page``, even for an empty page."""
    queue_filter = queue.QueueFilter(status, case_type, priority, q, only_overdue)
    cases = read_table(spark, data_dir, "cases")
    return queue.get_page_summary(
        cases, queue_filter, as_of, queue.Page.parse(page, page_size)
    )


def breached_cases(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return all open cases past their SLA deadline, unpaginated, for escalation."""
    return queue.filter_breached_cases(read_table(spark, data_dir, "cases"), as_of)


def triage_order(
    spark: SparkSession, data_dir: str, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return each case's position and page number in the unfiltered queue."""
    ranked = queue.triage_order(read_table(spark, data_dir, "cases"), page_size)
    return ranked.select("id", "priority_rank", "sla_due_date", "position", "page")


def officer_next_cases(
    spark: SparkSession,
    data_dir: str,
    length: int = 10,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Return a worklist of the most urgent open cases for each officer."""
    return queue.build_officer_worklists(
        read_table(spark, data_dir, "cases"), as_of, length
    )


def search_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cases that match each logged search query by citizen name or case number."""
    requests, cases = read_tables(spark, data_dir, "api_requests", "cases")
    hits = find_search_hits(cases, requests.select("params.q"))
    return hits.select("q", col("id").alias("case_id"), "case_number", "citizen_name")


def serve_queue_requests(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the page of cases for each distinct logged queue request."""
    requests, cases = read_tables(spark, data_dir, "api_requests", "cases")
    return queue_requests.serve_queue_requests(requests, cases, as_of)


def queue_page_summaries(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return pagination metadata (rows x to y of n) for each distinct logged queue request."""
    requests, cases = read_tables(spark, data_dir, "api_requests", "cases")
    return queue_requests.summarize_queue_requests(requests, cases, as_of)
