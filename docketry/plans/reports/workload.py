"""Reports on case volume, officer workload and processing times."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from docketry.domain import SNAPSHOT_TIME
from docketry.functions.times import to_date
from docketry.operators import workload
from docketry.sources.tables import read_table, read_tables


def daily_backlog(
    spark: SparkSession, data_dir: str, days: int = 200, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return dashboard history: opened, closed, pending and overdue cases per day and type."""
    today = to_date(as_of)
    cases = read_table(spark, data_dir, "cases")
    return workload.daily_backlog(
        cases, today - timedelta(days=days), today - timedelta(days=1)
    )


def backlog_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report how overdue the open cases are, by type and priority."""
    return workload.compute_backlog_aging(read_table(spark, data_dir, "cases"), as_of)


def officer_workload(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Summarize cases, SLA breaches, turnaround and notes per officer, to help balance workload."""
    return workload.compute_officer_workload(
        *read_tables(spark, data_dir, "cases", "case_notes"), as_of
    )


def sla_compliance_report(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute the share of cases closed within SLA, by intake month, type and priority."""
    return workload.compute_sla_compliance(read_table(spark, data_dir, "cases"), as_of)


def stale_open_cases(
    spark: SparkSession,
    data_dir: str,
    idle_days: int = 30,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Find open cases with no recent activity, along with the author of their latest note."""
    cases, notes = read_tables(spark, data_dir, "cases", "case_notes")
    return workload.find_stale_open_cases(
        cases, notes, as_of, timedelta(days=idle_days)
    )


def first_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to first human response, by intake week and priority."""
    return workload.first_response_times(
        *read_tables(spark, data_dir, "cases", "case_notes")
    )


def closure_curve(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute a survival curve per case type: the share of cases still open after N days."""
    return workload.closure_curve(read_table(spark, data_dir, "cases"), as_of)
