"""Caseload dashboard jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from docketry.domain import KNOWN_LABELS, SNAPSHOT_TIME
from docketry.operators import dashboard
from docketry.plans.outputs import TableChanges, run_job
from docketry.session import materialize
from docketry.sources.store import Replace
from docketry.sources.tables import read_table


def build_dashboard_tables(cases: DataFrame, as_of: datetime) -> TableChanges:
    """Build the dashboard table and its JSON document from a single scan."""
    dashboard_df = materialize(dashboard.dashboard(cases, as_of))
    return {
        "dashboard": Replace(dashboard_df),
        "dashboard_json": Replace(
            dashboard.build_dashboard_document(dashboard_df), format="json"
        ),
    }


def caseload_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Publish the dashboard metrics as a table and as a JSON document for the front end.

    Returns total, open and overdue counts, mean days to close, and counts by status, type and priority.
    """

    def build(cases: DataFrame) -> TableChanges:
        return build_dashboard_tables(cases, as_of)

    version = run_job(spark, "dashboard", data_dir, ["cases"], output_dir, build, as_of)
    return version.table("dashboard")


def case_totals(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the dashboard's four KPIs as one row, for a monitor to poll. Writes no output."""
    return dashboard.compute_case_totals(read_table(spark, data_dir, "cases"), as_of)


def dashboard_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's three bar charts, with each bar as a percentage of its chart's maximum."""
    counts = dashboard.count_by(read_table(spark, data_dir, "cases"), *KNOWN_LABELS)
    return dashboard.with_percent_of_max(counts)
