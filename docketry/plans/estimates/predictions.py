"""Model-based jobs. Each also returns the data needed to evaluate its accuracy."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from docketry.domain import SNAPSHOT_TIME
from docketry.models import closing_time, deadline_risk, intake_forecast
from docketry.models.incidents import incident_root_causes
from docketry.models.scenario_detector import detect_scenarios
from docketry.plans.operations.settings import TRAFFIC_AND_SETTINGS
from docketry.sources.access_log import parse_access_log
from docketry.sources.tables import read_table, read_tables


def predict_sla_miss(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Predict each case's risk of missing its SLA deadline, to allow early intervention."""
    return deadline_risk.predict_sla_miss(read_table(spark, data_dir, "cases"), as_of)


def predict_days_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the number of days each case will take to close, for answering citizen inquiries."""
    return closing_time.predict_days_to_close(read_table(spark, data_dir, "cases"))


def forecast_daily_intake(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 12, 4),
    days: int = 28,
    history_from: date = date(2023, 6, 15),
) -> DataFrame:
    """Forecast the number of filings per day and case type, alongside the actual counts."""
    cases = read_table(spark, data_dir, "cases")
    return intake_forecast.forecast_daily_intake(cases, first_day, days, history_from)


def detect_active_scenario(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = datetime(2024, 1, 1, 5, 30, tzinfo=UTC),
) -> DataFrame:
    """Estimate the per-minute probability that each fault scenario is active, from traffic alone."""
    return detect_scenarios(
        *read_tables(spark, data_dir, *TRAFFIC_AND_SETTINGS), train_until
    )


def incident_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incidents in the telemetry and rank the services as root cause candidates for each."""
    table_names = ("api_requests", "service_calls", "access_log")
    requests, calls, log_lines = read_tables(spark, data_dir, *table_names)
    return incident_root_causes(requests, calls, parse_access_log(log_lines))
