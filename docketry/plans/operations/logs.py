"""Ingestion and analysis of the services' raw access logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from docketry.operators import endpoints
from docketry.plans.outputs import TableChanges, run_job
from docketry.sources.access_log import parse_access_log
from docketry.sources.store import Replace
from docketry.sources.tables import read_table


def ingest_access_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw logs and publish them as typed requests, each labelled with its user flow.

    A single pass writes both partitions of the ``log`` table: ``requests`` holds the parsed lines,
    and ``quarantine`` holds the unparseable lines with their raw text.
    """

    def build(log_lines: DataFrame) -> TableChanges:
        is_parsed = col("parsed")
        classified_lines = parse_access_log(log_lines).withColumns(
            {
                "log_line": when(~is_parsed, col("log_line")),
                "section": when(is_parsed, "requests").otherwise("quarantine"),
            }
        )
        return {"log": Replace(classified_lines, partition_by=["section"])}

    version = run_job(spark, "log", data_dir, ["access_log"], output_dir, build)
    return version.table("log").drop("log_line", "section")


def endpoint_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly requests, errors and bytes per service and endpoint."""
    parsed_lines = parse_access_log(read_table(spark, data_dir, "access_log"))
    return endpoints.endpoint_error_rates(parsed_lines)
