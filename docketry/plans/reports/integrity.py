"""Data quality checks for stored and staged records."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from docketry.operators import integrity
from docketry.sources.tables import read_table, read_tables


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged records that violate each case table constraint, before loading."""
    return integrity.constraint_violations(
        read_table(spark, data_dir, "case_imports"), "cases"
    )


def stored_table_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per constraint in stored cases, notes and settings; files enforce none."""
    names = list(integrity.CONSTRAINTS)
    tables = dict(zip(names, read_tables(spark, data_dir, *names), strict=True))
    reports = {
        name: integrity.constraint_violations(df, name) for name, df in tables.items()
    }
    orphans = integrity.orphan_notes(tables["case_notes"], tables["cases"])
    reports["case_notes"] = reports["case_notes"].union(
        orphans.agg(lit("foreign_key"), lit("case_id"), count("*"))
    )
    labelled = (
        df.select(lit(name).alias("table_name"), "*") for name, df in reports.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def orphan_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notes that reference a nonexistent case."""
    return integrity.orphan_notes(*read_tables(spark, data_dir, "case_notes", "cases"))


def sla_due_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each case's SLA due date matches its priority, is missing or was changed."""
    return integrity.sla_due_audit(read_table(spark, data_dir, "cases"))


def audit_trail_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases that are inconsistent with their notes, e.g. after a partial write."""
    return integrity.audit_trail_gaps(
        *read_tables(spark, data_dir, "cases", "case_notes")
    )


def duplicate_filings(
    spark: SparkSession, data_dir: str, within_days: int = 7
) -> DataFrame:
    """Find likely duplicate cases: same citizen and type, filed within ``within_days`` days."""
    cases = read_table(spark, data_dir, "cases")
    return integrity.duplicate_filings(cases, timedelta(days=within_days))


def double_submissions(
    spark: SparkSession, data_dir: str, within_seconds: int = 5
) -> DataFrame:
    """Find write requests that look like double clicks, which the workflow would apply twice."""
    commands = read_table(spark, data_dir, "case_commands")
    return integrity.double_submissions(commands, timedelta(seconds=within_seconds))


def clock_case_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intakes that would be rejected as duplicates if case numbers were timestamp-based."""
    commands, cases = read_tables(spark, data_dir, "case_commands", "cases")
    return integrity.clock_number_collisions(commands, cases)
