"""Reports on how cases move through the workflow in practice."""

from pyspark.sql import DataFrame, SparkSession

from docketry.operators import audit_mining, history
from docketry.sources.tables import read_tables


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the status transitions in the audit trail and the wait time before each."""
    changes = audit_mining.extract_status_changes(
        *read_tables(spark, data_dir, "cases", "case_notes")
    )
    return audit_mining.status_transitions(changes)


def workflow_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-to-end status paths of cases, flagging those that reopen a decided case."""
    return audit_mining.workflow_paths(
        *read_tables(spark, data_dir, "cases", "case_notes")
    )


def status_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per open status, the probability of first reaching approved, denied or closed."""
    cases, notes = read_tables(spark, data_dir, "cases", "case_notes")
    return audit_mining.outcome_odds(
        cases, audit_mining.extract_status_changes(cases, notes)
    )


def case_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every state of each case since the snapshot, with its validity interval."""
    return history.case_status_history(
        *read_tables(spark, data_dir, "cases", "case_commands")
    )


def linked_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cases that reference each other in their notes, so they can be handled together."""
    return audit_mining.linked_case_groups(
        *read_tables(spark, data_dir, "cases", "case_notes")
    )
