"""Row-level business rules for cases and notes, as expressions over the source table columns."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    regexp_extract_all,
    unix_millis,
)

from docketry import domain
from docketry.functions.columns import ColumnOrName, column, or_default, translate
from docketry.functions.text import null_if_empty
from docketry.functions.times import DAY, timestamp_literal, micros_between, add_micros

# Body of the audit note that records a status change.
_AUDIT_NOTE_TEMPLATE = 'Status changed to "%s".'


def is_terminal(status: ColumnOrName = "status") -> Column:
    return column(status).isin(*domain.TERMINAL_STATUSES)


def is_open(status: ColumnOrName = "status") -> Column:
    """Return whether the status is non-terminal. Unknown statuses count as open."""
    return ~is_terminal(status)


def is_past_due(as_of: datetime) -> Column:
    return col("sla_due_date") < timestamp_literal(as_of)


def sla_breached(as_of: datetime) -> Column:
    """Return whether the case is open and past due, or null for an open case with no due date."""
    return is_past_due(as_of) & is_open()


def priority_rank() -> Column:
    return translate("priority", domain.QUEUE_RANKS, default=domain.QUEUE_RANKS["Low"])


def sla_due(opened_at: ColumnOrName = "created_at") -> Column:
    """Compute the SLA due date from the case's open time and priority."""
    sla_days = translate("priority", domain.SLA_DAYS, default=domain.SLA_DAYS["Low"])
    return add_micros(opened_at, sla_days * DAY)


def time_to_close() -> Column:
    """Return the microseconds from creation to closing, or null if the case has no close time."""
    return micros_between("created_at", "closed_at")


def case_number(case_id: ColumnOrName) -> Column:
    """Format the public case number from the id, zero-padded to at least six digits."""
    return format_string(f"{domain.CASE_NUMBER_PREFIX}%06d", case_id)


def case_number_from_timestamp(timestamp: ColumnOrName) -> Column:
    """Build a case number from the last six digits of epoch millis. It repeats every 1,000 s."""
    digits = F.abs(unix_millis(timestamp)) % 1_000_000
    return format_string(f"{domain.CASE_NUMBER_PREFIX}9%06d", digits)


def is_timestamp_case_number(number: ColumnOrName) -> Column:
    return column(number).rlike(rf"\A{domain.CASE_NUMBER_PREFIX}9[0-9]{{6}}\z")


def extract_case_numbers(body: ColumnOrName = "body") -> Column:
    return regexp_extract_all(body, lit(f"{domain.CASE_NUMBER_PREFIX}[0-9]+"), 0)


def officer_label() -> Column:
    return or_default(null_if_empty("assigned_officer"), domain.UNASSIGNED)


def format_audit_note(status: ColumnOrName) -> Column:
    return format_string(_AUDIT_NOTE_TEMPLATE, status)


def is_audit_note() -> Column:
    return col("body").isin(
        *(_AUDIT_NOTE_TEMPLATE % status for status in domain.STATUSES)
    )


def parse_audit_status() -> Column:
    """Return the status a note records, or null unless its body exactly matches an audit note."""
    return translate(
        "body", {_AUDIT_NOTE_TEMPLATE % status: status for status in domain.STATUSES}
    )
