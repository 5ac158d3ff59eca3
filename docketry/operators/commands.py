"""Parse and validate write commands independently of each other. ``workflow`` applies them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from docketry import domain
from docketry.functions.columns import prevent_pushdown, is_true, or_default, translate
from docketry.functions.payloads import json_string, with_json_object
from docketry.functions.text import null_if_empty, trim_whitespace

CREATE, STATUS, NOTE = "create", "status", "note"

# Maps each column name to its JSON field in the request body.
_PAYLOAD_FIELDS = {
    "citizen_name": "citizenName",
    "case_type": "caseType",
    "priority": "priority",
    "file_name": "fileName",
    "status": "status",
    "officer": "officer",
    "author": "author",
    "body": "body",
}

# Maps each rejection reason to its HTTP status code.
_REJECTION_STATUS_CODES = {
    "malformed": 400,
    "missing_field": 400,
    "unknown_type": 400,
    "bad_status": 400,
    "unknown_op": 404,
    "unknown_case": 404,
    "late": 409,
    "missing_attachment": 422,
    "unreadable_attachment": 422,
}


def is_op(*ops: str) -> Column:
    return col("op").isin(*ops)


def parse_commands(log: DataFrame, *columns: str) -> DataFrame:
    """Parse ``payload`` into string ``columns`` (all by default) and add a ``malformed`` flag."""
    fields = {name: _PAYLOAD_FIELDS[name] for name in columns or _PAYLOAD_FIELDS}
    body = col("_body")
    return with_json_object(log, "_body", "payload", fields.values()).select(
        *log.columns,
        *(json_string(body[field]).alias(name) for name, field in fields.items()),
        body.isNull().alias("malformed"),
    )


def read_commands(log: DataFrame) -> DataFrame:
    """Deduplicate and parse the command log, preserving malformed payloads in ``raw``."""
    raw_payload = when(col("malformed"), col("payload"))
    return parse_commands(log.distinct()).withColumn("raw", raw_payload).drop("payload")


def validate_commands(log: DataFrame) -> DataFrame:
    """Deduplicate and validate commands, applying defaults and adding any rejection ``reason``.

    Empty strings count as missing, and values are not trimmed. Case existence is not checked.
    """
    reason = (
        when(~is_op(CREATE, STATUS, NOTE), "unknown_op")
        .when(col("malformed"), "malformed")
        .when(
            is_op(CREATE) & (isnull("citizen_name") | isnull("case_type")),
            "missing_field",
        )
        .when(is_op(CREATE) & ~_is_known_label("case_type"), "unknown_type")
        .when(is_op(STATUS) & ~_is_known_label("status"), "bad_status")
        .when(is_op(NOTE) & isnull("body"), "missing_field")
    )
    priority = when(_is_known_label("priority"), col("priority"))
    defaults = {
        "priority": or_default(priority, domain.DEFAULT_PRIORITY),
        "file_name": or_default("file_name", domain.INTAKE_FILE_NAME),
    }
    return (
        parse_commands(log.distinct())
        .withColumns({name: null_if_empty(name) for name in _PAYLOAD_FIELDS})
        .withColumn("reason", prevent_pushdown(reason))
        .withColumns(
            {name: when(is_op(CREATE), value) for name, value in defaults.items()}
        )
        .drop("malformed")
    )


def select_status_commands(log: DataFrame) -> DataFrame:
    """Return well-formed status commands with ``status`` and ``officer``, keeping duplicates."""
    parsed = parse_commands(
        log.filter(is_op(STATUS) & isnotnull("case_id")), "status", "officer"
    )
    return parsed.filter(_is_known_label("status")).select(
        "seq", "ts", "case_id", "status", null_if_empty("officer").alias("officer")
    )


def response_code() -> Column:
    """Return a command's HTTP status code. A null ``reason`` means success."""
    # A note's case is not validated up front, so the foreign key violation is a server error.
    is_orphan_note = is_op(NOTE) & (col("reason") == "unknown_case")
    return (
        when(isnull("reason"), when(is_op(STATUS), 200).otherwise(201))
        .when(is_orphan_note, 500)
        .otherwise(translate("reason", _REJECTION_STATUS_CODES))
    )


def refusals(commands: DataFrame) -> DataFrame:
    """Return rejected commands with their original payloads, for a quarantine table."""
    return commands.filter(isnotnull("reason")).select(
        "seq", "ts", "op", "case_id", "payload", response_code().alias("code"), "reason"
    )


def clean_inputs(log: DataFrame) -> DataFrame:
    """Normalize create and note commands as the web form does, flagging ``blank`` submissions."""
    submissions = (
        log.filter(is_op(CREATE, NOTE)).select("seq", "op", "payload").distinct()
    )

    def trim_to_null(name: str) -> Column:
        return null_if_empty(trim_whitespace(name))

    file_name = or_default(trim_to_null("file_name"), domain.INTAKE_FILE_NAME)
    cleaned = parse_commands(submissions, "citizen_name", "file_name", "body").select(
        "seq",
        "op",
        when(is_op(CREATE), trim_to_null("citizen_name")).alias("citizen_name"),
        when(is_op(CREATE), file_name).alias("file_name"),
        when(is_op(NOTE), trim_to_null("body")).alias("body"),
    )
    return cleaned.withColumn("blank", isnull("citizen_name") & isnull("body"))


def _is_known_label(column: str) -> Column:
    return is_true(col(column).isin(*domain.KNOWN_LABELS[column]))
