"""Case detail, lookup and export jobs, including notes and documents."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, from_json, lit, size, try_element_at

from docketry.domain import SNAPSHOT_TIME
from docketry.functions.columns import create_literal_df
from docketry.operators import detail, documents
from docketry.plans.outputs import TableChanges, run_job
from docketry.sources.store import Empty, Replace
from docketry.sources.tables import read_table, read_tables

# The fields parsed from each exported JSON line to build the export summary.
_EXPORT_SUMMARY_SCHEMA = (
    "id bigint, citizen_name string, assigned_officer string, created_at string, "
    "closed_at string, notes array<struct<body:string>>"
)


def case_detail(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return the detail view of each case, with its SLA breach flag, notes and documents.

    If ``ids`` is given, only those cases are read. Each id gets a ``code``: 200, or 404 if unknown.
    """
    tables = read_tables(spark, data_dir, "cases", "case_notes", "document_replies")
    details = detail.case_detail(*_filter_by_case_ids(ids, *tables), as_of)
    return details if ids is None else _build_lookup_responses(details, ids)


def requested_case_details(
    spark: SparkSession,
    data_dir: str,
    ids: Sequence[int] | int | DataFrame | None = None,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Return the full detail view of each requested case, or a 404 for an unknown id.

    ``ids`` is a single id, a list, or a single-column DataFrame of any size. It defaults to every
    id that a client tried to open.
    """
    if ids is None:
        requests = read_table(spark, data_dir, "api_requests")
        ids = requests.filter(col("flow") == "openCase").select("case_id")
    elif not isinstance(ids, DataFrame):
        id_list = [ids] if isinstance(ids, int) else ids
        ids = create_literal_df(spark, ({"id": id} for id in id_list), "id bigint")
    tables = read_tables(spark, data_dir, "cases", "case_notes", "document_replies")
    return detail.chosen_case_details(*tables, ids, as_of)


def case_note_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate each case's notes into nested arrays, for cases with too many to load at once."""
    return detail.note_pages(
        *read_tables(spark, data_dir, "cases", "case_notes"), page_size
    )


def lookup_requested_cases(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Look up each case that clients requested by id, returning a 404 for unknown ids."""
    requests, cases = read_tables(spark, data_dir, "api_requests", "cases")
    return detail.lookup_cases(
        cases, detail.requested_case_ids(requests), as_of
    ).select(
        "case_id",
        "requests",
        "code",
        "case_number",
        "status",
        "sla_due_date",
        "sla_breached",
    )


def note_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notes of each case that a client opened, numbered in chronological order."""
    notes, requests = read_tables(spark, data_dir, "case_notes", "api_requests")
    return detail.note_timeline(
        notes, requests.filter(col("flow") == "openCase")
    ).select(
        "case_id",
        "position",
        col("id").alias("note_id"),
        "author",
        "body",
        "created_at",
    )


def case_report_export(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Format the case list for display: readable dates, a non-null officer label and tag names."""
    return detail.report_columns(read_table(spark, data_dir, "cases"), as_of)


def export_case_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ids: Sequence[int] | None = None,
) -> DataFrame:
    """Export cases with their notes as JSON Lines, and return a summary of each written line.

    If ``ids`` is given, only those cases are read and written. Unmatched ids go to ``unknown_ids``.
    """

    def build(cases: DataFrame, notes: DataFrame) -> TableChanges:
        cases, notes = _filter_by_case_ids(ids, cases, notes)
        unknown_ids = (
            _build_lookup_responses(cases, ids or [])
            .filter(col("code") == 404)
            .select("id")
        )
        return {
            "cases_json": Replace(detail.with_notes(cases, notes), format="json"),
            "unknown_ids": Replace(unknown_ids) if ids else Empty(unknown_ids.schema),
        }

    version = run_job(
        spark, "export", data_dir, ["cases", "case_notes"], output_dir, build, ids
    )
    return (
        version.lines("cases_json")
        .select(from_json("value", _EXPORT_SUMMARY_SCHEMA).alias("case"), "value")
        .select("case.*", "value")
        .select(
            "id",
            "citizen_name",
            "assigned_officer",
            "created_at",
            "closed_at",
            size("notes").cast("bigint").alias("note_count"),
            try_element_at("notes", lit(-1))["body"].alias("last_note_body"),
            col("value").alias("json_line"),
        )
    )


def export_case_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = 100,
    ids: Sequence[int] | None = None,
) -> DataFrame:
    """Export cases and paginated notes as JSON lines of bounded size, and summarize each page.

    Unlike ``export_case_json``, this scales to any number of notes per case.
    """

    def build(cases: DataFrame, notes: DataFrame) -> TableChanges:
        cases, notes = _filter_by_case_ids(ids, cases, notes)
        return {
            "case_heads_json": Replace(
                detail.with_note_count(cases, notes), format="json"
            ),
            "note_pages_json": Replace(
                detail.note_pages(cases, notes, page_size), format="json"
            ),
        }

    input_tables = ["cases", "case_notes"]
    version = run_job(
        spark, "pages", data_dir, input_tables, output_dir, build, page_size, ids
    )
    return version.table("note_pages_json").select(
        "case_id",
        "page",
        size("notes").cast("bigint").alias("note_count"),
        element_at("notes", 1)["id"].alias("first_note_id"),
        element_at("notes", -1)["id"].alias("last_note_id"),
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the processed documents of every case, with page counts and checksums."""
    return documents.document_manifest(read_table(spark, data_dir, "cases"))


def document_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which standard documents still need to be requested for each open case."""
    cases, replies = read_tables(spark, data_dir, "cases", "document_replies")
    return documents.document_completeness(cases, replies)


def profile_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded file's checksum, page count and size, and whether it is readable."""
    return documents.profile_attachments(read_table(spark, data_dir, "attachments"))


def _filter_by_case_ids(
    ids: Sequence[int] | None, cases: DataFrame, *child_dfs: DataFrame
) -> list[DataFrame]:
    """Filter each table to the given case ids, using a predicate that is pushed down to the scan."""
    if ids is None:
        return [cases, *child_dfs]
    filtered_dfs = (df.filter(col("case_id").isin(*ids)) for df in child_dfs)
    return [cases.filter(col("id").isin(*ids)), *filtered_dfs]


def _build_lookup_responses(cases: DataFrame, ids: Sequence[int]) -> DataFrame:
    requested_ids = create_literal_df(
        cases.sparkSession, ({"id": id} for id in set(ids)), "id bigint"
    )
    return requested_ids.join(cases.withColumn("code", lit(200)), "id", "left").fillna(
        {"code": 404}
    )
