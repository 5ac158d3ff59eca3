"""Attachment profiling, and document manifests and completeness checks per case."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
)

from docketry import domain
from docketry.functions.columns import is_true, or_default
from docketry.functions.draws import option_at
from docketry.functions.files import PAGE_KB, file_checksum, page_count, short_digest
from docketry.functions.text import null_if_empty
from docketry.operators.queue import open_cases

_STANDARD_FILES = {name: f"{name}.pdf" for name in domain.STANDARD_DOCUMENTS}
_MAX_PAGES = 8


def document_manifest(cases: DataFrame) -> DataFrame:
    """Generate one to four processed documents per case, deterministically from its id."""
    file_names = list(_STANDARD_FILES.values())
    pos = col("pos")
    last_pos = pmod("id", lit(len(file_names))).cast("int")
    num_pages = (pmod("id", lit(_MAX_PAGES)) + pos) % _MAX_PAGES + 1
    return cases.select("id", explode(sequence(lit(0), last_pos)).alias("pos")).select(
        col("id").alias("case_id"),
        pos,
        option_at(file_names, (last_pos + pos) % len(file_names)).alias("file_name"),
        num_pages.cast("int").alias("page_count"),
        lit(domain.PROCESSED).alias("status"),
        short_digest(concat_ws("-", "id", pos)).alias("checksum"),
    )


def profile_attachments(attachments: DataFrame) -> DataFrame:
    """Compute each upload's validity, checksum and size. Unreadable files get ``valid`` = false.

    Rows are deduplicated after hashing, so file contents are never shuffled.
    """
    file_name = or_default(null_if_empty("file_name"), domain.UPLOAD_FILE_NAME)
    return attachments.select(
        "seq",
        file_name.alias("file_name"),
        isnotnull("file_bytes").alias("valid"),
        file_checksum("file_bytes", file_name).alias("checksum"),
        page_count("file_bytes").alias("page_count"),
        (page_count("file_bytes") * PAGE_KB).alias("size_kb"),
        lit("application/pdf").alias("mime_type"),
        col("uploaded_at").alias("processed_at"),
    ).distinct()


def get_latest_replies(replies: DataFrame) -> DataFrame:
    """Return the latest document listing for each case."""
    reply = struct("reply_id", "docs", "error_text")
    latest_reply = max_by(reply, struct("fetched_at", "reply_id"))
    return (
        replies.groupBy("case_id")
        .agg(latest_reply.alias("reply"))
        .select("case_id", "reply.*")
    )


def document_completeness(cases: DataFrame, replies: DataFrame) -> DataFrame:
    """Report each open case's missing standard documents, using its latest successful listing."""
    listings = get_latest_replies(replies.filter(isnull("error_text")))
    processed_docs = F.filter("docs", lambda doc: doc["status"] == domain.PROCESSED)
    missing_docs = (
        when(~is_true(array_contains("docs.file_name", file_name)), name)
        for name, file_name in _STANDARD_FILES.items()
    )
    total_pages = aggregate(
        "docs.page_count", lit(0).cast("bigint"), lambda acc, x: acc + or_default(x, 0)
    )
    return (
        open_cases(cases)
        .select(col("id").alias("case_id"))
        .join(listings, "case_id", "left")
        .withColumn("docs", coalesce(processed_docs, array()))
        .select(
            "case_id",
            "reply_id",
            array_compact(array(*missing_docs)).alias("missing"),
            size("docs").alias("doc_count"),
            total_pages.alias("page_total"),
        )
    )
