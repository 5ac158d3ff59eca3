"""Tests for reading tables from non-Parquet sources: JSON Lines and raw files."""

import gzip
import json
import os

import pytest

from docketry.plans.casework.cases import profile_attachments
from docketry.plans.casework.dashboard import case_totals
from docketry.plans.operations.logs import ingest_access_log
from docketry.sources.tables import read_table
from tests.rows import log_line
from tests.support import at, to_records, values


def write_file(path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_ingests_log_files_from_multiple_services(spark, tmp_path):
    search_line = log_line(
        "GET /api/cases?page=1&q=vell", time="01/Jan/2024:02:00:00 +0130"
    )
    write_file(
        tmp_path / "access_log/gateway/out.log",
        f"{search_line}\nmade-up stray output\n".encode(),
    )
    write_file(
        tmp_path / "access_log/case-service/1.log.gz",
        gzip.compress(log_line().encode()),
    )

    lines = to_records(ingest_access_log(spark, str(tmp_path)))
    assert len(set(values(lines, "line_id"))) == 3
    assert values(lines, "service", "flow", "ts") == [
        ("case-service", "browseQueue", at(minutes=10)),
        ("gateway", None, None),
        ("gateway", "search", at(minutes=30)),
    ]


def test_profiles_uploaded_files(spark, tmp_path):
    write_file(tmp_path / "attachments/7/a.pdf", b"abc")
    write_file(tmp_path / "attachments/8/two pages.pdf", bytes(65_537))
    profiles = to_records(profile_attachments(spark, str(tmp_path)))
    sizes = values(profiles, "seq", "file_name", "size_kb")
    assert sizes == [(7, "a.pdf", 64), (8, "two pages.pdf", 128)]
    assert values(profiles, "seq", "checksum")[0] == (7, "49113f2e28755eb5")


def test_empty_and_hidden_uploads_are_not_skipped(spark, tmp_path):
    names = ["empty.pdf", "_scan.pdf", ".form.pdf", "a=b%20[1].gz", "_SUCCESS"]
    for seq, name in enumerate(names):
        write_file(tmp_path / f"my data/attachments/{seq}/{name}", b"x" * seq)
    profiles = profile_attachments(spark, str(tmp_path / "my data"))
    assert values(profiles, "seq", "file_name", "valid") == [
        (*n, True) for n in enumerate(names)
    ]


def test_rejects_log_file_that_spark_would_skip(spark, tmp_path):
    write_file(tmp_path / "access_log/gateway/_old.log", log_line().encode())
    with pytest.raises(ValueError, match="_old.log"):
        ingest_access_log(spark, str(tmp_path))


def test_detects_modified_file_with_unchanged_size(spark, tmp_path):
    path = tmp_path / "in/access_log/gateway/a.log"
    for status in (200, 500):
        write_file(path, log_line(status=status).encode())
        os.utime(path, (status, status))
        lines = ingest_access_log(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        assert values(lines, "status") == [status]


@pytest.mark.parametrize(
    "line", ['{"id": 2, "sta', '{"id": 2, "sla_due_date": "soon"}']
)
def test_malformed_json_record_fails_job(spark, tmp_path, line):
    """The malformed records are synthetic test data."""
    write_file(
        tmp_path / "cases.json", f'{{"id": 1, "status": "New"}}\n{line}'.encode()
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        case_totals(spark, str(tmp_path)).collect()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table cases"):
        read_table(spark, str(tmp_path), "cases")
