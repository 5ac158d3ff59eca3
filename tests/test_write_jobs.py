"""Tests for the output that write jobs persist to their stores."""

import json
from collections import defaultdict
from pathlib import Path

import pytest
from docketry.plans import catalog
from docketry.plans.casework.cases import export_case_json
from docketry.plans.operations.logs import ingest_access_log
from docketry.plans.operations.settings import apply_setting_patches
from docketry.sources.store import Store
from tests.rows import case, command, create, note, patch, setting
from tests.support import (
    assert_same_rows,
    at,
    get_file_mtimes,
    read_records,
    to_records,
    values,
    write_tables,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.mark.parametrize(
    "job",
    [
        "apply_setting_patches",
        "export_case_json",
        "ingest_access_log",
    ],
)
def test_rerun_is_idempotent_and_writes_no_files(spark, awkward_dir, tmp_path, job):
    run = catalog.discover_jobs()[job]
    first_result = to_records(run(spark, awkward_dir, str(tmp_path)))
    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_rows(run(spark, awkward_dir, str(tmp_path)), first_result)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_exported_json_lines_match_source_cases_and_notes(spark, any_dir, store):
    def to_json_dict(row):
        return {
            name: (
                value.isoformat(timespec="milliseconds").replace("+00:00", "Z")
                if hasattr(value, "isoformat")
                else value
            )
            for name, value in row.items()
            if name != "case_id"
        }

    cases, notes = (read_records(any_dir, name) for name in ("cases", "case_notes"))
    notes_by_case = defaultdict(list)
    for row in sorted(notes, key=lambda note: (note["created_at"], note["id"])):
        notes_by_case[row["case_id"]].append(to_json_dict(row))
    expected = [
        to_json_dict(row) | {"notes": notes_by_case[row["id"]]} for row in cases
    ]

    result_rows = to_records(export_case_json(spark, any_dir, store.root))
    (json_dir,) = map(Path, store.current().folders("cases_json"))
    lines = [
        line
        for part in json_dir.glob("*.json")
        for line in part.read_bytes().splitlines()
    ]
    assert_same_rows(map(json.loads, lines), expected)
    assert values(result_rows, "json_line") == sorted(line.decode() for line in lines)
    for row in result_rows:
        record = json.loads(row.pop("json_line"))
        bodies = [None, *(entry["body"] for entry in record["notes"])]
        record |= {"note_count": len(record["notes"]), "last_note_body": bodies[-1]}
        assert row.items() <= record.items()


def test_rejected_patches_are_quarantined_with_error_code(spark, tmp_path, store):
    patches = [
        patch(1, "BANNER", enabled=True),
        patch(2, "OTHER"),
        patch(3, "OTHER", intensity=1),
    ]
    tables = {
        "control_settings": [setting("BANNER")],
        "setting_patches": patches + patches,
    }
    apply_setting_patches(spark, write_tables(tmp_path / "in", **tables), store.root)
    version = store.current()
    assert values(version.table("control_settings"), "setting", "enabled") == [
        ("BANNER", True)
    ]
    assert values(version.table("quarantine"), "seq", "code") == [(2, 400), (3, 404)]


def test_unparsed_log_lines_are_quarantined_unchanged(spark, awkward_dir, store):
    result = ingest_access_log(spark, awkward_dir, store.root)
    unparsed = set(values(result.filter("NOT parsed"), "line_id"))
    lines = [
        row
        for row in read_records(awkward_dir, "access_log")
        if row["line_id"] in unparsed
    ]
    quarantine = store.current().table("log").filter("section = 'quarantine'")
    assert lines
    assert_same_rows(quarantine.select("line_id", "service", "log_line"), lines)
