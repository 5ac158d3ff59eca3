"""Tests that generated seed data is realistic, consistent and deterministic."""

import math
from collections import Counter
from datetime import timedelta

import pytest

from docketry import domain
from docketry.operators import seeding
from docketry.operators.derived_notes import derive_notes
from tests.rows import case
from tests.support import NEW_YEAR, assert_same_rows, at, make_df, to_records, values

NUM_CASES = 20_000


@pytest.fixture(scope="module")
def cases(spark):
    return to_records(seeding.generate_cases(spark, NUM_CASES, 42, NEW_YEAR))


def assert_shares(observed, expected):
    counts = Counter(observed)
    assert counts.keys() == expected.keys()
    for label, weight in expected.items():
        deviation = counts[label] / counts.total() - weight / sum(expected.values())
        assert abs(deviation) <= 2.5 / math.sqrt(counts.total())


def test_categories_and_timestamps_follow_expected_distributions(cases):
    status_weights = dict(zip(domain.STATUSES, (15, 27, 15, 15, 10, 18), strict=True))
    assert_shares(values(cases, "status"), status_weights)
    pair_weights = {
        (case_type, priority): 1
        for case_type in domain.CASE_TYPES
        for priority in domain.PRIORITIES
    }
    assert_shares(values(cases, "case_type", "priority"), pair_weights)

    bucket_weights = dict.fromkeys(range(4), 1)
    assert_shares(
        ((NEW_YEAR - row["created_at"]).days // 50 for row in cases), bucket_weights
    )
    intervals = [
        (row["created_at"], row["closed_at"]) for row in cases if row["closed_at"]
    ]
    assert_shares(
        (4 * (end - start) // (NEW_YEAR - start) for start, end in intervals),
        bucket_weights,
    )
    assert len(set(values(cases, "citizen_name"))) == 400
    assert len(set(values(cases, "assigned_officer")) - {None}) == 12


def test_every_case_is_consistent(cases):
    assert values(cases, "id") == list(range(1, NUM_CASES + 1))
    sla_days = {"Urgent": 5, "High": 12, "Medium": 21, "Low": 30}
    for row in cases:
        sla_duration = timedelta(days=sla_days[row["priority"]])
        assert row["case_number"] == f"CASE-{row['id']:06d}"
        assert row["sla_due_date"] == row["created_at"] + sla_duration
        assert (row["assigned_officer"] is None) == (row["status"] == "New")
        assert (row["closed_at"] is None) == (row["status"] in domain.OPEN_STATUSES)
        assert row["updated_at"] == (row["closed_at"] or row["created_at"])
        assert at(days=-200) <= row["created_at"] <= row["updated_at"] < NEW_YEAR


def test_output_depends_on_seed_not_partitioning(spark, cases, monkeypatch):
    monkeypatch.setattr(seeding, "_CASES_PER_TASK", 700)
    assert_same_rows(seeding.generate_cases(spark, NUM_CASES, 42, NEW_YEAR), cases)
    assert to_records(seeding.generate_cases(spark, 5, 43, NEW_YEAR)) != cases[:5]


def test_derive_notes_filters_by_note_type(spark):
    rows = [
        case(1),
        case(2, status="Denied", closed_at=NEW_YEAR),
        case(3, status="Pending Info"),
    ]

    def get_notes(note_type):
        notes = derive_notes(make_df(spark, rows, "cases"), seed=42, only=[note_type])
        return values(notes, "id", "case_id", "author")

    assert get_notes("intake") == [(1, 2, "Intake System"), (2, 3, "Intake System")]
    assert get_notes("outcome") == [(1, 2, "Adjudication System")]
    assert get_notes("pending") == [(1, 3, None)]
