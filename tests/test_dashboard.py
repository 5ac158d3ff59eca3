"""Tests for dashboard metrics against hand-computed values."""

import json

import pytest

from docketry.operators.dashboard import (
    compute_case_totals,
    count_by,
    with_percent_of_max,
)
from docketry.plans.casework.dashboard import caseload_dashboard
from docketry.sources.store import Store
from tests.rows import case
from tests.support import NEW_YEAR, at, make_df, values, write_tables

DAY = 86_400_000_000


@pytest.mark.parametrize(
    ("micros", "mean"),
    [
        ([2 * DAY, 5 * DAY // 2], 2.3),
        ([-2 * DAY, -5 * DAY // 2], -2.3),
        ([2 * DAY, 5 * DAY // 2 - 1], 2.2),
        ([2_000_000 * DAY] * 60, 2_000_000.0),
        ([], None),
    ],
)
def test_mean_days_rounds_half_away_from_zero_without_overflow(spark, micros, mean):
    rows = [
        case(id, created_at=at(), closed_at=at(microseconds=m))
        for id, m in enumerate(micros)
    ]
    assert values(
        compute_case_totals(make_df(spark, rows, "cases"), NEW_YEAR),
        "avg_days_to_close",
    ) == [mean]


def test_counts_keep_unknown_labels_and_zero_fill_missing_labels(spark):
    cases = make_df(spark, [case(1), case(2), case(3, priority="Rush")], "cases")
    counts = dict(values(count_by(cases, "priority"), "label", "case_count"))
    assert counts == {"Low": 0, "Medium": 2, "High": 0, "Urgent": 0, "Rush": 1}


def test_percent_of_max_divides_before_multiplying(spark):
    counts = [("a", 200), ("a", 29), ("a", 1), ("b", 0)]
    rows = [
        {"dimension": dimension, "case_count": count} for dimension, count in counts
    ]
    bars = with_percent_of_max(
        make_df(spark, rows, "dimension string, case_count bigint")
    )
    assert dict(values(bars, "case_count", "percent")) == {200: 100, 29: 14, 1: 1, 0: 0}


def test_json_document_respects_as_of_time(spark, tmp_path):
    rows = [
        case(1, sla_due_date=at(days=3)),
        case(2, status="Denied", sla_due_date=at(days=3)),
    ]
    data_dir = write_tables(tmp_path / "in", cases=rows)
    output_dir = str(tmp_path / "out")

    def build_document(as_of):
        caseload_dashboard(spark, data_dir, output_dir, as_of)
        (line,) = values(
            Store(spark, output_dir).current().lines("dashboard_json"), "value"
        )
        return json.loads(line)

    assert build_document(at(days=3))["slaBreaches"] == 0
    assert build_document(at(days=4)) == {
        "total": 2,
        "open": 1,
        "slaBreaches": 1,
        "avgDaysToClose": None,
        "byStatus": {
            "New": 1,
            "In Review": 0,
            "Pending Info": 0,
            "Approved": 0,
            "Denied": 1,
            "Closed": 0,
        },
        "byType": {
            "Benefits Claim": 0,
            "FOIA Request": 0,
            "Permit Application": 0,
            "Appeal": 2,
        },
        "byPriority": {"Low": 0, "Medium": 2, "High": 0, "Urgent": 0},
    }
