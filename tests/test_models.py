"""Tests that models beat their baselines on held-out data, with no data leakage."""

import math
import statistics
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import coalesce, col, when

from docketry import domain
from docketry.models import closing_time, deadline_risk, intake_forecast
from docketry.models.scenario_detector import detect_scenarios
from docketry.plans import catalog
from docketry.plans.estimates import predictions
from docketry.plans.operations.settings import TRAFFIC_AND_SETTINGS
from docketry.sources.tables import read_table, read_tables
from tests.brute_force import area_under_roc
from tests.rows import case, request
from tests.support import (
    NEW_YEAR,
    assert_same_rows,
    at,
    read_records,
    to_records,
    run_sql,
    values,
    write_tables,
)

# Expected root cause (service, symptom) for each fault scenario.
CAUSES = {
    "HIGH_CPU": ("document-service", "slow"),
    "DB_FAILURE_RATE": ("case-service", "failing"),
    "BACKEND_SLOWDOWN": ("case-service", "slow"),
}


def filter_by_split(rows, split):
    return [row for row in rows if row["split"] == split]


def with_altered_test_labels(cases):
    altered_closed_at = when(col("id") % 5 == 0, col("created_at"))
    return cases.withColumn("closed_at", coalesce(altered_closed_at, "closed_at"))


def test_deadline_risk(spark, sample_dir):
    scored = to_records(predictions.predict_sla_miss(spark, sample_dir))
    assert (
        area_under_roc(values(filter_by_split(scored, "test"), "missed", "risk")) >= 0.6
    )

    cases = with_altered_test_labels(read_table(spark, sample_dir, "cases"))
    rescored = deadline_risk.predict_sla_miss(cases, NEW_YEAR)
    risks = dict(values(scored, "id", "risk"))
    assert dict(values(rescored, "id", "risk")) == pytest.approx(risks, rel=1e-9)


def test_deadline_risk_labels_and_splits(spark, awkward_dir):
    expected = []
    for row in read_records(awkward_dir, "cases"):
        due_at = row["sla_due_date"]
        closed_at = row["closed_at"]
        if due_at and due_at >= NEW_YEAR:
            expected.append((row["id"], "pending", None))
        elif due_at:
            split = "train" if row["id"] % 5 else "test"
            expected.append((row["id"], split, closed_at is None or closed_at > due_at))
    scored = to_records(predictions.predict_sla_miss(spark, awkward_dir))
    assert values(scored, "id", "split", "missed") == sorted(expected)
    assert all(0 <= row["risk"] <= 1 for row in scored)


def test_days_to_close(spark, sample_dir):
    scored = to_records(predictions.predict_days_to_close(spark, sample_dir))
    median = statistics.median(values(filter_by_split(scored, "train"), "actual_days"))
    held_out = values(filter_by_split(scored, "test"), "actual_days", "predicted_days")
    error = sum(abs(actual - predicted) for actual, predicted in held_out)
    assert error <= 0.9 * sum(abs(actual - median) for actual, _ in held_out)

    cases = with_altered_test_labels(read_table(spark, sample_dir, "cases"))
    rescored = dict(
        values(closing_time.predict_days_to_close(cases), "id", "predicted_days")
    )
    assert rescored == pytest.approx(
        dict(values(scored, "id", "predicted_days")), rel=1e-9
    )


@pytest.mark.parametrize(
    "history",
    [[], [case(1, sla_due_date=at(days=-1), closed_at=at(days=-10))]],
    ids=["nothing to learn from", "one outcome only"],
)
def test_predictions_handle_unseen_categories_and_officers(spark, tmp_path, history):
    new_case = case(
        2, case_type="?", priority="", assigned_officer="New", sla_due_date=at(days=900)
    )
    data_dir = write_tables(tmp_path, cases=[*history, new_case])
    risks = values(predictions.predict_sla_miss(spark, data_dir), "risk")
    days = values(predictions.predict_days_to_close(spark, data_dir), "predicted_days")
    assert len(risks) == len(days) == len(history) + 1
    assert all(0 <= risk <= 1 for risk in risks) and all(
        0 <= duration < math.inf for duration in days
    )


def test_intake_forecast(spark, sample_dir):
    forecast_start = date(2023, 12, 4)
    history_start = date(2023, 6, 15)
    intake = [
        (r["created_at"].date(), r["case_type"])
        for r in read_records(sample_dir, "cases")
    ]
    history_counts = Counter(
        case_type for day, case_type in intake if history_start <= day < forecast_start
    )
    rows = to_records(predictions.forecast_daily_intake(spark, sample_dir))
    assert len(rows) == 112
    assert all(
        row["actual"] == intake.count((row["day"], row["case_type"])) for row in rows
    )
    error = sum(abs(row["actual"] - row["forecast"]) for row in rows)
    assert error <= 0.85 * sum(
        abs(row["actual"] - history_counts[row["case_type"]] / 172) for row in rows
    )

    history_df = read_table(spark, sample_dir, "cases").filter(
        col("created_at") < at(days=-28)
    )
    forecast_df = intake_forecast.forecast_daily_intake(
        history_df, forecast_start, 28, history_start
    )
    assert_same_rows(forecast_df, [row | {"actual": 0} for row in rows])


def test_forecast_is_zero_for_empty_input(spark, empty_dir):
    forecast_df = predictions.forecast_daily_intake(spark, empty_dir)
    assert values(forecast_df, "actual", "forecast") == [(0, 0.0)] * 112


def test_scenario_detection(spark, sample_dir):
    scored = to_records(predictions.detect_active_scenario(spark, sample_dir))
    for name in domain.SCENARIOS:
        held_out = [
            row for row in filter_by_split(scored, "test") if row["setting"] == name
        ]
        assert area_under_roc(values(held_out, "enabled", "score")) >= 0.9

    requests, settings, patches = read_tables(spark, sample_dir, *TRAFFIC_AND_SETTINGS)
    train_end, end = at(hours=5.5), at(hours=7)
    rescored = detect_scenarios(
        requests.filter(col("ts") < end),
        settings,
        patches.filter(col("ts") < train_end),
        train_end,
    )
    columns = ("minute", "setting", "score")
    expected = (
        {name: row[name] for name in columns} for row in scored if row["minute"] < end
    )
    assert_same_rows(rescored.select(*columns), expected)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_scenario_labels_match_settings_as_of_each_minute(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_sql = f"""
        SELECT minute, m.setting, coalesce(enabled, false) AS enabled
        FROM (
            SELECT DISTINCT time_bucket(INTERVAL 1 MINUTE, ts) AS minute,
                   unnest({list(domain.SCENARIOS)}) AS setting
            FROM api_requests
        ) m
        ASOF LEFT JOIN ({catalog.load_expected_sql("setting_states")}) s
          ON m.setting = s.setting AND minute >= since
    """
    scored = predictions.detect_active_scenario(spark, data_dir).toArrow()
    assert_same_rows(
        scored.select(["minute", "setting", "enabled"]), run_sql(data_dir, expected_sql)
    )
    assert all(0 <= score <= 1 for score in values(scored, "score"))


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_incidents_match_ground_truth_scenarios(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    episodes = [
        row | {"ended_at": row["ended_at"] or at(hours=8)}
        for row in to_records(
            run_sql(data_dir, catalog.load_expected_sql("scenario_episodes"))
        )
    ]
    candidates = to_records(predictions.incident_root_cause(spark, data_dir))

    def get_matching_overlap(candidate, episode):
        start = max(candidate["started_at"], episode["started_at"])
        overlap = min(candidate["ended_at"], episode["ended_at"]) - start
        service, symptom = CAUSES[episode["setting"]]
        is_cause = candidate["service"] == service and symptom in (
            candidate["symptoms"] or ""
        )
        return max(overlap, timedelta(0)) * is_cause

    for episode in episodes:
        total_overlap = sum(
            (get_matching_overlap(candidate, episode) for candidate in candidates),
            timedelta(0),
        )
        assert (
            total_overlap >= (episode["ended_at"] - episode["started_at"]) / 2
        ), episode
    top_ranked = [candidate for candidate in candidates if candidate["rank"] == 1]
    correct = [
        candidate
        for candidate in top_ranked
        if any(get_matching_overlap(candidate, e) for e in episodes)
    ]
    assert len(correct) >= 0.85 * len(top_ranked)


def test_gateway_is_root_cause_when_downstream_services_are_healthy(spark, tmp_path):
    requests, calls = [], []
    for id in range(3_600):
        duration = 900 if id // 60 in range(10, 15) else 14
        status = 503 if id // 60 in range(40, 44) else 200
        requests.append(request(id, duration_ms=duration, status=status))
        call = {"pos": 0, "service": "case-service", "is_required": True, "status": 200}
        calls.append(
            call | {"request_id": id, "started_at": at(seconds=id), "duration_ms": 10}
        )
    data_dir = write_tables(tmp_path, api_requests=requests, service_calls=calls)
    top_ranked = predictions.incident_root_cause(spark, data_dir).filter("rank = 1")
    assert values(
        top_ranked, "started_at", "ended_at", "service", "symptoms", "hurt_requests"
    ) == [
        (at(minutes=10), at(minutes=15), "gateway", "slow", 300),
        (at(minutes=40), at(minutes=44), "gateway", "failing", 240),
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_background_noise_does_not_trigger_incidents(spark, request, tables):
    assert (
        predictions.incident_root_cause(spark, request.getfixturevalue(tables)).count()
        == 0
    )
