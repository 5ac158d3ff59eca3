"""Edge-case tests for each job's business rules, with hand-computed expected results."""

from datetime import date

import pytest

from docketry.plans import catalog
from tests.rows import case, command, note, patch, request, setting
from tests.support import NEW_YEAR, at, to_records, values, write_tables


@pytest.fixture
def run(spark, tmp_path):
    jobs = catalog.discover_jobs()
    return lambda job, **tables: to_records(
        jobs[job](spark, write_tables(tmp_path, **tables))
    )


def call(request_id: int, pos: int, status: int | None = 200, **fields):
    defaults = {"service": "case-service", "is_required": True, "started_at": NEW_YEAR}
    return {"request_id": request_id, "pos": pos, "status": status} | defaults | fields


def test_case_detail_uses_latest_reply_and_keeps_cases_with_document_errors(run):
    docs = [
        {"file_name": "a.pdf", "page_count": 1, "status": "Processed", "checksum": "00"}
    ]
    replies = [(1, 1, 0, "down"), (2, 1, 0, None), (3, 2, 0, "down"), (4, 2, -1, None)]
    rows = run(
        "case_detail",
        cases=[
            case(1, sla_due_date=NEW_YEAR),
            case(2, sla_due_date=at(microseconds=-1)),
            case(3),
        ],
        case_notes=[note(9, 1, created_at=at(days=-9)), note(2, 1), note(3, 77)],
        document_replies=[
            dict(
                reply_id=id,
                case_id=case_id,
                fetched_at=at(hours=h),
                docs=docs,
                error_text=error,
            )
            for id, case_id, h, error in replies
        ],
    )
    rows = [row | {"notes": [entry["id"] for entry in row["notes"]]} for row in rows]
    assert values(rows, "id", "sla_breached", "notes", "docs", "document_error") == [
        (1, False, [9, 2], docs, None),
        (2, True, [], [], "down"),
        (3, None, [], [], None),
    ]


def test_note_pagination_fills_each_page_before_starting_next(run):
    notes = [note(id, 1 if id <= 101 else 2) for id in range(1, 202)]
    rows = run("case_note_pages", cases=[case(1), case(2), case(3)], case_notes=notes)
    pages = [
        (r["case_id"], r["page"], r["notes"][0]["id"], len(r["notes"])) for r in rows
    ]
    assert sorted(pages) == [(1, 1, 1, 100), (1, 2, 101, 1), (2, 1, 102, 100)]


def test_status_history_keeps_first_closed_at_until_reopened(run):
    commands = [
        command(1, "status", 1, status="Denied", officer="Officer B"),
        command(2, "status", 1, status="Closed"),
        command(3, "status", 1, status="closed"),
        command(4, "status", 1, status="New", ts=NEW_YEAR),
    ]
    rows = run(
        "case_status_history", cases=[case(1)], case_commands=commands + commands
    )
    assert values(
        rows, "version", "status", "assigned_officer", "closed_at", "valid_to"
    ) == [
        (0, "New", None, None, at(minutes=1)),
        (1, "Denied", "Officer B", at(minutes=1), at(minutes=2)),
        (2, "Closed", "Officer B", at(minutes=1), NEW_YEAR),
        (3, "New", "Officer B", None, None),
    ]


def test_setting_history_orders_by_timestamp_and_forward_fills_omitted_fields(run):
    log = [
        patch(1, "A", intensity=7.9) | {"ts": at(minutes=9)},
        patch(2, "A", enabled=True),
        patch(3, "A", enabled="false"),
    ]
    rows = run(
        "setting_history",
        control_settings=[setting("A", False, 3)],
        setting_patches=log,
    )
    assert values(rows, "version", "enabled", "intensity", "valid_to") == [
        (0, False, 3, at(minutes=2)),
        (1, True, 3, at(minutes=9)),
        (2, True, 7, None),
    ]


def test_request_completing_on_period_boundary_counts_in_next_period(run):
    requests = [
        request(14, duration_ms=1000),
        request(1, status=304),
        request(60, status=None),
    ]
    rows = run("traffic_report", api_requests=requests + requests[:1])
    assert values(rows, "period_end", "total", "ok", "failed", "in_flight") == [
        (at(seconds=15), 2, 0, 1, 1),
        (at(seconds=30), 2, 1, 1, 0),
        (at(seconds=75), 3, 1, 2, 0),
    ]


def test_request_ending_as_another_starts_is_not_in_flight(run):
    spans = [(0, 1000), (0, 1001), (1, -5), (1, 10), (1, 10)]
    requests = [
        request(n, ts=at(seconds=s), duration_ms=ms) for n, (s, ms) in enumerate(spans)
    ]
    rows = run("requests_in_flight", api_requests=requests)
    assert values(rows, "request_id", "in_flight") == list(enumerate([0, 1, 1, 1, 2]))


def test_gap_of_exactly_five_minutes_continues_session(run):
    requests = [
        request(0, flow="addNote", case_id=4),
        request(300, case_id=4, status=302),
        request(600, ts=at(seconds=600, microseconds=1)),
    ]
    requests = [row | {"client_addr": "192.0.2.1"} for row in requests] + [request(450)]
    columns = (
        "session_end",
        "requests",
        "writes",
        "failed",
        "cases_touched",
        "first_flow",
    )
    assert values(run("client_sessions", api_requests=requests), *columns) == [
        (at(seconds=300), 2, 1, 1, 1, "addNote"),
        (at(seconds=600, microseconds=1), 1, 0, 0, 0, "dashboard"),
    ]


def test_downstream_redirect_maps_to_bad_gateway(run):
    calls = [call(1, 0, 302), call(2, 1, 500), call(2, 0, 400), call(3, 0, None)]
    calls += [call(4, 0), call(4, 1, 503, is_required=False)]
    requests = [
        request(1, status=502),
        request(2),
        request(3),
        request(4, flow="addNote"),
    ]
    rows = run("propagate_status", api_requests=requests, service_calls=calls)
    assert values(
        rows, "request_id", "derived_status", "degraded", "matches_client"
    ) == [
        (1, 502, False, True),
        (2, 400, False, False),
        (3, 502, False, False),
        (4, 201, True, False),
    ]


def test_overlapping_calls_are_merged_and_clipped_to_request_interval(run):
    def make_span(request_id, pos, start_ms, ms, **fields):
        return call(
            request_id,
            pos,
            started_at=at(milliseconds=start_ms),
            duration_ms=ms,
            **fields,
        )

    calls = [
        make_span(1, 0, -50, 250),
        make_span(1, 1, 100, 300, service="document-service"),
    ]
    calls += [
        make_span(1, 2, 900, 999),
        make_span(2, 0, 0, 249),
        make_span(3, 0, 0, 400),
    ]
    durations = {1: 1000, 2: 500, 3: 499}
    requests = [
        request(id, ts=NEW_YEAR, duration_ms=ms) for id, ms in durations.items()
    ]
    rows = run("slow_request_attribution", api_requests=requests, service_calls=calls)
    assert values(rows, "request_id", "waiting_ms", "gateway_ms", "culprit") == [
        (1, 500, 500, "document-service"),
        (2, 249, 251, "gateway"),
    ]


def test_daily_backlog_treats_midnight_as_start_of_day(run):
    cases = [
        case(
            1, created_at=at(days=-3), closed_at=at(days=-1), sla_due_date=at(days=-2)
        ),
        case(2, created_at=at(days=-2), closed_at=at(days=-400)),
        case(3, created_at=at(days=-900)),
    ]
    rows = run("daily_backlog", cases=cases)
    days = values(rows, "day", "opened", "closed", "backlog", "overdue")
    assert [days[0], *days[-3:]] == [
        (date(2023, 6, 15), 0, 0, 1, 0),
        (date(2023, 12, 29), 1, 0, 2, 0),
        (date(2023, 12, 30), 1, 1, 2, 1),
        (date(2023, 12, 31), 0, 1, 1, 0),
    ]


def test_closure_curve_censors_open_cases_at_current_age(run):
    closed = [
        case(n, closed_at=at(days=days - 10)) for n, days in enumerate([1, 1.9, 5, -1])
    ]
    cases = [*closed, case(8, created_at=at(days=-1)), case(9)]
    assert values(
        run("closure_curve", cases=cases), "days", "at_risk", "closed", "still_open"
    ) == [
        (1, 5, 2, pytest.approx(0.6)),
        (5, 2, 1, pytest.approx(0.3)),
    ]


def test_first_response_excludes_system_notes_and_notes_before_case_creation(run):
    delays = [(1, 0), (1, 5), (2, -1), (2, 2), (3, 3), (4, 11)]
    notes = [
        note(n, id, created_at=at(days=-10, hours=h))
        for n, (id, h) in enumerate(delays)
    ]
    notes.append(note(9, 5, author="Intake System"))
    rows = run("first_response_times", cases=map(case, range(1, 6)), case_notes=notes)
    actual = values(
        rows, "week", "case_count", "responded", "mean_hours", "median_hours"
    )
    assert actual == [(date(2023, 12, 18), 5, 4, 4.0, 2.5)]


def test_filing_exactly_one_week_after_previous_is_duplicate(run):
    filings = [
        ("Ada Véll", 0),
        (" ADA  VÉLL", 168),
        ("ada véll", 336.001),
        ("Ada Vell", 1),
    ]
    cases = [
        case(n, citizen_name=name, created_at=at(hours=h))
        for n, (name, h) in enumerate(filings)
    ]
    rows = run("duplicate_filings", cases=cases)
    assert values(rows, "id", "previous_id", "gap_seconds") == [(1, 0, 168 * 3600)]


def test_command_repeated_within_five_seconds_is_double_submission(run):
    events = [(0, "a"), (5, "a"), (10.001, "a"), (11, "b")]
    log = [
        command(n, "note", 1, body=body, ts=at(seconds=s))
        for n, (s, body) in enumerate(events)
    ]
    rows = run("double_submissions", case_commands=log + log)
    assert values(rows, "seq", "previous_seq", "gap_ms") == [(1, 0, 5000)]


def test_counts_every_row_that_violates_table_constraint(run):
    rows = run(
        "stored_table_violations",
        cases=[case(1), case(2, case_number="CASE-000001")],
        case_notes=[note(1, 1, author=None), note(2, 9)],
        control_settings=[setting("A")] * 3,
    )
    assert sorted(
        violation for row in rows if (violation := tuple(row.values()))[-1]
    ) == [
        ("case_notes", "foreign_key", "case_id", 1),
        ("case_notes", "not_null", "author", 1),
        ("cases", "unique", "case_number", 2),
        ("control_settings", "primary_key", "setting", 3),
    ]
