"""Tests that streaming jobs match batch results in any arrival order and resume after restarts."""

import inspect
import uuid
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from docketry.plans import catalog
from docketry.plans.live import replays
from docketry.sources.store import Store
from docketry.sources.tables import read_table, read_stored_cases
from docketry.streaming.case_state import keep_case_state
from docketry.streaming.caseload import keep_breach_alerts, keep_dashboard
from docketry.streaming.feeds import read_file_stream
from docketry.streaming.intake import pair_attachments
from docketry.streaming.settings import (
    ScenarioCache,
    keep_current_settings,
    tag_with_scenarios,
)
from docketry.streaming.sink import Sink, standing_alerts
from docketry.streaming.traffic import alert_on_log_errors, count_requests
from tests.rows import case, command, create, log_line, request, setting
from tests.support import (
    NEW_YEAR,
    make_arrow_table,
    assert_same_rows,
    at,
    make_df,
    read_records,
    run_sql,
    values,
)

STREAMING_JOBS = {
    name for name in catalog.discover_jobs() if name.startswith("stream_")
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes input files, restarts the job and returns the latest version."""
    sink = Sink(Store(spark, str(tmp_path / "store")), str(tmp_path / "progress"))

    def run(job, **tables):
        for name, rows in tables.items():
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(rows, name),
                tmp_path / name / f"{uuid.uuid4()}.parquet",
            )
        streams = (
            read_file_stream(spark, str(tmp_path / name), name) for name in tables
        )
        job(*streams, sink=sink).awaitTermination()
        return sink.store.current()

    return run


def shuffled_jobs(spark, data_dir):
    """Map each streaming job name to its job function, input tables and result reader."""
    cases, settings = (
        read_table(spark, data_dir, name) for name in ("cases", "control_settings")
    )
    return {
        "stream_dashboard": (
            partial(keep_dashboard, cases=cases, as_of=NEW_YEAR),
            ["case_commands"],
            lambda version: version.table("counts"),
        ),
        "stream_sla_breach_alerts": (
            partial(keep_breach_alerts, cases=cases, watch_from=NEW_YEAR),
            ["case_commands"],
            standing_alerts,
        ),
        "stream_intake_attachments": (
            partial(pair_attachments, tolerance=timedelta(hours=1)),
            ["case_commands", "attachments"],
            lambda version: version.table("intakes"),
        ),
        "stream_request_counters": (
            partial(count_requests, every=timedelta(seconds=15), lateness=None),
            ["api_requests"],
            lambda version: version.table("counters"),
        ),
        "stream_enrich_settings": (
            partial(tag_with_scenarios, scenarios=ScenarioCache(lambda: settings)),
            ["api_requests"],
            lambda version: version.table("tagged"),
        ),
        "stream_current_settings": (
            partial(keep_current_settings, settings=settings),
            ["setting_patches"],
            lambda version: version.table("control_settings"),
        ),
        "stream_log_error_alerts": (
            partial(alert_on_log_errors, lateness=None),
            ["access_log"],
            standing_alerts,
        ),
    }


@pytest.mark.parametrize("name", sorted(STREAMING_JOBS - {"stream_case_state"}))
def test_matches_batch_despite_reordering_duplicates_and_restart(
    spark, awkward_dir, deliver, name
):
    job, tables, read_result = shuffled_jobs(spark, awkward_dir)[name]
    for offset in range(2):
        version = deliver(
            job, **{t: read_records(awkward_dir, t)[offset::2] for t in tables}
        )
    assert_same_rows(
        read_result(version), run_sql(awkward_dir, catalog.load_expected_sql(name))
    )


@pytest.mark.parametrize("batches", [1, 4])
def test_replay_uses_requested_batch_count_for_small_table(
    spark, awkward_dir, tmp_path, batches
):
    replays.stream_current_settings(spark, awkward_dir, str(tmp_path), batches=batches)
    assert len(Store(spark, str(tmp_path)).numbers()) == 1 + batches


def inject_failure_at_version(
    monkeypatch, version_number: int, after_publish: bool
) -> None:
    """Patch `Store.publish` to fail once, just before or after committing the given version."""
    original_publish = Store.publish

    def failing_publish(store, *args, **kwargs):
        if len(store.numbers()) + 1 != version_number:
            return original_publish(store, *args, **kwargs)
        monkeypatch.undo()
        if after_publish:
            original_publish(store, *args, **kwargs)
        raise InterruptedError

    monkeypatch.setattr(Store, "publish", failing_publish)


@pytest.mark.parametrize("published", [False, True])
@pytest.mark.parametrize("name", ["stream_enrich_settings", "stream_request_counters"])
def test_accumulating_stream_applies_interrupted_batch_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch, name, published
):
    run = partial(
        catalog.discover_jobs()[name], spark, awkward_dir, str(tmp_path), batches=2
    )
    inject_failure_at_version(monkeypatch, 2, published)
    with pytest.raises(StreamingQueryException):
        run()
    assert_same_rows(run(), run_sql(awkward_dir, catalog.load_expected_sql(name)))


def test_out_of_order_command_is_quarantined_once_and_late_duplicate_is_ignored(
    spark, deliver
):
    cases = make_df(spark, [case(1)], "cases")
    notes = make_df(spark, [], "case_notes")
    job = partial(keep_case_state, cases=cases, notes=notes)
    late_command = command(2, "status", 1, status="Denied")
    deliver(job, case_commands=[create(1), create(3)])
    deliver(
        job,
        case_commands=[
            create(1),
            late_command,
            command(4, "status", 3, status="Closed"),
        ],
    )
    version = deliver(job, case_commands=[late_command])
    assert values(read_stored_cases(version), "id", "status") == [
        (1, "New"),
        (2, "New"),
        (3, "Closed"),
    ]
    assert values(version.table("case_notes"), "id", "case_id") == [
        (1, 2),
        (2, 3),
        (3, 3),
    ]
    assert values(version.table("quarantine"), "seq", "reason") == [(2, "late")]


def test_breach_alerts_use_event_time_and_are_corrected_by_late_commands(
    spark, deliver
):
    due_at = at(hours=1)
    cases = [
        case(1, sla_due_date=due_at),
        case(2, sla_due_date=due_at),
        case(3, sla_due_date=due_at, status="Closed"),
        case(4, sla_due_date=at(hours=2)),
    ]
    job = partial(
        keep_breach_alerts, cases=make_df(spark, cases, "cases"), watch_from=NEW_YEAR
    )

    def get_alerts_after(*commands):
        alerts = standing_alerts(deliver(job, case_commands=commands))
        return dict(values(alerts, "case_id", "status_at_due"))

    close_after_due = command(9, "status", 1, status="Closed", ts=at(hours=2))
    assert get_alerts_after(close_after_due) == {1: "New", 2: "New"}
    assert get_alerts_after(
        command(1, "status", 2, status="Denied", ts=due_at),
        command(2, "status", 3, status="In Review"),
    ) == {1: "New", 3: "In Review"}
    assert get_alerts_after(create(10, ts=at(hours=3))) == {
        1: "New",
        3: "In Review",
        4: "New",
    }


def test_log_alert_is_retracted_when_late_lines_lower_error_rate(deliver):
    def get_alerts_after(status, count):
        lines = [
            {"line_id": 1, "service": "gateway", "log_line": log_line(status=status)}
        ] * count
        version = deliver(partial(alert_on_log_errors, lateness=None), access_log=lines)
        return values(standing_alerts(version), "requests", "errors")

    assert get_alerts_after(500, 3) == [(3, 3)] * 5
    assert get_alerts_after(200, 27) == [(30, 3)] * 5
    assert get_alerts_after(200, 1) == []


def test_default_lateness_counts_all_requests_in_arrival_order(
    sample_dir, deliver, tmp_path
):
    param = inspect.signature(replays.stream_request_counters).parameters[
        "lateness_seconds"
    ]
    job = partial(count_requests, every=timedelta(seconds=15), lateness=param.default)
    requests = read_records(sample_dir, "api_requests")
    for batch in (requests[:7001], requests[7001:7011], requests[7011:]):
        counters = deliver(job, api_requests=batch).table("counters")
    assert sum(values(counters, "started")) == len(set(values(requests, "request_id")))
    assert not (tmp_path / "progress" / "state").exists()


def test_requests_beyond_allowed_lateness_are_recorded_once(deliver):
    job = partial(
        count_requests, every=timedelta(minutes=1), lateness=timedelta(minutes=10)
    )
    first, second, third = (
        request(n, ts=at(minutes=m)) for n, m in ((1, 60), (2, 50), (3, 5))
    )
    for batch in ([first], [second, third], [third]):
        version = deliver(job, api_requests=batch)
    window_counts = values(version.table("counters"), "window_start", "ok")
    assert window_counts == [(at(minutes=50), 1), (at(minutes=60), 1)]
    assert values(version.table("late"), "request_id") == [3]


def test_upload_is_joined_to_create_command_without_streaming_state(deliver, tmp_path):
    job = partial(pair_attachments, tolerance=timedelta(hours=1))
    unmatched = deliver(job, case_commands=[create(1)], attachments=[]).table("intakes")
    upload = {"seq": 1, "uploaded_at": at(minutes=61), "file_bytes": b""}
    matched = deliver(job, case_commands=[], attachments=[upload]).table("intakes")
    assert values(unmatched, "outcome") + values(matched, "outcome") == [
        "missing",
        "attached",
    ]
    assert not (tmp_path / "progress" / "state").exists()


def test_request_with_epoch_timestamp_is_not_treated_as_late(deliver):
    job = partial(
        count_requests, every=timedelta(minutes=1), lateness=timedelta(minutes=10)
    )
    epoch = NEW_YEAR.replace(year=1970)
    counters = deliver(job, api_requests=[request(1, ts=epoch)]).table("counters")
    assert values(counters, "window_start", "started") == [(epoch, 1)]


def test_requests_are_enriched_with_settings_current_at_micro_batch(spark, deliver):
    settings = [setting("HIGH_CPU", True, 5)]
    scenarios = ScenarioCache(
        lambda: make_df(spark, settings, "control_settings"), timedelta(0)
    )
    job = partial(tag_with_scenarios, scenarios=scenarios)
    deliver(job, api_requests=[request(1)])
    settings[0] = setting("HIGH_CPU", False, 9)
    tagged = deliver(job, api_requests=[request(1), request(2)]).table("tagged")
    assert values(tagged, "request_id", "cpu_on", "cpu_level") == [
        (1, True, 5),
        (2, False, 9),
    ]


def test_running_stream_processes_backlog_one_file_per_batch(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    for id in (1, 2, 3):
        rows = [request(id), request(1)]
        pq.write_table(
            make_arrow_table(rows, "api_requests"), source_dir / f"{id}.parquet"
        )
    sink = Sink(
        Store(spark, str(tmp_path / "store")), str(tmp_path / "progress"), "0 seconds"
    )
    requests = read_file_stream(
        spark, str(source_dir), "api_requests", max_files_per_batch=1
    )
    query = count_requests(requests, timedelta(minutes=1), None, sink)
    query.processAllAvailable()
    query.stop()
    counts = [
        values(sink.store.version(n).table("counters"), "ok")
        for n in sink.store.numbers()
    ]
    assert [len(counts), counts[0], counts[-1]] == [4, [], [3]]


def test_scenario_cache_throttles_reloads_and_tolerates_load_failures(spark):
    levels = iter([None, 5, None, 8])
    now = 0.0

    def load_settings():
        if (level := next(levels)) is None:
            raise ConnectionError
        return make_df(spark, [setting("HIGH_CPU", True, level)], "control_settings")

    cache = ScenarioCache(load_settings, clock=lambda: now)
    state_by_time = {}
    for now in (0.0, 1.9, 2.0, 3.9, 4.0, 6.0):
        state_by_time[now] = cache.states()["HIGH_CPU"]
    assert list(state_by_time.values()) == [(False, 0)] * 2 + [(True, 5)] * 3 + [
        (True, 8)
    ]
