"""Backfill each streaming job's store by replaying the stored tables through it in batches.

Rerunning with the same ``store_dir`` and ``progress_dir`` resumes from the last checkpoint.
For live input, pass a stream from ``read_file_stream`` to the jobs in ``docketry.streaming``.
"""

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docketry.domain import SNAPSHOT_TIME
from docketry.plans.outputs import open_output_store
from docketry.sources.store import Version
from docketry.sources.tables import read_table, read_tables, read_stored_cases
from docketry.streaming import case_state, caseload, intake, settings, traffic
from docketry.streaming.feeds import replay, get_replay_settings
from docketry.streaming.sink import Sink, standing_alerts

_DEFAULT_BATCHES = 3
_COMMAND_ORDER_COLUMNS = {"case_commands": "seq"}
_REQUEST_ORDER_COLUMNS = {"api_requests": "ts"}


def stream_case_state(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    progress_dir: str | None = None,
    batches: int = _DEFAULT_BATCHES,
) -> DataFrame:
    """Apply the stream of case commands to the snapshot and return the resulting case table."""
    cases, notes = read_tables(spark, data_dir, "cases", "case_notes")
    job = partial(case_state.keep_case_state, cases=cases, notes=notes)
    return read_stored_cases(
        _run_replay(
            spark,
            data_dir,
            _COMMAND_ORDER_COLUMNS,
            job,
            store_dir,
            progress_dir,
            batches,
        )
    )


def stream_dashboard(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    progress_dir: str | None = None,
    batches: int = _DEFAULT_BATCHES,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Stream status changes to maintain case and SLA breach counts per type and status."""
    job = partial(
        caseload.keep_dashboard, cases=read_table(spark, data_dir, "cases"), as_of=as_of
    )
    return _run_replay(
        spark, data_dir, _COMMAND_ORDER_COLUMNS, job, store_dir, progress_dir, batches
    ).table("counts")


def stream_sla_breach_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    progress_dir: str | None = None,
    batches: int = _DEFAULT_BATCHES,
    watch_from: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Stream case commands and alert on each case that is still open at its SLA deadline."""
    cases = read_table(spark, data_dir, "cases")
    job = partial(caseload.keep_breach_alerts, cases=cases, watch_from=watch_from)
    version = _run_replay(
        spark, data_dir, _COMMAND_ORDER_COLUMNS, job, store_dir, progress_dir, batches
    )
    return standing_alerts(version)


def stream_intake_attachments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    progress_dir: str | None = None,
    batches: int = _DEFAULT_BATCHES,
    tolerance_minutes: int = 60,
) -> DataFrame:
    """Match streamed create commands to uploads to find intakes with a late or missing attachment."""
    job = partial(
        intake.pair_attachments, tolerance=timedelta(minutes=tolerance_minutes)
    )
    order_columns = {**_COMMAND_ORDER_COLUMNS, "attachments": "uploaded_at"}
    return _run_replay(
        spark, data_dir, order_columns, job, store_dir, progress_dir, batches
    ).table("intakes")


def stream_request_counters(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    progress_dir: str | None = None,
    batches: int = _DEFAULT_BATCHES,
    every_seconds: int = 15,
    lateness_seconds: int | None = None,
) -> DataFrame:
    """Stream requests and count starts and completions per window and flow.

    By default all late requests are counted. Those beyond ``lateness_seconds``, if set, are quarantined.
    """
    window_duration = timedelta(seconds=every_seconds)
    lateness = None if lateness_seconds is None else timedelta(seconds=lateness_seconds)
    job = partial(traffic.count_requests, every=window_duration, lateness=lateness)
    return _run_replay(
        spark, data_dir, _REQUEST_ORDER_COLUMNS, job, store_dir, progress_dir, batches
    ).table("counters")


def stream_enrich_settings(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    progress_dir: str | None = None,
    batches: int = _DEFAULT_BATCHES,
) -> DataFrame:
    """Stream requests and enrich each with the most recently loaded fault scenario settings."""
    scenario_cache = settings.ScenarioCache(
        partial(read_table, spark, data_dir, "control_settings")
    )
    job = partial(settings.tag_with_scenarios, scenarios=scenario_cache)
    return _run_replay(
        spark, data_dir, _REQUEST_ORDER_COLUMNS, job, store_dir, progress_dir, batches
    ).table("tagged")


def stream_current_settings(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    progress_dir: str | None = None,
    batches: int = _DEFAULT_BATCHES,
) -> DataFrame:
    """Apply the stream of patches to the settings table and return its final state."""
    stored_settings = read_table(spark, data_dir, "control_settings")
    job = partial(settings.keep_current_settings, settings=stored_settings)
    order_columns = {"setting_patches": "seq"}
    version = _run_replay(
        spark, data_dir, order_columns, job, store_dir, progress_dir, batches
    )
    return version.table("control_settings")


def stream_log_error_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    progress_dir: str | None = None,
    batches: int = _DEFAULT_BATCHES,
    lateness_seconds: int | None = None,
) -> DataFrame:
    """Stream raw logs and alert on five-minute windows where the error rate reaches 10%.

    Lines are replayed in collection order. By default all late lines are counted.
    """
    lateness = None if lateness_seconds is None else timedelta(seconds=lateness_seconds)
    job = partial(traffic.alert_on_log_errors, lateness=lateness)
    order_columns = {"access_log": "line_id"}
    version = _run_replay(
        spark, data_dir, order_columns, job, store_dir, progress_dir, batches
    )
    return standing_alerts(version)


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    order_columns: Mapping[str, str],
    job: Callable[..., StreamingQuery],
    store_dir: str | None,
    progress_dir: str | None,
    batches: int,
) -> Version:
    store = open_output_store(spark, store_dir, "stream")
    progress_dir = progress_dir or f"{store.root}/progress"
    tables = read_tables(spark, data_dir, *order_columns)
    sink = Sink(
        store, f"{progress_dir}/query", settings=get_replay_settings(spark, tables)
    )
    replay(
        spark,
        data_dir,
        order_columns,
        f"{progress_dir}/feed",
        batches,
        partial(job, sink=sink),
    )
    return store.current()
