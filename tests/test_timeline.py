"""Tests for point-in-time joins of requests to the settings in effect at their start time."""

from datetime import timedelta

import pytest

from docketry.distributed import skew
from docketry.plans.operations.settings import scenario_episodes, settings_as_of
from tests.rows import patch, request, setting
from tests.support import assert_same_rows, at, values, write_tables


def test_as_of_join_applies_thousands_of_patches_from_their_timestamps(spark, tmp_path):
    half_minutes = range(0, 12_100, 7)
    data_dir = write_tables(
        tmp_path,
        control_settings=[setting("HIGH_CPU", enabled=True)],
        setting_patches=[
            patch(minute, "HIGH_CPU", intensity=minute) for minute in range(1, 6001)
        ],
        api_requests=[request(n, ts=at(minutes=n / 2)) for n in half_minutes],
    )
    actual = values(
        settings_as_of(spark, data_dir), "request_id", "cpu_on", "cpu_level"
    )
    assert actual == [(n, True, min(n // 2, 6000)) for n in half_minutes]


def test_episode_start_is_inclusive_and_zero_duration_toggle_is_ignored(
    spark, tmp_path
):
    patches = [
        patch(20, "HIGH_CPU", enabled=True),
        patch(25, "HIGH_CPU", enabled=False),
        patch(26, "HIGH_CPU", enabled=True) | {"ts": at(minutes=25)},
        patch(30, "HIGH_CPU", enabled=False),
    ]
    requests = [request(minute, ts=at(minutes=minute)) for minute in (4, 5, 20, 25, 30)]
    data_dir = write_tables(
        tmp_path,
        control_settings=[setting("HIGH_CPU")],
        setting_patches=patches,
        api_requests=requests,
    )
    columns = ("started_at", "ended_at", "before_requests", "during_requests")
    actual = values(scenario_episodes(spark, data_dir), *columns)
    assert actual == [(at(minutes=20), at(minutes=30), 1, 2)]


@pytest.mark.parametrize("broadcast_limit", [skew.MAX_BROADCAST_BYTES, 0])
def test_sub_minute_episodes_aggregate_edge_case_requests_exactly(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_limit)
    toggles = [at(seconds=second) for second in (910, 920, 930, 945, 960, 1030, 1100)]
    patches = [
        patch(seq, "HIGH_CPU", enabled=seq % 2 == 0) | {"ts": ts}
        for seq, ts in enumerate(toggles)
    ]
    requests = [
        *(request(second, duration_ms=second) for second in range(0, 1200, 5)),
        *(request(2000 + id, ts=toggles[2]) for id in range(200)),
        request(3000, ts=None),
        request(3001, ts=at(seconds=910, microseconds=-1)),
        request(915, status=None, duration_ms=None),
        request(915, status=500, duration_ms=-1),
        request(915, ts=at(seconds=916), duration_ms=915),
    ]
    data_dir = write_tables(
        tmp_path,
        control_settings=[setting("HIGH_CPU")],
        setting_patches=patches,
        api_requests=requests * 2,
    )

    def compute_metrics(prefix, start, end):
        in_window = [row for row in requests if row["ts"] and start <= row["ts"] < end]
        durations = [
            ms
            for row in in_window
            if (ms := row["duration_ms"]) is not None and ms >= 0
        ]
        return {
            f"{prefix}_requests": len(in_window),
            f"{prefix}_failed": sum(row["status"] != 200 for row in in_window),
            f"{prefix}_mean_ms": sum(durations) / len(durations),
        }

    expected = [
        {"setting": "HIGH_CPU", "started_at": start, "ended_at": end}
        | compute_metrics("during", start, end or at(days=1))
        | compute_metrics("before", start - timedelta(minutes=15), start)
        for start, end in zip(toggles[::2], [*toggles[1::2], None], strict=True)
    ]
    assert_same_rows(scenario_episodes(spark, data_dir), expected)
