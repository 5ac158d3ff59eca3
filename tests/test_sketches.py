"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from docketry.functions.times import timestamp_literal
from docketry.operators.sketches import estimate_distinct_cases_viewed
from docketry.plans.estimates import sketches
from tests.support import NEW_YEAR, assert_same_rows, read_records, to_records, values


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"], scope="module")
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def requests(data_dir):
    return {
        row["request_id"]: row for row in read_records(data_dir, "api_requests")
    }.values()


def truncate_to_hour(row):
    return row["ts"].replace(minute=0, second=0, microsecond=0)


def assert_percentiles(result, groups, key_cols, count_col, quantiles, error):
    rows = {tuple(row[key] for key in key_cols): row for row in to_records(result)}
    assert rows.keys() == groups.keys()
    for key, row in rows.items():
        exact = sorted(groups[key])
        assert row[count_col] == len(exact)
        assert [row[name] for name in quantiles] == sorted(
            row[name] for name in quantiles
        )
        for name, quantile in quantiles.items():
            below = bisect_left(exact, row[name])
            at_or_below = bisect_right(exact, row[name])
            assert below < at_or_below
            assert at_or_below >= (quantile - error) * len(exact)
            assert below <= (quantile + error) * len(exact)


def test_latency_percentiles(spark, data_dir, requests):
    groups = defaultdict(list)
    for row in requests:
        if row["duration_ms"] is not None and row["duration_ms"] >= 0:
            groups[truncate_to_hour(row), row["flow"]].append(row["duration_ms"])
    result = sketches.approx_latency_percentiles(spark, data_dir)
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    assert_percentiles(
        result, groups, ["hour", "flow"], "requests", quantiles, error=0.005
    )


def test_close_time_percentiles(spark, data_dir):
    groups = defaultdict(list)
    for row in read_records(data_dir, "cases"):
        if row["closed_at"] and row["closed_at"] >= row["created_at"]:
            seconds = (row["closed_at"] - row["created_at"]) // timedelta(seconds=1)
            groups[row["case_type"], row["priority"]].append(seconds)
    result = sketches.approx_close_time_percentiles(spark, data_dir)
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9}
    assert_percentiles(
        result, groups, ["case_type", "priority"], "case_count", quantiles, error=0.01
    )


def test_distinct_cases_viewed(spark, data_dir, requests):
    periods = defaultdict(list)
    for row in requests:
        if row["flow"] == "openCase" and row["status"] in range(200, 300):
            periods["hour", truncate_to_hour(row)].append(row)
            periods["day", truncate_to_hour(row).replace(hour=0)].append(row)
    result = to_records(sketches.approx_distinct_cases_viewed(spark, data_dir))
    assert values(result, "grain", "period_start") == sorted(periods)
    for row in result:
        for estimate_col, source_col in (
            ("distinct_cases", "case_id"),
            ("distinct_clients", "client_addr"),
        ):
            exact = len(
                {r[source_col] for r in periods[row["grain"], row["period_start"]]}
                - {None}
            )
            assert abs(row[estimate_col] - exact) <= max(2, 0.05 * exact)


def test_duplicates_do_not_change_high_cardinality_estimates(spark):
    views = spark.range(150_000).select(
        col("id").alias("case_id"),
        col("id").cast("string").alias("client_addr"),
        lit("openCase").alias("flow"),
        lit(200).alias("status"),
        timestamp_literal(NEW_YEAR).alias("ts"),
    )
    baseline = to_records(estimate_distinct_cases_viewed(views))
    assert values(baseline, "distinct_cases") == pytest.approx([150_000] * 2, rel=0.05)
    assert_same_rows(
        estimate_distinct_cases_viewed(views.union(views).repartition(3)), baseline
    )


def test_hot_cases(spark, data_dir, requests):
    exact = Counter(
        (row["flow"], row["case_id"]) for row in requests if row["case_id"] is not None
    )
    totals = Counter(flow for flow, _ in exact.elements())
    result = to_records(sketches.approx_hot_cases(spark, data_dir))
    estimates = {
        (row["flow"], row["case_id"]): row["estimated_requests"] for row in result
    }
    assert estimates.keys() >= {
        key for key, n in exact.items() if n >= 0.01 * totals[key[0]]
    }
    for key, estimate in estimates.items():
        assert exact[key] >= 0.005 * totals[key[0]]
        assert abs(estimate - exact[key]) <= 0.005 * totals[key[0]]
