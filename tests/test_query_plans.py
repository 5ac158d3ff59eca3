"""Tests that physical query plans will scale on a large cluster."""

import re

import pytest

from docketry.plans import catalog
from tests.support import explain_plan

JOBS = catalog.discover_jobs()


@pytest.fixture
def large_plan(spark, sample_dir):
    """Return a function that explains a job with auto-broadcast disabled to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return lambda job, **options: explain_plan(
        JOBS[job](session, sample_dir, **options)
    )


def count_plan_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_queue_page_uses_predicate_pushdown_and_top_k(large_plan):
    plan = large_plan("overdue_queue_page", priority="Urgent")
    for pushed_filters in re.findall("PushedFilters: .*", plan):
        assert (
            "EqualTo(priority,Urgent)" in pushed_filters
            and "LessThan(sla_due_date" in pushed_filters
        )
    assert count_plan_nodes(plan, "TakeOrderedAndProject") == 1


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("dashboard_bars", "case_type:string,status:string,priority:string"),
        ("document_manifest", "id:bigint"),
        ("request_counters", "request_id:bigint,flow:string,status:int"),
    ],
)
def test_uses_single_scan_with_column_pruning(large_plan, job, columns):
    assert re.findall("ReadSchema: struct<(.*)>", large_plan(job)) == [columns]


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("case_report_export", 0),
        ("sla_due_audit", 0),
        ("endpoint_error_rates", 1),
        ("propagate_status", 2),
        ("audit_trail_gaps", 2),
        ("document_completeness", 2),
    ],
)
def test_no_table_is_shuffled_twice(large_plan, job, shuffles):
    assert count_plan_nodes(large_plan(job), "Exchange") == shuffles


def test_file_contents_are_not_shuffled(large_plan):
    (exchange_input,) = re.findall(
        r"Exchange\nInput .*", large_plan("profile_attachments")
    )
    assert "file_bytes" not in exchange_input


def test_worklists_apply_window_group_limit_before_shuffle(large_plan):
    assert "row_number(), 10, Partial" in large_plan("officer_next_cases")


@pytest.mark.parametrize("job", ["active_scenarios"])
def test_json_payload_is_parsed_once(large_plan, job):
    assert large_plan(job).count("from_json(") == 1


@pytest.mark.parametrize(
    "job",
    [
        "case_detail",
        "daily_backlog",
        "flow_mix",
        "queue_page_summaries",
        "requests_in_flight",
        "scenario_episodes",
        "search_cases",
        "serve_queue_requests",
        "settings_as_of",
    ],
)
def test_no_cartesian_products_nested_loop_joins_or_python_udfs(large_plan, job):
    assert not re.search("CartesianProduct|NestedLoop|Python|InPandas", large_plan(job))
