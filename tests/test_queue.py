"""Tests for queue filtering, search and pagination."""

import random

import pytest

from docketry.distributed import skew
from docketry.operators import queue, queue_requests
from docketry.operators.queue import Page, QueueFilter
from docketry.operators.search import find_search_hits
from docketry.plans import catalog
from docketry.plans.casework.queue import overdue_queue_page, serve_queue_requests
from tests.brute_force import matches_search
from tests.rows import case
from tests.support import (
    NEW_YEAR,
    assert_same_rows,
    at,
    make_df,
    to_records,
    run_sql,
    values,
)


@pytest.fixture(scope="module")
def cases(spark):
    past_due = at(days=-26)
    rows = [
        case(1, citizen_name="Jon Marsk", priority="Urgent", sla_due_date=past_due),
        case(2, status="In Review", priority="High", sla_due_date=NEW_YEAR),
        case(3, status="Pending Info", priority="Urgent"),
        case(4, citizen_name="Ava MARSK", status="Approved", sla_due_date=past_due),
        case(5, status="Denied", priority="Low", case_type="FOIA Request"),
        case(6, status="On Hold", priority="Urgent", sla_due_date=past_due),
    ]
    return make_df(spark, rows, "cases")


def test_breach_flag_is_null_only_for_open_case_without_deadline(cases):
    flags = dict(values(queue.with_sla_breached(cases, NEW_YEAR), "id", "sla_breached"))
    assert flags == {1: True, 2: False, 3: None, 4: False, 5: False, 6: True}


@pytest.mark.parametrize(
    ("wanted", "ids"),
    [
        (QueueFilter(status="", q=""), [1, 2, 3, 4, 5, 6]),
        (QueueFilter(status="in review"), []),
        (QueueFilter(case_type="FOIA Request"), [5]),
        (QueueFilter(priority="Urgent", sla_breached=True), [1, 6]),
        (QueueFilter(q="m_rsk"), [1, 4]),
        (QueueFilter(q="\\marsk", sla_breached=True), [1]),
        (QueueFilter(q="000003"), [3]),
        (QueueFilter(q="marsk\\"), []),
    ],
)
def test_filters(cases, wanted, ids):
    assert values(queue.filter_queue(cases, wanted, NEW_YEAR), "id") == ids


def test_triage_order_breaks_ties_by_id_and_sorts_null_deadlines_last(cases):
    ranked = values(queue.triage_order(cases, page_size=4), "position", "id", "page")
    assert ranked == [(1, 1, 1), (2, 6, 1), (3, 3, 1), (4, 2, 1), (5, 4, 2), (6, 5, 2)]


@pytest.mark.parametrize(
    ("wanted", "page", "figures"),
    [
        (QueueFilter(), Page(2, 4), (6, 5, 6, 2)),
        (QueueFilter(), Page(9, 4), (6, 33, 6, 2)),
        (QueueFilter(status="Closed"), Page(3, 4), (0, 0, 0, 1)),
    ],
)
def test_page_summary(cases, wanted, page, figures):
    summary = queue.get_page_summary(cases, wanted, NEW_YEAR, page)
    assert values(summary, "total", "first_row", "last_row", "page_count") == [figures]


def test_empty_page_returns_document_with_total(cases):
    document = to_records(
        queue.build_queue_document(cases, QueueFilter(), NEW_YEAR, Page(5, 10))
    )
    assert document == [{"items": [], "total": 6, "page": 5, "pageSize": 10}]


@pytest.mark.parametrize("page", [2, 10, 11, 30, 999_999_999, 10**30])
def test_shallow_and_deep_pagination_follow_triage_order(spark, sample_dir, page):
    all_rows = values(
        run_sql(sample_dir, catalog.load_expected_sql("triage_order")), "position", "id"
    )
    page_df = overdue_queue_page(
        spark, sample_dir, only_overdue=False, page=page, page_size=500
    )
    assert values(page_df, "position", "id") == all_rows[(page - 1) * 100 : page * 100]


def test_page_number_and_size_are_clamped():
    assert Page.parse("-3", 0) == Page(1, 1)
    assert Page.parse("", None) == Page(1, 25)
    assert Page.parse("07", "500") == Page(7, 100)
    assert Page.parse("1234567890", 10**30) == Page(1234567890, 100)


@pytest.mark.parametrize("text", ["last", "1.5", " 1", 2.5, True])
def test_rejects_non_integer_page_number_and_size(text):
    with pytest.raises(ValueError, match="page must be"):
        Page.parse(text, 25)
    with pytest.raises(ValueError, match="page size must be"):
        Page.parse(1, text)


@pytest.mark.parametrize("broadcast_limit", [10**9, 0])
def test_bulk_search_matches_brute_force(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_limit)
    rng = random.Random(3)

    def random_text(max_length: int) -> str:
        return "".join(
            rng.choices("aaabbEQ%_\\.) \néİΣ😀", k=rng.randint(1, max_length))
        )

    rows = [case(id, citizen_name=random_text(24)) for id in range(300)]
    queries = {random_text(5) for _ in range(300)} | {
        row["citizen_name"][1:] or "a" for row in rows[:40]
    }
    queries |= {"case-0001", "0%7", "e-_____9", "a case"}
    expected = [
        (q, row["id"])
        for q in queries
        for row in rows
        if matches_search(q, row["citizen_name"])
        or matches_search(q, row["case_number"])
    ]
    queries_df = make_df(
        spark, [{"q": q} for q in [*queries, *queries, "", None]], "q string"
    )
    assert values(
        find_search_hits(make_df(spark, rows, "cases"), queries_df), "q", "id"
    ) == sorted(expected)


def test_wildcard_search_avoids_catastrophic_backtracking(spark):
    cases = make_df(spark, [case(1, citizen_name="x" * 200_000 + "end")], "cases")
    queries_df = make_df(
        spark, [{"q": "x%" * 30 + "y"}, {"q": "x%" * 30 + "end"}], "q string"
    )
    assert values(find_search_hits(cases, queries_df), "q") == ["x%" * 30 + "end"]


def test_serve_queue_requests_with_small_blocks_and_no_broadcasts(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(queue_requests, "_BLOCK", 8)
    expected = run_sql(awkward_dir, catalog.load_expected_sql("serve_queue_requests"))
    assert_same_rows(serve_queue_requests(spark, awkward_dir), expected)
