"""Example-based tests for trace assembly and case detail lookups by ID."""

import re

from docketry.plans.casework.cases import requested_case_details
from docketry.plans.operations.traffic import assemble_traces
from tests.rows import case, note, request
from tests.support import NEW_YEAR, explain_plan, values, write_tables

CASES = "case-service"
DOCUMENTS = "document-service"


def call(request_id, pos, service, status=200):
    defaults = {"is_required": True, "started_at": NEW_YEAR}
    return {
        "request_id": request_id,
        "pos": pos,
        "service": service,
        "status": status,
    } | defaults


def test_trace_reports_missing_services_only_when_expected_by_flow(spark, tmp_path):
    flows = ["createCase", "createCase", "openCase", "openCase", "OpenCase", "search"]
    requests = [request(id, flow=flow) for id, flow in enumerate(flows)]
    calls = [
        call(0, 0, DOCUMENTS, 299),
        call(1, 0, DOCUMENTS, None),
        call(2, 0, "other"),
        call(3, 1, DOCUMENTS, 500),
        call(3, 0, CASES),
        call(4, 0, CASES),
        call(9, 0, DOCUMENTS),
    ]
    data_dir = write_tables(
        tmp_path, api_requests=requests * 2, service_calls=calls * 2
    )
    traces = assemble_traces(spark, data_dir).selectExpr("*", "spans.pos")
    assert values(traces, "request_id", "pos", "missing_services", "state") == [
        (0, [0], [CASES], "incomplete"),
        (1, [0], [], "complete"),
        (2, [0], [CASES, DOCUMENTS], "incomplete"),
        (3, [0, 1], [], "complete"),
        (4, [0], [], "complete"),
        (9, [0], [], "orphan"),
    ]


def test_skewed_trace_keeps_all_spans_in_order(spark, tmp_path):
    calls = [call(1, pos, CASES) for pos in reversed(range(5000))] + [call(2, 0, CASES)]
    traces = assemble_traces(spark, write_tables(tmp_path, service_calls=calls * 2))
    positions_df = traces.selectExpr("request_id", "spans.pos")
    assert values(positions_df, "request_id", "pos") == [
        (1, list(range(5000))),
        (2, [0]),
    ]


def test_case_details_accept_single_id_list_or_dataframe(spark, tmp_path):
    notes = [note(1, 1), note(2, 3), note(3, 1)]
    data_dir = write_tables(
        tmp_path, cases=[case(1), case(2), case(4)], case_notes=notes
    )

    def get_details(ids):
        details = requested_case_details(spark, data_dir, ids)
        return values(
            details.selectExpr("id", "code", "notes.id AS own"), "id", "code", "own"
        )

    expected = [(1, 200, [1, 3]), (2, 200, []), (3, 404, None)]
    assert get_details([3, 1, 2, 1, None]) == get_details(spark.range(1, 4)) == expected
    assert get_details(1) == expected[:1]
    assert get_details([]) == []


def test_id_filter_is_pushed_down_to_note_and_document_reply_scans(spark, sample_dir):
    plan = explain_plan(requested_case_details(spark, sample_dir, 1))
    scans = re.findall(
        r"(?:case_notes|document_replies)\.parquet.*\nPushedFilters: (.*)", plan
    )
    assert len(scans) >= 2
    assert all(
        "LessThanOrEqual(case_id,1)" in pushed_filters for pushed_filters in scans
    )
