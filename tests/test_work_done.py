"""Tests that jobs avoid unnecessary scans, shuffles and checkpoints, using Spark task metrics."""

import hashlib
import json
import random
from collections import Counter
from contextlib import contextmanager
from itertools import product

import pytest
from docketry.operators.traffic import deduplicate_requests
from docketry.plans.casework.cases import case_detail, export_case_json
from docketry.plans.casework.queue import serve_queue_requests, triage_order
from docketry.plans.operations.settings import scenario_episodes
from docketry.sources.lookups import lookup_by_keys
from docketry.sources.store import Replace, Store, Upsert
from docketry.sources.tables import read_table
from tests.rows import case, command, create, note, patch, request, setting
from tests.support import at, explain_plan, read_records, values, write_tables


@contextmanager
def measured(spark):
    """Yield a counter that is populated on exit with the block's rows read and bytes shuffled."""
    sc = spark.sparkContext
    metrics = Counter()
    job_group = f"measured-{random.random()}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = scala_sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), bytes_shuffled=stage.shuffleWriteBytes()
        )


def test_partition_bounds_are_computed_in_single_scan(spark, sample_dir):
    with measured(spark) as metrics:
        triage_order(spark, sample_dir)
    assert metrics["rows_read"] == len(read_records(sample_dir, "cases"))


def test_broad_searches_do_not_checkpoint_or_shuffle_all_matches(
    spark, tmp_path, monkeypatch
):
    search_terms = map("".join, product("cC", "aA", "sS", "eE", ["", "-", "-0", "_"]))
    requests = [request(id, params={"q": term}) for id, term in enumerate(search_terms)]
    data_dir = write_tables(
        tmp_path, cases=map(case, range(1, 30_001)), api_requests=requests
    )
    df_class, checkpoints = type(spark.range(1)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        checkpoints.append(original_checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    with measured(spark) as metrics:
        actual = values(
            serve_queue_requests(spark, data_dir), "request_id", "position", "case_id"
        )
    assert actual == [
        (id, position, position) for id in range(64) for position in range(1, 26)
    ]
    assert (
        sum(df.count() for df in checkpoints) < 200
        and metrics["bytes_shuffled"] < 500_000
    )


def test_key_lookup_avoids_full_scan_of_sorted_table(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    base_df = spark.range(2_000_000).selectExpr(
        "id * 7919 % 2000000 AS id", "0 AS value"
    )
    store.publish({"rows": Replace(base_df, sort_by=["id"])})
    upsert = Upsert(spark.sql("SELECT 5L AS id, 1 AS value"), ["id"])
    table = store.publish({"rows": upsert}).table("rows")
    keys_df = spark.sql("SELECT explode(array(5L, 1999990L, 9000000000L, NULL)) AS id")
    with measured(spark) as metrics:
        actual = values(lookup_by_keys(table, keys_df, "id"), "id", "value")
    assert actual == [(5, 1), (1_999_990, 0)]
    assert metrics["rows_read"] < 100_000


def test_upserted_table_read_prunes_columns_before_shuffle(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    base_df = spark.range(5000).selectExpr(
        "id", "0 AS value", "sha2(string(id), 512) AS wide"
    )
    store.publish({"rows": Replace(base_df)})
    upsert = Upsert(base_df.selectExpr("id", "1 AS value", "wide"), ["id"])
    table = store.publish({"rows": upsert}).table("rows")
    with measured(spark) as metrics:
        assert values(table.select("value"), "value") == [1] * 5000
    assert metrics["bytes_shuffled"] < 200_000


def test_episodes_shuffle_raw_requests_only_for_deduplication(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        control_settings=[setting("HIGH_CPU")],
        setting_patches=[
            patch(20, "HIGH_CPU", enabled=True),
            patch(30, "HIGH_CPU", enabled=False),
        ],
        api_requests=[request(id, ts=at(milliseconds=40 * id)) for id in range(50_000)],
    )
    requests = read_table(spark, data_dir, "api_requests")
    with measured(spark) as dedup_metrics:
        deduplicate_requests(requests, "ts", "status", "duration_ms").count()
    with measured(spark) as metrics:
        actual = values(
            scenario_episodes(spark, data_dir), "before_requests", "during_requests"
        )
    assert actual == [(22_500, 15_000)]
    assert metrics["bytes_shuffled"] < 1.1 * dedup_metrics["bytes_shuffled"]


@pytest.fixture
def three_cases(tmp_path):
    notes = [note(1, 1), note(2, 2), note(3, 2)]
    return write_tables(tmp_path / "in", cases=map(case, (1, 2, 3)), case_notes=notes)


def test_case_detail_pushes_id_filter_down_to_every_scan(spark, three_cases):
    details = case_detail(spark, three_cases, ids=[2, 99])
    actual = values(
        details.selectExpr("id", "code", "notes.id AS notes"), "id", "code", "notes"
    )
    assert actual == [(2, 200, [2, 3]), (99, 404, None)]
    scans = [
        line
        for line in explain_plan(details).splitlines()
        if line.startswith("PushedFilters")
    ]
    assert len(scans) >= 3 and all("id, [2,99])" in line for line in scans)


def test_export_by_id_records_unknown_ids(spark, three_cases, tmp_path):
    exported = export_case_json(spark, three_cases, str(tmp_path / "out"), ids=[2, 99])
    assert values(exported, "id", "note_count") == [(2, 2)]
    assert values(
        Store(spark, str(tmp_path / "out")).current().table("unknown_ids"), "id"
    ) == [99]


@pytest.mark.parametrize("later_notes", [0, 3000])
def test_export_preserves_and_sorts_edge_case_notes(spark, tmp_path, later_notes):
    sorted_notes = [
        note(9, 1, created_at=None),
        note(1, 1) | {"id": None},
        note(1, 1, "Z", author=None),
        note(1, 1, None),
        *[note(1, 1, "")] * 2,
        *(note(10 + id, 1) for id in range(later_notes)),
    ]
    notes = [*reversed(sorted_notes), note(2, None), note(3, 99)]
    data_dir = write_tables(tmp_path, cases=map(case, (1, 1, 2)), case_notes=notes)
    lines = values(export_case_json(spark, data_dir), "id", "json_line")

    def to_tuples(rows):
        return [
            (row["id"], row["author"], row["body"], bool(row["created_at"]))
            for row in rows
        ]

    exported = [(id, to_tuples(json.loads(line)["notes"])) for id, line in lines]
    assert exported == [
        (1, to_tuples(sorted_notes)),
        (1, to_tuples(sorted_notes)),
        (2, []),
    ]
