"""Tests for linked case groups and outcome probabilities against brute-force results."""

import re
from collections import defaultdict

import numpy as np

from docketry import domain
from docketry.plans.reports.workflow import linked_case_groups, status_outcome_odds
from tests.brute_force import find_connected_components
from tests.rows import audit_note, case
from tests.support import assert_same_rows, read_records, values, write_tables


def test_linked_groups_match_connected_components(spark, any_dir):
    id_by_number = {
        row["case_number"]: row["id"] for row in read_records(any_dir, "cases")
    }
    ids = set(id_by_number.values())
    edges = [
        (note["case_id"], id_by_number[number])
        for note in read_records(any_dir, "case_notes")
        for number in re.findall("CASE-[0-9]+", note["body"])
        if note["case_id"] in ids and number in id_by_number
    ]
    expected = [
        (id, min(group), len(group))
        for group in find_connected_components(ids, edges)
        for id in group
    ]
    actual = values(
        linked_case_groups(spark, any_dir), "case_id", "group_id", "group_size"
    )
    assert actual == sorted(expected)


def test_outcome_odds_match_markov_chain_limit(spark, any_dir):
    state_by_body = {
        f'Status changed to "{status}".': i for i, status in enumerate(domain.STATUSES)
    }
    type_by_id = {row["id"]: row["case_type"] for row in read_records(any_dir, "cases")}
    transition_counts = {
        case_type: np.diag([0.0, 0, 0, 1, 1, 1]) for case_type in type_by_id.values()
    }
    state = defaultdict(int)
    notes = sorted(
        read_records(any_dir, "case_notes"), key=lambda n: (n["created_at"], n["id"])
    )
    for note in notes:
        id = note["case_id"]
        next_state = state_by_body.get(note["body"])
        if id in type_by_id and next_state is not None and state[id] < 3:
            transition_counts[type_by_id[id]][state[id], next_state] += 1
            state[id] = next_state

    expected = []
    for case_type, counts in transition_counts.items():
        transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        limit = np.linalg.matrix_power(transition_matrix, 2**16)
        expected += [
            {
                "case_type": case_type,
                "from_status": start,
                "outcome": outcome,
                "probability": limit[i, j],
            }
            for i, start in enumerate(domain.OPEN_STATUSES)
            for j, outcome in enumerate(domain.TERMINAL_STATUSES, start=3)
        ]
    assert_same_rows(status_outcome_odds(spark, any_dir), expected)


def test_probability_of_non_terminating_cycle_is_not_redistributed(spark, tmp_path):
    transitions = [
        (1, "Approved"),
        (2, "In Review"),
        (2, "Pending Info"),
        (2, "In Review"),
    ]
    notes = [audit_note(id, *transition) for id, transition in enumerate(transitions)]
    data_dir = write_tables(tmp_path, cases=[case(1), case(2)], case_notes=notes)
    nonzero_df = status_outcome_odds(spark, data_dir).filter("probability != 0")
    assert values(nonzero_df, "from_status", "outcome", "probability") == [
        ("New", "Approved", 0.5)
    ]
