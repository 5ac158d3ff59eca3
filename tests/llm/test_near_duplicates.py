import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docketry.distributed import skew
from docketry.llm import queries
from docketry.llm.lsh_forest import LshForest
from docketry.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from docketry.llm.shingles import Shingling
from docketry.llm.tiles import compare_in_tiles
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    prose,
    run_reference_sql,
    table,
    with_conflicting_columns,
)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
    return " ".join(words)


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{number}" for number in range(start, start + count))


def test_groups_match_brute_force_on_adversarial_input(spark):
    base_text = prose(1, 150)
    shared_prefix = prose(2, 120)
    texts = [
        # A cluster straddling the similarity threshold, large enough to span several tiles.
        *(apply_random_edits(base_text, 1 + seed % 4, seed) for seed in range(1100)),
        *(f"{shared_prefix} {prose(100 + seed, 4 + seed % 40)}" for seed in range(150)),
        *[prose(3, 40)] * 100,
        # A transitive chain whose first and last documents share no shingles.
        *(make_numbered_words(7 * step, 104) for step in range(30)),
        # Sharing 17 of 20 shingles just meets the threshold; 16 of 19 falls just below it.
        *(
            make_numbered_words(1000, 24),
            make_numbered_words(1000, 21),
            make_numbered_words(2000, 23),
            make_numbered_words(2000, 20),
        ),
        *(
            "Two Words",
            "two\x0bwords ",
            "two words more",
            "two\xa0words",
            "É",
            "é",
            "",
            None,
            " ",
        ),
    ]
    ids = random.Random(0).sample(range(-(10**12), 10**12), len(texts))
    docs = documents(spark, zip(ids, texts, strict=True))
    expected = run_reference_sql("near_duplicate_groups", documents=docs.toArrow())
    assert collect_multiset(find_near_duplicates(docs, Shingling(0.85))) == expected


def test_job_matches_reference_sql_on_sample(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    expected = run_reference_sql("near_duplicate_groups", documents=docs)
    assert (
        collect_multiset(queries.near_duplicate_groups(spark, sample_dir)) == expected
    )


def test_candidate_count_is_linear_in_group_size(spark):
    shingling = Shingling()
    forest = LshForest.calibrated(0.8, miss_rate=1e-5, leaf_size=8)
    docs = documents(
        spark, ((seed, f"{prose(1, 200)} page {seed}") for seed in range(2000))
    )
    sketch = shingling.sketches(docs, forest.signature_length).alias("sketch")
    regions = forest.shared_regions(
        docs.select("doc_id", sketch).select("doc_id", "sketch.*")
    )
    assert 2000 <= forest.candidates(regions, shingling).count() <= 4 * 2000


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "short"),
        (1, make_numbered_words(0, 30)),
        (2, make_numbered_words(0, 30)),
        (3, "short"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept version row digest component_id"
    )
    report = collect_multiset(find_near_duplicates(docs))
    assert report.total() == 11
    assert {(1, 26, 1, True), (2, 26, 1, False), (3, 1, 3, True)} <= report.keys()
    assert {
        (9001, 0, 9001, True),
        (9002, 0, 9002, True),
        (None, 1, None, True),
    } <= report.keys()

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_rows = set(rows) - {(1, "short"), (2, make_numbered_words(0, 30))}
    assert collect_multiset(
        deduplicated_df.select("doc_id", "text", "kept")
    ) == Counter((*r, "extra") for r in expected_rows)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 1])
def test_forest_has_enough_trees_for_target_miss_rate(similarity):
    forest = LshForest.calibrated(similarity, miss_rate=1e-5, leaf_size=8)
    assert (1 - similarity**6) ** forest.trees <= 1e-5


def test_tiles_compare_each_pair_once_except_within_heaviest_clique(spark):
    def enumerate_pairs(left, right):
        left_ids = left["id"].to_pylist()
        right_ids = right["id"].to_pylist()
        pairs = [
            (x, y) for x in left_ids for y in right_ids if left is not right or x < y
        ]
        id_columns = ([select_id(pair) for pair in pairs] for select_id in (min, max))
        return pa.table([pa.array(ids, pa.int64()) for ids in id_columns], ["a", "b"])

    cliques = [5] * 40 + [6] * 4 + [None] * 16
    rows = [(1, row_id, 1, clique) for row_id, clique in enumerate(cliques)] + [
        (2, 99, 1, None)
    ]
    members = table(spark, rows, "bucket long, id long, weight long, clique long")
    compared_pairs = collect_multiset(
        compare_in_tiles(members, enumerate_pairs, "a long, b long", block_weight=6)
    )
    assert compared_pairs == Counter(
        pair for pair in combinations(range(60), 2) if pair[1] >= 40
    )


def test_groups_match_reference_sql_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    texts = [
        apply_random_edits(prose(1, 150), 1 + seed % 3, seed) for seed in range(40)
    ] + [prose(2, 30)] * 60
    docs = documents(spark, enumerate([*texts, None, ""]))
    expected = run_reference_sql("near_duplicate_groups", documents=docs.toArrow())
    assert collect_multiset(find_near_duplicates(docs, Shingling(0.85))) == expected
