import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from docketry.llm import queries
from docketry.llm.embedding_duplicates import find_embedding_duplicates
from docketry.llm.projections import ProjectionIndex
from tests.llm.support import (
    collect_multiset,
    run_reference_sql,
    table,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_groups_match_brute_force_across_similarity_levels(spark):
    rng = np.random.default_rng(0)
    base_vectors = unit(rng.standard_normal((900, 48)))
    vectors = np.concatenate(
        [
            base_vectors,
            rotate_to_cosine(base_vectors[:150], 0.93, rng),
            rotate_to_cosine(base_vectors[150:300], 0.8999, rng),
            rotate_to_cosine(np.repeat(base_vectors[300:301], 500, axis=0), 0.995, rng),
            # These fall outside the dense cluster's clique but still match all of its members.
            rotate_to_cosine(np.repeat(base_vectors[300:301], 8, axis=0), 0.97, rng),
            np.repeat(base_vectors[:1], 100, axis=0),
            3 * base_vectors[301:320],
        ]
    )
    embeddings = table(
        spark, zip(rng.permutation(len(vectors)), vectors, strict=True), SCHEMA
    )
    expected = run_reference_sql(
        "embedding_duplicate_groups", embeddings=embeddings.toArrow()
    )
    assert (
        collect_multiset(find_embedding_duplicates(embeddings, cell_size=64))
        == expected
    )


def test_job_matches_reference_sql_on_sample(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet")
    expected = run_reference_sql("embedding_duplicate_groups", embeddings=embeddings)
    assert (
        collect_multiset(queries.embedding_duplicate_groups(spark, sample_dir))
        == expected
    )


@pytest.mark.parametrize("recall", [0.9, 0.999])
@pytest.mark.parametrize("cells", [1, 5000])
def test_index_meets_target_recall_at_threshold_with_few_false_positives(recall, cells):
    rng = np.random.default_rng(1)
    index = ProjectionIndex.calibrated(0.9, recall, count=32, cells=cells)
    vectors = unit(rng.standard_normal((3000, 64)))
    neighbours = rotate_to_cosine(vectors, 0.9, rng)
    passes_filter = index.collide_enough(vectors, neighbours)
    shares_cell = (index.cells(vectors) == index.cells(neighbours)).any(axis=1)
    three_sigma = 3 * math.sqrt(recall * (1 - recall) / len(vectors))
    assert (shares_cell & passes_filter.diagonal()).mean() >= recall - three_sigma
    assert passes_filter.mean() < 0.005


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, start=100),
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (1, None),
        (2, [1e300, 1e300]),
        (3, [1e-300, 1.1e-300]),
        (4, [1.0, 1.0, 0.0]),
        (5, [-1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings = with_conflicting_columns(
        table(spark, rows, SCHEMA), "id vector digest kept n_links"
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (None, 4, 5, *range(100, 112))
    ]
    duplicates = [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    assert collect_multiset(find_embedding_duplicates(embeddings)) == Counter(
        singletons + duplicates
    )


def test_empty_input_returns_no_groups(spark):
    assert find_embedding_duplicates(table(spark, [], SCHEMA)).collect() == []
