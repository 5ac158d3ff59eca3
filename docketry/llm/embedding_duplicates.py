"""Deduplicate embeddings by cosine similarity, keeping one vector per connected component.

Candidate pairs come from collision counting on sorted projections and are verified by exact cosine
similarity. Tasks return a link count and one edge per vector instead of all pairs. Two sources of
skew are excluded from the pairwise comparison up front, with no loss of accuracy:

- Identical vectors are collapsed into one vector with a copy count.
- Vectors within half the threshold angle of a centre are all linked to each other, so the links in
  such a *clique* are counted from its size. Centres are estimated from a bounded sample.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from docketry.distributed.components import connected_components
from docketry.distributed.skew import skew_join
from docketry.functions.columns import or_default
from docketry.llm.arrays import distinct, find_component_roots
from docketry.llm.projections import ProjectionIndex
from docketry.llm.tiles import compare_in_tiles
from docketry.llm.workers import apply_batch_udf
from docketry.session import materialize_as_table

# A clique centre requires at least _CLIQUE_HITS similar vectors in the sample.
_SAMPLE_SIZE, _CLIQUE_HITS = 1024, 12

_PAIR_BATCH_SIZE = 4096
_LINKS_SCHEMA = pa.schema(
    [("id", pa.int64()), ("root", pa.int64()), ("links", pa.int64())]
)


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    projections: int = 32,
    cell_size: int = 1024,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``embedding``.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine``.
    There are no false positives, and a pair at the threshold is found with probability at least
    ``recall``. ``component_id`` is the smallest id in the connected component, and that vector is
    the one kept.

    Vectors that are null, empty or all zero, or contain a null or non-finite element, are never
    linked. Nor are vectors of different dimensions. Rows are deduplicated by id, keeping the
    greatest valid vector. Each distinct vector with a null id gets a row that has no links, has a
    null component and is kept. Other columns are ignored.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    vectors = materialize_as_table(_deduplicate_by_id(embeddings))
    unique_vectors = materialize_as_table(
        vectors.filter(col("digest").isNotNull())
        .groupBy("digest", "vector")
        .agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
    )
    num_unique = unique_vectors.count()
    index = ProjectionIndex.calibrated(
        min_cosine, recall, projections, cells=num_unique / cell_size
    )
    assign_fn = partial(
        _assign_cells_and_cliques,
        index,
        _find_clique_centres(unique_vectors, num_unique, min_cosine),
        min_cosine,
    )
    assignment = apply_batch_udf(
        unique_vectors,
        col("vector"),
        assign_fn,
        "struct<cells array<long>, clique long>",
    )
    assigned = materialize_as_table(
        unique_vectors.withColumn("place", assignment).select(
            "id", "copies", "vector", "place.*"
        )
    )

    bucketed = assigned.select("*", posexplode("cells").alias("layout", "cell")).select(
        *assigned.drop("cells").columns,
        xxhash64(size("vector"), "layout", "cell").alias("bucket"),
        F.slice("cells", 1, col("layout")).alias("earlier_cells"),
        lit(1).alias("weight"),
    )
    compare_fn = partial(_link_blocks, index, min_cosine)
    tile_links = compare_in_tiles(
        bucketed, compare_fn, "id long, root long, links long", 2 * cell_size
    )
    return _aggregate_links(
        vectors,
        unique_vectors,
        materialize_as_table(tile_links.union(_clique_links(assigned))),
    )


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    """Return one ``vector`` per ``vec_id``, with a null ``digest`` if it can't be linked."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    id_is_null = col("vec_id").isNull()
    hashes = (xxhash64(lit(seed), "vector").alias(f"half_{seed}") for seed in (1, 2))
    digest = when(~id_is_null & col("vector").isNotNull(), struct(*hashes))
    return (
        embeddings.select(col("vec_id").cast("bigint"), "embedding")
        .groupBy("vec_id", when(id_is_null, xxhash64("embedding")))
        .agg(F.max(when(is_valid, col("embedding"))).alias("vector"))
        .select("vec_id", "vector", digest.alias("digest"))
    )


def _aggregate_links(
    vectors: DataFrame, unique_vectors: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute link counts and components per unique vector, then join them back to every copy."""
    components = connected_components(
        links.select(col("id").alias("a"), col("root").alias("b"))
    )
    by_digest = (
        unique_vectors.join(
            links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(components, col("id") == col("node"), "left")
        .select(
            "digest",
            (or_default("links", 0) + col("copies") - 1).alias("n_links"),
            coalesce("group_id", "id").alias("component"),
        )
        .filter(col("n_links") > 0)
    )
    component_id = coalesce("component", "vec_id")
    return skew_join(vectors, by_digest, ["digest"], "left", spread_by="vec_id").select(
        "vec_id",
        or_default("n_links", 0).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _find_clique_centres(
    unique_vectors: DataFrame, num_unique: int, min_cosine: float
) -> list[np.ndarray]:
    """Return unit centroids of a sample's densest clusters. Poor centres can't add false links."""
    sampled_df = unique_vectors.filter(
        pmod(xxhash64("id"), lit(max(1, num_unique))) < _SAMPLE_SIZE
    )
    sample_rows = (
        sampled_df.orderBy("id").limit(2 * _SAMPLE_SIZE).select("vector").collect()
    )
    centres = []
    for _, unit_vectors in _group_by_dimension(
        pa.array([row.vector for row in sample_rows], pa.list_(pa.float64()))
    ):
        adjacency = unit_vectors @ unit_vectors.T >= min_cosine
        while (
            cluster := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() >= _CLIQUE_HITS:
            centres.append(_l2_normalize(unit_vectors[cluster].mean(axis=0)))
            adjacency[cluster] = adjacency[:, cluster] = False
    return centres


def _clique_links(assigned: DataFrame) -> DataFrame:
    members = assigned.filter(col("clique").isNotNull())
    cliques = members.groupBy("clique").agg(
        F.min("id").alias("root"), F.sum("copies").alias("all")
    )
    # Safe to broadcast: there are fewer cliques than sampled vectors.
    return members.join(broadcast(cliques), "clique").select(
        "id", "root", (col("all") - col("copies")).alias("links")
    )


def _assign_cells_and_cliques(
    index: ProjectionIndex,
    centres: list[np.ndarray],
    min_cosine: float,
    vectors: pa.ListArray,
) -> list[tuple[np.ndarray, int | None]]:
    """Return each vector's cell in every layout and its first matching clique, if any."""
    # The epsilon stops rounding errors from admitting a pair just below the similarity threshold.
    clique_threshold = math.cos(math.acos(min_cosine) / 2) + 1e-9
    assignments = [None] * len(vectors)
    for rows, unit_vectors in _group_by_dimension(vectors):
        cliques = np.full(len(rows), None)
        for clique_id, centre in reversed(list(enumerate(centres))):
            if len(centre) == unit_vectors.shape[1]:
                cliques[unit_vectors @ centre > clique_threshold] = clique_id
        for row, cells, clique in zip(
            rows, index.cells(unit_vectors), cliques, strict=True
        ):
            assignments[row] = (cells, clique)
    return assignments


def _link_blocks(
    index: ProjectionIndex, min_cosine: float, left: pa.Table, right: pa.Table
) -> pa.Table:
    """Return each linked vector's count of new ``links`` and component ``root`` in this tile."""
    if not (len(left) and len(right)):
        return _LINKS_SCHEMA.empty_table()
    a, b = (
        _rescale(_to_matrix(block["vector"].combine_chunks()))
        for block in (left, right)
    )
    is_candidate = index.collide_enough(_l2_normalize(a), _l2_normalize(b))
    is_candidate &= np.not_equal.outer(
        left["clique"].fill_null(-1).to_numpy(),
        right["clique"].fill_null(-2).to_numpy(),
    )
    i, j = np.nonzero(np.triu(is_candidate, 1) if left is right else is_candidate)

    # Count each pair only in the first layout where it shares a cell, to avoid double counting.
    earlier_cells = (
        _to_matrix(block["earlier_cells"].combine_chunks()).T for block in (left, right)
    )
    for cells_a, cells_b in zip(*earlier_cells, strict=True):
        cells_differ = cells_a[i] != cells_b[j]
        i, j = i[cells_differ], j[cells_differ]

    is_linked = _cosine_similarities(a, b, i, j) >= min_cosine
    i, j = i[is_linked], j[is_linked]
    ids_a = left["id"].to_numpy()[i]
    ids_b = right["id"].to_numpy()[j]
    ids, roots = find_component_roots(ids_a, ids_b)
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, np.searchsorted(ids, ids_a), right["copies"].to_numpy()[j])
    np.add.at(link_counts, np.searchsorted(ids, ids_b), left["copies"].to_numpy()[i])
    return pa.table([ids, roots, link_counts], schema=_LINKS_SCHEMA)


def _cosine_similarities(
    a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    dot_products = np.empty(len(i))
    for start in range(0, len(i), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        dot_products[batch] = np.einsum("pd,pd->p", a[i[batch]], b[j[batch]])
    return dot_products / (np.linalg.norm(a, axis=1)[i] * np.linalg.norm(b, axis=1)[j])


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, yielding each group's row indices and L2-normalized vectors."""
    dims = vectors.value_lengths().to_numpy()
    for dim in distinct(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, _l2_normalize(_rescale(_to_matrix(vectors.take(rows))))


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), len(list_array[0]))


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, keeping squares finite and cosines unchanged."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
