"""Cluster near-duplicate documents by word shingle similarity and keep one per cluster.

Two documents are linked if the Jaccard similarity of their shingle sets reaches the threshold.

1. Compute a sketch of every text in one pass, and deduplicate identical shingle sets.
2. Generate candidate pairs with an LSH forest over the MinHash signatures. Only the candidate texts
   are shingled again, and each pair is verified against its full shingle sets.
3. In crowded regions of the forest, most pairs never become candidates. Pairs already in the same
   connected component are skipped. The rest are compared exactly, so crowding loses no links.

There are no false positives. A link is missed only if the documents share no region in any tree.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from docketry.distributed.components import connected_components
from docketry.distributed.skew import skew_join
from docketry.functions.columns import or_default
from docketry.llm.arrays import find_component_roots
from docketry.llm.lsh_forest import LshForest
from docketry.llm.shingles import Shingling, count_shared_shingles
from docketry.llm.tiles import compare_in_tiles
from docketry.session import materialize_as_table

# Approximate shingle and document limits per block of shingle sets, whichever is reached first.
_BLOCK_SHINGLES, _BLOCK_DOCUMENTS = 1 << 20, 512


def find_near_duplicates(
    docs: DataFrame,
    shingling: Shingling = Shingling(),
    miss_rate: float = 1e-5,
    leaf_size: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    ``miss_rate`` bounds the false negative rate for pairs exactly at the similarity threshold; more
    similar pairs are missed far less often. ``leaf_size`` affects performance, never the result.

    Texts that are null or have no words are never linked. Rows that share an id count as one
    document, represented by the text with the most shingles. Each distinct text with a null id gets
    its own row, which is never linked, has a null component and is kept. Other columns are ignored.
    """
    marked = _mark_duplicates(docs, shingling, miss_rate, leaf_size)
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    shingling: Shingling = Shingling(),
    miss_rate: float = 1e-5,
    leaf_size: int = 8,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns.

    Rows that share an id are deduplicated to one row with the representative text. Rows with a null
    id are always kept.
    """
    marked = _mark_duplicates(docs, shingling, miss_rate, leaf_size)
    duplicates = materialize_as_table(
        marked.filter(~col("kept") | (col("n_rows") > 1)).select(
            "doc_id", "version", "kept"
        )
    )
    rows = docs.select(*_document_key_columns(), struct("*").alias("row"))
    unique_rows = skew_join(
        rows, duplicates.select("doc_id"), ["doc_id"], "left_anti", spread_by="version"
    )
    repeated_rows = skew_join(
        rows, duplicates.filter("kept"), ["doc_id", "version"], "left_semi", "version"
    )
    return unique_rows.select("row.*").union(
        repeated_rows.dropDuplicates(["doc_id"]).select("row.*")
    )


def _document_key_columns() -> list[Column]:
    """Return ``doc_id`` and ``version``, a text hash that distinguishes texts with the same id."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("version"),
    ]


def _mark_duplicates(
    docs: DataFrame, shingling: Shingling, miss_rate: float, leaf_size: int
) -> DataFrame:
    forest = LshForest.calibrated(shingling.similarity, miss_rate, leaf_size)
    sketches = materialize_as_table(_compute_sketches(docs, shingling, forest))
    unique_sketches = materialize_as_table(
        sketches.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min(struct("doc_id", "version", "n_shingles", "signature")).alias(
                "first"
            ),
            count("*").alias("copies"),
        )
        .select("digest", "copies", "first.*")
    )
    components = _find_components(docs, unique_sketches, shingling, forest)
    digest_components = (
        unique_sketches.join(components, "doc_id", "left")
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .select("digest", coalesce("component", "doc_id").alias("component"))
    )
    component_id = coalesce("component", "doc_id")
    return skew_join(
        sketches, digest_components, ["digest"], "left", spread_by="doc_id"
    ).withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(col("doc_id"))}
    )


def _compute_sketches(
    docs: DataFrame, shingling: Shingling, forest: LshForest
) -> DataFrame:
    """Return one sketch per document. ``digest`` is null if the document can't be linked."""
    sketch = shingling.sketches(docs, forest.signature_length)
    has_null_id = col("doc_id").isNull()
    return (
        docs.select(*_document_key_columns(), sketch.alias("sketch"))
        .groupBy("doc_id", when(has_null_id, col("version")))
        .agg(
            F.max(struct("sketch", "version")).alias("chosen"),
            count("*").alias("n_rows"),
        )
        .select("doc_id", "n_rows", "chosen.version", "chosen.sketch.*")
        .withColumn(
            "digest", when(~has_null_id & (col("n_shingles") > 0), col("digest"))
        )
    )


def _find_components(
    docs: DataFrame, unique_sketches: DataFrame, shingling: Shingling, forest: LshForest
) -> DataFrame:
    """Return the ``component`` of each ``doc_id`` in ``unique_sketches`` that may have a link."""
    regions = materialize_as_table(forest.shared_regions(unique_sketches))
    candidates = materialize_as_table(forest.candidates(regions, shingling))
    crowded_docs = regions.filter(forest.is_crowded()).select("region", "doc_id")

    candidate_ids = crowded_docs.select("doc_id").union(
        candidates.select(explode(array("a", "b")))
    )
    doc_keys = unique_sketches.select("doc_id", "version").join(
        candidate_ids.distinct(), "doc_id", "left_semi"
    )
    texts = docs.select(*_document_key_columns(), "text")
    texts = skew_join(
        texts, doc_keys, ["doc_id", "version"], "left_semi", spread_by="version"
    )
    shingle_sets = materialize_as_table(
        texts.dropDuplicates(["doc_id"]).select(
            "doc_id", shingling.sets(texts).alias("shingles")
        )
    )

    linked_nodes = connected_components(
        _verify_candidate_pairs(candidates, shingle_sets, shingling)
    )
    components = materialize_as_table(
        shingle_sets.join(linked_nodes, col("doc_id") == col("node"), "left").select(
            "doc_id",
            coalesce("group_id", "doc_id").alias("component"),
            or_default("group_size", 1).alias("component_size"),
        )
    )
    component_links = _link_crowded_regions(
        crowded_docs.join(components, "doc_id"), shingle_sets, shingling
    )
    merged = connected_components(component_links).select(
        col("node").alias("component"), "group_id"
    )
    return skew_join(
        components, merged, ["component"], "left", spread_by="doc_id"
    ).select("doc_id", coalesce("group_id", "component").alias("component"))


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, shingling: Shingling
) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(shingle_sets.toDF(side, f"set_{side}").hint("merge"), side)
    overlap = size(array_intersect("set_a", "set_b")).cast("bigint")
    is_similar = shingling.reached(overlap, size("set_a") + size("set_b") - overlap)
    return pairs.filter(is_similar).select("a", "b")


def _link_crowded_regions(
    crowded_docs: DataFrame, shingle_sets: DataFrame, shingling: Shingling
) -> DataFrame:
    """Find the links between different components that share a crowded region.

    Regions with the same largest component are merged into one bucket, so that a pair isn't
    compared again in every tree. Pairs within that largest component are skipped.
    """
    region_buckets = (
        crowded_docs.groupBy("region")
        .agg(
            F.max(struct("component_size", "component"))["component"].alias("bucket"),
            (F.min("component") < F.max("component")).alias("divided"),
        )
        .filter("divided")
    )
    members = materialize_as_table(
        skew_join(crowded_docs, region_buckets, ["region"], "inner", spread_by="doc_id")
        .groupBy("doc_id", "component")
        .agg(collect_set("bucket").alias("buckets"))
        .join(shingle_sets.hint("merge"), "doc_id")
    )
    candidates = skew_join(
        members,
        _filter_link_candidates(members, shingling),
        ["doc_id"],
        "left_semi",
        "doc_id",
    )
    rows = candidates.withColumn("bucket", explode("buckets")).select(
        "bucket",
        col("doc_id").alias("id"),
        greatest(size("shingles"), lit(_BLOCK_SHINGLES // _BLOCK_DOCUMENTS)).alias(
            "weight"
        ),
        when(col("component") == col("bucket"), col("bucket")).alias("clique"),
        "component",
        "shingles",
    )
    compare_blocks = partial(_link_components, shingling)
    return compare_in_tiles(rows, compare_blocks, "a bigint, b bigint", _BLOCK_SHINGLES)


def _filter_link_candidates(members: DataFrame, shingling: Shingling) -> DataFrame:
    """Return the documents that share enough shingles with other components to link to one.

    This prunes, in linear time, large groups of documents that only have boilerplate in common.
    """
    shingles = members.select(
        "doc_id",
        "component",
        size("shingles").alias("size"),
        explode("shingles").alias("hash"),
    )
    cross_component_hashes = (
        shingles.groupBy("hash")
        .agg((F.min("component") < F.max("component")).alias("widespread"))
        .filter("widespread")
        .select("hash")
    )
    return (
        skew_join(
            shingles, cross_component_hashes, ["hash"], "left_semi", spread_by="doc_id"
        )
        .groupBy("doc_id", "size")
        .count()
        .filter(shingling.reached(col("count"), col("size").cast("bigint")))
        .select("doc_id")
    )


def _link_components(shingling: Shingling, left: pa.Table, right: pa.Table) -> pa.Table:
    """Compare two blocks and return a reduced set of component links with the same connectivity."""
    shingle_sets = [block["shingles"].combine_chunks() for block in (left, right)]
    overlaps = count_shared_shingles(*shingle_sets)
    union_sizes = (
        np.add.outer(*(side.value_lengths().to_numpy() for side in shingle_sets))
        - overlaps
    )
    left_idx, right_idx = np.nonzero(shingling.reached(overlaps, union_sizes))
    a, b = find_component_roots(
        left["component"].to_numpy()[left_idx], right["component"].to_numpy()[right_idx]
    )
    return pa.table({"a": a, "b": b})
