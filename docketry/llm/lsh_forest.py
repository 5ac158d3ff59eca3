"""Generate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, WWW 2005).

The forest is implemented with sorts and window functions. Each tree sorts the MinHash signatures
from a different offset, so the documents under any node are consecutive rows. A *region* is an LSH
bucket: a node at the minimum depth that indicates similarity. A sparse region is a single leaf. A
crowded region (larger than ``leaf_size``) is split by longer prefixes until each branch reaches a
leaf of a few documents.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    count,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from docketry.distributed.skew import skew_join
from docketry.functions.columns import or_default
from docketry.llm.shingles import Shingling

_REGION_DEPTH = 6
_LEVELS_BELOW_REGION = 24

# Larger regions are salted into buckets of about this size, each sorted separately. The salt
# differs per tree.
_SALT_BUCKET_SIZE = 256

# In crowded regions, a document is paired with its best neighbour from each group of trees.
_NUM_TREE_GROUPS = 3


@dataclass(frozen=True)
class LshForest:
    trees: int
    leaf_size: int

    @classmethod
    def calibrated(cls, threshold: float, miss_rate: float, leaf_size: int) -> Self:
        """Create a forest with enough trees to bound the false negative rate.

        A pair whose similarity equals ``threshold`` shares no region with probability at most
        ``miss_rate``.
        """
        tree_miss_rate = max(1 - threshold**_REGION_DEPTH, miss_rate)
        return cls(math.ceil(math.log(miss_rate) / math.log(tree_miss_rate)), leaf_size)

    @property
    def signature_length(self) -> int:
        return self.trees * _REGION_DEPTH + _LEVELS_BELOW_REGION

    def is_crowded(self) -> Column:
        return col("region_size") > self.leaf_size

    def shared_regions(self, sketches: DataFrame) -> DataFrame:
        """Return a row per document and non-singleton ``region``, with its ``path`` below it."""
        offset = col("tree") * _REGION_DEPTH + 1
        tree_index = explode(sequence(lit(0), lit(self.trees - 1)))
        entries = sketches.withColumn("tree", tree_index).select(
            "doc_id",
            "n_shingles",
            "tree",
            xxhash64("tree", substring("signature", offset, _REGION_DEPTH)).alias(
                "region"
            ),
            substring("signature", offset + _REGION_DEPTH, _LEVELS_BELOW_REGION).alias(
                "path"
            ),
        )
        region_sizes = entries.groupBy("region").agg(count("*").alias("region_size"))
        multi_doc_regions = region_sizes.filter(col("region_size") > 1)
        return skew_join(
            entries, multi_doc_regions, ["region"], "inner", spread_by="doc_id"
        )

    def candidates(self, regions: DataFrame, shingling: Shingling) -> DataFrame:
        """Return distinct pairs ``a`` < ``b`` that share a leaf and pass the set size filter.

        Sparse regions yield all such pairs. In crowded regions, a document is paired only with the
        few neighbours that share its longest prefix, which is enough to connect a cluster of
        duplicates. The caller must then compare any components still disconnected in those regions.
        """
        pairs = self._leaf_mates(regions).filter(
            shingling.reached(least("size_a", "size_b"), greatest("size_a", "size_b"))
        )
        is_crowded = self.is_crowded()
        return (
            pairs.groupBy(
                "a",
                when(is_crowded, col("tree") % _NUM_TREE_GROUPS).alias("grove"),
                when(~is_crowded, col("b")).alias("mate"),
            )
            .agg(max_by("b", "common").alias("b"))
            .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .distinct()
        )

    def _leaf_mates(self, regions: DataFrame) -> DataFrame:
        """Pair each document ``a`` with later ones in its leaf, with ``common`` prefix length."""
        doc_hash = xxhash64("doc_id", "tree")
        salt = pmod(doc_hash, ceil(col("region_size") / _SALT_BUCKET_SIZE))
        window = Window.partitionBy("region", "lane").orderBy("path", "draw")
        # A node overflows if it contains both a row and the row leaf_size positions after it.
        overflow_depth = _common_prefix_length(col("path"), col("path_ahead"))
        leaf_depth = or_default(
            F.max(overflow_depth).over(window.rowsBetween(-self.leaf_size, 0)) + 1, 0
        )
        next_entries = (
            lead("entry", offset).over(window) for offset in range(1, self.leaf_size)
        )
        return (
            regions.withColumns(
                {
                    "draw": doc_hash,
                    "lane": salt,
                    "entry": struct("doc_id", "n_shingles", "path"),
                }
            )
            .withColumn("path_ahead", lead("path", self.leaf_size).over(window))
            .withColumns({"depth": leaf_depth, "following": array(*next_entries)})
            .select(
                "*", inline(array_compact("following")).alias("b", "size_b", "path_b")
            )
            .withColumn("common", _common_prefix_length(col("path"), col("path_b")))
            .filter(col("common") >= least("depth", lit(_LEVELS_BELOW_REGION)))
            .withColumnsRenamed({"doc_id": "a", "n_shingles": "size_a"})
        )


def _common_prefix_length(path: Column, other_path: Column) -> Column:
    """Return the common prefix length of two paths, or null if ``other_path`` is null."""
    length = when(other_path.isNull(), None)
    for level in range(_LEVELS_BELOW_REGION):
        length = length.when(
            path.substr(level + 1, 1) != other_path.substr(level + 1, 1), level
        )
    return length.otherwise(_LEVELS_BELOW_REGION)
