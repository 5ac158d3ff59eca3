"""Compare a bucket's rows pairwise in tiles of bounded size, so that buckets need no size limit."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from docketry.distributed.skew import skew_join
from docketry.functions.columns import is_true, or_default
from docketry.llm.workers import prepare_workers


def compare_in_tiles(
    df: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    block_weight: int,
) -> DataFrame:
    """Pass every unresolved pair of rows within a ``bucket`` to ``compare`` exactly once.

    ``df`` has the bigint columns ``bucket``, ``id``, ``weight`` and ``clique``, plus any others.
    Rows with the same non-null ``clique`` are already known to match each other.

    Each bucket is hash-partitioned into blocks of about ``block_weight``, and ``compare`` receives
    two blocks at a time; for pairs within a block, both arguments are the same table object. The
    bucket's largest clique by weight gets separate blocks, which are never compared with each
    other. The cost of a huge duplicate group is therefore linear in its size, and pairs exist only
    inside a task and are never materialised as rows.
    """
    prepare_workers(df.sparkSession)
    with_counts = skew_join(
        df, _block_counts(df, block_weight), ["bucket"], "inner", spread_by="id"
    )

    in_top_clique = is_true(col("clique") == col("settled_clique"))
    n_other_blocks = col("open_blocks")
    n_clique_blocks = col("settled_blocks")
    id_hash = xxhash64("id")
    block = when(in_top_clique, n_other_blocks + pmod(id_hash, n_clique_blocks))
    n_partners = when(in_top_clique, n_other_blocks).otherwise(
        n_other_blocks + n_clique_blocks
    )
    replicated = with_counts.select(
        *df.columns,
        block.otherwise(pmod(id_hash, n_other_blocks)).alias("block"),
        explode(sequence(lit(0), n_partners - 1)).alias("partner"),
    ).withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )

    def compare_tile(key, tile):
        _, low, high = key
        if low == high:
            return compare(tile, tile)
        return compare(
            *(tile.filter(pc.equal(tile["block"], side)) for side in (low, high))
        )

    # An explicit partition count stops AQE from coalescing partitions that are small but expensive.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_key = ["bucket", "low", "high"]
    tiles = (
        replicated.drop("weight", "partner")
        .repartition(n_partitions, *tile_key)
        .groupBy(*tile_key)
    )
    return tiles.applyInArrow(compare_tile, schema)


def _block_counts(df: DataFrame, block_weight: int) -> DataFrame:
    """Return each bucket's largest clique by weight and the block counts inside and outside it.

    Buckets with no unresolved pairs are omitted.
    """
    clique_weight = when(col("clique").isNotNull(), col("weight"))
    max_clique_weight = or_default(F.max(clique_weight), 0)
    return (
        df.groupBy("bucket", "clique")
        .agg(F.sum("weight").alias("weight"), count("*").alias("members"))
        .groupBy("bucket")
        .agg(
            max_by("clique", clique_weight).alias("settled_clique"),
            ceil(max_clique_weight / block_weight).alias("settled_blocks"),
            ceil((F.sum("weight") - max_clique_weight) / block_weight).alias(
                "open_blocks"
            ),
            F.sum("members").alias("members"),
        )
        .filter((col("open_blocks") > 0) & (col("members") > 1))
        .drop("members")
    )
