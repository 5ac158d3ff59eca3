"""Assign rows to ranges defined by constant boundaries, without a join or a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, when

from docketry.functions.columns import nested_literal, prevent_pushdown

RangeBoundary = tuple[int | None, ...]


def nulls_first(cut: RangeBoundary) -> list[tuple[bool, int | None]]:
    """Return a Python sort key for a boundary that matches Spark's nulls-first ordering."""
    return [(part is not None, part) for part in cut]


def with_range_index(
    df: DataFrame, output_col: str, key: Column, boundaries: Sequence[RangeBoundary]
) -> DataFrame:
    """Add the number of sorted ``boundaries`` at or below the struct ``key``, or 0 for a null key.

    Uses a binary search with one projection per step, which keeps it in whole-stage codegen. Each
    step appends one bit to the index by comparing the key with the boundary that the previous bits
    select.
    """
    if not boundaries:
        return df.withColumn(output_col, lit(0))

    fields = [f"k{index}" for index in range(len(boundaries[0]))]
    key_type = f"struct<{', '.join(f'{field} bigint' for field in fields)}>"
    range_index = col(output_col)
    indexed_df = df.withColumns({"_key": key.cast(key_type), output_col: lit(0)})
    for bit in reversed(range(len(boundaries).bit_length())):
        step = 2**bit
        pivots = [
            dict(zip(fields, boundary, strict=True))
            for boundary in boundaries[step - 1 :: 2 * step]
        ]
        at_or_above_pivot = get(
            nested_literal(pivots, f"array<{key_type}>"), range_index
        ) <= col("_key")
        indexed_df = indexed_df.withColumn(
            output_col, 2 * range_index + when(at_or_above_pivot, 1).otherwise(0)
        )
    return indexed_df.withColumn(output_col, prevent_pushdown(range_index)).drop("_key")
