"""Collect the rows of each group into an ordered array."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    flatten,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from docketry.distributed.ordering import Ordering


def collect_ordered_lists(
    df: DataFrame,
    ordering: Ordering,
    item: Column,
    output_col: str,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group of ``ordering``, with its items in order in ``output_col``.

    Hot groups are sorted and pre-aggregated per slice across many tasks, and are dropped before the
    final aggregation if ``wanted`` is given and lacks their key. Each array is still a single value
    and must fit in one row.

    If ``item`` is a struct of columns, those that are also sort columns are shuffled only once.
    """
    group_keys = list(ordering.within)
    item_type = df.select(item).schema[0].dataType
    entries = col("entries")
    if isinstance(item_type, StructType):
        payload_cols = [
            item[field].alias(field)
            for field in item_type.names
            if field not in ordering.by
        ]
        items = arrays_zip(*(entries[field].alias(field) for field in item_type.names))
    else:
        payload_cols = [item.alias("item")]
        items = entries["item"]
    entry = struct(*ordering.by, *payload_cols)
    is_hot = ordering.hot.is_hot()
    hot_df = (
        ordering.sliced(df.filter(is_hot))
        .groupBy(*group_keys, ordering.slice_column)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .drop(ordering.slice_column)
    )
    if wanted is not None:
        hot_df = hot_df.join(wanted.filter(is_hot), group_keys, "left_semi")
    non_hot_df = df.filter(~is_hot).select(*group_keys, array(entry).alias("entries"))
    sorted_entries = flatten(sort_array(collect_list("entries")))
    collected_df = (
        non_hot_df.unionByName(hot_df)
        .groupBy(*group_keys)
        .agg(sorted_entries.alias("entries"))
    )
    return collected_df.select(*group_keys, items.alias(output_col))
