"""Exact medians of groups too large for Spark's ``median``, which holds a group in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from docketry.distributed.measures import GroupSum, RunningSum
from docketry.distributed.ordering import Ordering
from docketry.session import materialize


def with_median_component(
    histogram_df: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add a ``middle`` column whose average over a group is the group's exact median.

    The histogram has one row per group and integer ``value_col``, with its frequency in
    ``weight_col``. ``middle`` holds the value on the one or two rows at the median position and is
    null elsewhere. Rows with a null value are retained but excluded from the median.
    """
    histogram_df = materialize(histogram_df)
    weight = when(col(value_col).isNotNull(), col(weight_col))
    cumulative_df = Ordering.fit(histogram_df, by=[value_col], within=group_cols).scan(
        histogram_df, _through=RunningSum(weight), _all=GroupSum(weight)
    )
    cumulative_weight = col("_through")
    is_median_row = col("_all").between(
        2 * (cumulative_weight - weight), 2 * cumulative_weight
    )
    return cumulative_df.select(
        *histogram_df.columns, when(is_median_row, col(value_col)).alias("middle")
    )
