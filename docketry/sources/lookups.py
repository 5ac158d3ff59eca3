"""Look up a batch's keys in a large stored table without a full scan.

When a table is sorted by its key, each file and page covers a narrow key range. A filter with a few
range predicates is pushed down to the Parquet reader, which skips data outside those ranges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_percentile, coalesce, col, lit, when

from docketry.distributed.skew import broadcast_if_small
from docketry.functions.columns import any_of

_MAX_RANGES = 32


def build_key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a filter of a few narrow ranges covering all integer ``key`` values in ``batch``."""
    quantiles = [i / _MAX_RANGES for i in range(1, _MAX_RANGES)]
    (bounds,) = batch.agg(approx_percentile(key, quantiles, 10 * _MAX_RANGES)).first()
    if bounds is None:
        return lit(False)
    bucket = coalesce(
        *(when(col(key) <= bound, bound) for bound in sorted(set(bounds)))
    )
    ranges = (
        batch.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    return any_of(col(key).between(min_key, max_key) for _, min_key, max_key in ranges)


def lookup_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` whose integer ``key`` appears in ``batch``."""
    keys = broadcast_if_small(batch.select(key).distinct())
    return table.filter(build_key_range_filter(keys, key)).join(keys, key, "left_semi")
