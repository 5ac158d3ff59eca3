"""Deterministic pseudo-random draws.

Each draw is a hash of a seed, a namespace and the row's key. It is therefore stable across
repartitioning and task retries, and draws in different namespaces are independent.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    get,
    lit,
    md5,
    pmod,
    substring,
    when,
    xxhash64,
)

from docketry.functions.columns import ColumnOrName, column


def draw(
    key: ColumnOrName, upper_bound: Column | int, seed: int, namespace: str
) -> Column:
    """Return a deterministic pseudo-random integer in ``[0, upper_bound)``."""
    return pmod(xxhash64(key, lit(f"{seed}:{namespace}")), lit(upper_bound))


def portable_draw(
    key: ColumnOrName, upper_bound: int, seed: int, namespace: str
) -> Column:
    """Like ``draw``, but use the MD5 of ``seed:namespace:key`` so any system can reproduce it."""
    digest = md5(concat(lit(f"{seed}:{namespace}:"), column(key).cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % upper_bound).cast(
        "int"
    )


def option_at(options: Sequence[str], index: Column) -> Column:
    """Return the option at the zero-based ``index``."""
    return get(lit(list(options)), index.cast("int"))


def weighted_choice(weights: Mapping[str, int], random_value: ColumnOrName) -> Column:
    """Return the label whose cumulative weight interval contains ``random_value``."""
    if sum(weights.values()) <= 0 or min(weights.values()) < 0:
        raise ValueError(
            "weights must not be negative, and at least one must be positive"
        )
    upper_bounds = zip(weights, accumulate(weights.values()), strict=True)
    return coalesce(
        *(when(column(random_value) < bound, label) for label, bound in upper_bounds)
    )
