"""Detect hot keys and salt joins on them to avoid straggler tasks.

Hot keys are detected from a bounded-size sample, much as Spark picks range boundaries for a sort.
The sample only affects how work is partitioned. Every row is processed, and results do not depend
on the sample.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    map_from_arrays,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rand,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType, StructType

from docketry.functions.columns import nested_literal, or_default
from docketry.session import materialize, materialize_as_table

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Hot keys are split into slices of similar size. There are many slices per shuffle partition, so
# that hash partitioning balances the load. The slice count bounds are (min, max).
_SLICES_PER_PARTITION = 16
_MIN_ROWS_PER_SLICE = 2_000
_SLICE_COUNT_BOUNDS = (120, 32_768)
_SAMPLES_PER_SLICE = 12

# After this many rows in a partition, the sampling rate decays and row weights grow to compensate.
_UNSAMPLED_ROW_LIMIT = 4096
_ROWS_PER_PARTITION_ID = 2**33

# A key is hot if its rows span more than this many slices.
_HOT_KEY_MIN_SLICES = 4

_SALT_COLUMN = "_lane"


class KeySample(NamedTuple):
    """Sampled keys, and the number of samples that represent one slice (``per_share``)."""

    keys: list[tuple[int | None, ...]]
    per_share: int


def sample_keys(rows: DataFrame, key_cols: Sequence[Column]) -> KeySample:
    """Sample integer columns in one pass, collecting at most about 400,000 rows for any input.

    Rows are randomly assigned to a fixed number of buckets, each of which keeps one row by weighted
    reservoir sampling. The weights also sum to a row count estimate, so no prior count is needed.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_slices = _clamp(num_partitions * _SLICES_PER_PARTITION, *_SLICE_COUNT_BOUNDS)
    key_names = [f"key_{index}" for index in range(len(key_cols))]
    partition_row_number = monotonically_increasing_id() % _ROWS_PER_PARTITION_ID + 1
    bucket_id = floor(rand(1 << 32) * (max_slices * _SAMPLES_PER_SLICE))
    buckets = (
        rows.select(
            *key_cols, greatest(partition_row_number / _UNSAMPLED_ROW_LIMIT, lit(1.0))
        )
        .toDF(*key_names, "weight")
        .filter(rand(0) * col("weight") < 1)
        .withColumns({"slot": bucket_id, "draw": log1p(-rand(2 << 32)) / col("weight")})
        .groupBy("slot")
        .agg(F.sum("weight"), *(max_by(name, "draw") for name in key_names))
        .collect()
    )
    estimated_row_count = round(sum(row[1] for row in buckets))
    num_slices = _clamp(
        estimated_row_count // _MIN_ROWS_PER_SLICE, _SLICE_COUNT_BOUNDS[0], max_slices
    )
    keys = [row[2:] for row in sorted(buckets)[: num_slices * _SAMPLES_PER_SLICE]]
    return KeySample(keys, max(2, math.ceil(len(keys) / num_slices)))


def fits_broadcast(size_bytes: int) -> bool:
    return size_bytes <= MAX_BROADCAST_BYTES


def total_bytes(rows: DataFrame) -> Column:
    """Build an aggregate estimating the size of a table of numbers, times, strings and structs."""
    return or_default(F.sum(_estimate_bytes(struct(*rows.columns), rows.schema)), 0)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a join side and hint a broadcast join if it is small, else a sort-merge join."""
    rows = materialize(rows)
    (size_bytes,) = rows.agg(total_bytes(rows)).first()
    return broadcast(rows) if fits_broadcast(size_bytes) else rows.hint("merge")


def skew_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: str,
) -> DataFrame:
    """Join a skewed ``fact_df`` to a ``lookup_df`` of any size that has few rows per join key.

    The lookup side is materialized to estimate its size. It is broadcast if small and shuffled
    otherwise, with the hot keys of ``fact_df`` salted by a hash of the ``spread_by`` column.
    """
    lookup_df = materialize_as_table(lookup_df)
    (size_bytes,) = lookup_df.agg(total_bytes(lookup_df)).first()
    if fits_broadcast(size_bytes):
        return fact_df.join(broadcast(lookup_df), list(on), how)
    return HotKeys.find(fact_df, *on).join(
        fact_df, lookup_df.hint("merge"), how, spread_by
    )


@dataclass(frozen=True)
class HotKeys:
    """Skewed values of ``columns``. ``shares`` maps each hot key's hash to its slice count."""

    columns: tuple[str, ...]
    shares: Mapping[int, int]

    @classmethod
    def find(cls, rows: DataFrame, *columns: str) -> Self:
        """Detect hot keys. This scans ``rows``, so prefer a stored table to an expensive plan."""
        return cls.from_probes(columns, sample_keys(rows, [xxhash64(*columns)]))

    @classmethod
    def from_probes(cls, columns: Sequence[str], sample: KeySample) -> Self:
        """Detect hot keys from a sample whose keys start with the hash of ``columns``."""
        key_counts = Counter(key[0] for key in sample.keys).most_common()
        slice_counts = {
            key: math.ceil(count / sample.per_share) for key, count in key_counts
        }
        return cls(
            tuple(columns),
            {key: n for key, n in slice_counts.items() if n > _HOT_KEY_MIN_SLICES},
        )

    def is_hot(self) -> Column:
        if not self.shares:
            return lit(False)
        quoted_cols = ", ".join(f"`{name}`" for name in self.columns)
        return expr(
            f"xxhash64({quoted_cols}) IN ({', '.join(f'{key}L' for key in self.shares)})"
        )

    def join(
        self, fact_df: DataFrame, lookup_df: DataFrame, how: str, spread_by: str
    ) -> DataFrame:
        """Join a skewed ``fact_df`` to a ``lookup_df`` that has few rows per join key.

        Fact rows with a hot key are salted by a hash of the ``spread_by`` column, and that key's
        lookup rows are replicated once per salt value. Other keys are not replicated.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would repeat unmatched lookup rows")
        if not self.shares:
            return fact_df.join(lookup_df, list(self.columns), how)

        slice_counts = map_from_arrays(
            nested_literal(list(self.shares), "array<bigint>"),
            nested_literal(list(self.shares.values()), "array<bigint>"),
        )
        num_salts = when(
            self.is_hot(), slice_counts[xxhash64(*self.columns)]
        ).otherwise(1)
        # Cast the lookup keys to the fact types: equal values of different types hash differently.
        cast_keys = {
            name: col(name).cast(fact_df.schema[name].dataType) for name in self.columns
        }
        salted_df = fact_df.withColumn(
            _SALT_COLUMN, pmod(xxhash64(spread_by), num_salts)
        )
        replicated_df = lookup_df.withColumns(cast_keys).withColumn(
            _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [*self.columns, _SALT_COLUMN], how).drop(
            _SALT_COLUMN
        )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            lit(8),
        )
    if isinstance(data_type, StringType):
        return or_default(octet_length(value), 0) + 8
    return lit(8)


def _clamp(value: int, min_value: int, max_value: int) -> int:
    return max(min_value, min(value, max_value))
