"""Window computations over groups of any size, up to a whole table.

A standard window processes each group in a single task. An ``Ordering`` instead range-partitions
large groups into contiguous slices. The window runs within each slice, and one summary row per
slice propagates totals and adjacent values across slice boundaries. The boundaries are literals in
the query plan, so a task retried after executor loss produces the same result.
"""

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, IntegralType, TimestampType

from docketry.distributed.measures import LastNonNull, WindowMeasure
from docketry.distributed.ranges import RangeBoundary, nulls_first, with_range_index
from docketry.distributed.skew import HotKeys, KeySample, sample_keys
from docketry.functions.columns import any_of


@dataclass(frozen=True)
class Ordering:
    """An ascending, nulls-first sort on ``by``, optionally partitioned by ``within``.

    The ``by`` columns must be integers, booleans or timestamps, and must uniquely identify each row
    in a group. ``cuts`` holds the range boundaries between slices.
    """

    by: tuple[str, ...]
    within: tuple[str, ...]
    cuts: tuple[RangeBoundary, ...]
    hot: HotKeys

    @classmethod
    def fit(
        cls, rows: DataFrame, by: Sequence[str], within: Sequence[str] = ()
    ) -> Self:
        """Choose range boundaries that split ``rows`` into balanced slices.

        Results are exact for any boundaries, so fit on the stored table, which is cheap to rescan,
        and reuse the ordering for DataFrames derived from it.
        """
        return cls._from_probes(
            by, within, sample_keys(rows, _sort_key(rows, by, within))
        )

    @classmethod
    def fit_with_hot_keys(
        cls, rows: DataFrame, by: Sequence[str], key_col: str
    ) -> tuple[Self, HotKeys]:
        """Fit a global ordering and detect the hot keys of ``key_col`` in a single pass."""
        sample = sample_keys(rows, _sort_key(rows, by, [key_col]))
        global_sample = sample._replace(
            keys=[(0, *sort_values) for _, *sort_values in sample.keys]
        )
        return cls._from_probes(by, (), global_sample), HotKeys.from_probes(
            [key_col], sample
        )

    @classmethod
    def _from_probes(
        cls, by: Sequence[str], within: Sequence[str], sample: KeySample
    ) -> Self:
        hot_keys = HotKeys.from_probes(within, sample) if within else HotKeys((), {})
        candidate_keys = (
            key for key in sample.keys if not within or key[0] in hot_keys.shares
        )
        boundaries = (
            boundary
            for _, group in groupby(
                sorted(candidate_keys, key=nulls_first), key=lambda key: key[0]
            )
            for boundary in list(group)[sample.per_share :: sample.per_share]
        )
        return cls(tuple(by), tuple(within), tuple(dict.fromkeys(boundaries)), hot_keys)

    @property
    def slice_count(self) -> int:
        return len(self.cuts) + 1

    @cached_property
    def slice_column(self) -> str:
        """Name of the column added by ``sliced``, hashed to avoid clashing with other orderings."""
        return (
            f"_slice_{zlib.crc32(repr((self.by, self.within, self.cuts)).encode()):08x}"
        )

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add the slice index, which is non-decreasing in sort order within a group.

        Successive scans of the sliced DataFrame share one shuffle.
        """
        if self.slice_column in rows.columns:
            return rows
        sort_key = struct(*_sort_key(rows, self.by, self.within))
        if self.within:
            sort_key = when(self.hot.is_hot(), sort_key)
        return with_range_index(rows, self.slice_column, sort_key, self.cuts)

    def scan(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add or replace a column for each measure."""
        values_df = self.sliced(rows).withColumns(
            {f"_value_{name}": measure.value for name, measure in measures.items()}
        )
        row_window = Window.partitionBy(*self.within, self.slice_column).orderBy(
            *self.by
        )
        windowed_df = values_df.withColumns(
            {
                f"_local_{name}": measure.local(col(f"_value_{name}"), row_window)
                for name, measure in measures.items()
            }
        )
        if self.cuts:
            windowed_df = self._with_carries(
                windowed_df, self._summaries(values_df, measures), measures
            )

        result_cols = {
            name: measure.combine(
                col(f"_local_{name}"), col(f"_carry_{name}") if self.cuts else lit(None)
            ).alias(name)
            for name, measure in measures.items()
        }
        passthrough_cols = [name for name in rows.columns if name not in result_cols]
        return windowed_df.select(*passthrough_cols, *result_cols.values())

    def _summaries(
        self, values_df: DataFrame, measures: Mapping[str, WindowMeasure]
    ) -> DataFrame:
        """Compute one row of partial aggregates per slice of each group that was split."""
        input_cols = {name: col(f"_value_{name}") for name in measures}
        if self.within:
            values_df = values_df.filter(self.hot.is_hot())
        elif all(isinstance(measure, LastNonNull) for measure in measures.values()):
            # Rows with only null inputs need not be rescanned, but every slice needs a summary row.
            slices_df = values_df.sparkSession.range(self.slice_count, numPartitions=1)
            values_df = values_df.filter(
                any_of(value.isNotNull() for value in input_cols.values())
            )
            values_df = values_df.unionByName(
                slices_df.toDF(self.slice_column), allowMissingColumns=True
            )
        sort_key = struct(*self.by)
        return values_df.groupBy(*self.within, self.slice_column).agg(
            *(
                measure.summary(input_cols[name], sort_key).alias(f"_summary_{name}")
                for name, measure in measures.items()
            )
        )

    def _with_carries(
        self,
        windowed_df: DataFrame,
        summaries_df: DataFrame,
        measures: Mapping[str, WindowMeasure],
    ) -> DataFrame:
        """Join each slice to its carry values, broadcasting at most two rows per boundary."""
        join_keys = [*self.within, self.slice_column]
        slice_window = Window.partitionBy(*self.within).orderBy(self.slice_column)
        carries_df = summaries_df.select(
            *(col(key).alias(f"_for_{key}") for key in join_keys),
            *(
                measure.carry(col(f"_summary_{name}"), slice_window).alias(
                    f"_carry_{name}"
                )
                for name, measure in measures.items()
            ),
        )
        same_group = [col(key).eqNullSafe(col(f"_for_{key}")) for key in self.within]
        same_slice = col(self.slice_column) == col(f"_for_{self.slice_column}")
        return windowed_df.join(
            broadcast(carries_df), [*same_group, same_slice], "left"
        )


def as_bigint(rows: DataFrame, col_name: str) -> Column:
    """Convert an integer, boolean or timestamp column to a bigint, preserving sort order."""
    data_type = rows.schema[col_name].dataType
    if isinstance(data_type, TimestampType):
        return unix_micros(col_name)
    if isinstance(data_type, IntegralType | BooleanType):
        return col(col_name).cast("bigint")
    raise TypeError(f"cannot order by {col_name} of type {data_type.simpleString()}")


def _sort_key(
    rows: DataFrame, by: Sequence[str], within: Sequence[str]
) -> list[Column]:
    """Return the group hash and the sort columns. Hashing keeps boundaries small for any key."""
    group_hash = xxhash64(*within) if within else lit(0)
    return [group_hash, *(as_bigint(rows, name) for name in by)]
