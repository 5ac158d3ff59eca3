"""Window functions that can be computed per slice and then merged into an exact result."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from docketry.functions.columns import ColumnOrName, column, or_default


def _so_far(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _full_partition_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class WindowMeasure(ABC):
    """A window function over ``value``, split into the four steps that ``Ordering.scan`` runs."""

    def __init__(self, value: ColumnOrName):
        self.value = column(value)

    @abstractmethod
    def local(self, value: Column, row_window: WindowSpec) -> Column:
        """Compute a row's result using only the rows in its own slice."""

    @abstractmethod
    def summary(self, value: Column, sort_key: Column) -> Column:
        """Compute the per-slice partial aggregate that other slices need."""

    @abstractmethod
    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute the value carried into this slice from the summaries of the group's slices."""

    @abstractmethod
    def combine(self, local: Column, carry: Column) -> Column:
        """Merge the local result with ``carry``, which is null if nothing is carried over."""


class RunningSum(WindowMeasure):
    """Cumulative sum up to and including the current row, or 0 if there are no non-null values."""

    def local(self, value, row_window):
        return F.sum(value).over(_so_far(row_window))

    def summary(self, value, sort_key):
        return F.sum(value)

    def carry(self, summary, slice_window):
        return F.sum(summary).over(_preceding_rows_frame(slice_window))

    def combine(self, local, carry):
        return or_default(local, 0) + or_default(carry, 0)


class RowNumber(RunningSum):
    """One-based row number within the group, as a bigint."""

    def __init__(self):
        super().__init__(lit(1))


class GroupSum(WindowMeasure):
    """Sum over all rows in the group."""

    def local(self, value, row_window):
        return F.sum(value).over(_full_partition_frame(row_window))

    def summary(self, value, sort_key):
        return F.sum(value)

    def carry(self, summary, slice_window):
        return F.sum(summary).over(_full_partition_frame(slice_window))

    def combine(self, local, carry):
        return coalesce(carry, local)


class PrecedingMax(WindowMeasure):
    """Maximum over the preceding rows, excluding the current row."""

    def local(self, value, row_window):
        return F.max(value).over(_preceding_rows_frame(row_window))

    def summary(self, value, sort_key):
        return F.max(value)

    def carry(self, summary, slice_window):
        return F.max(summary).over(_preceding_rows_frame(slice_window))

    def combine(self, local, carry):
        return greatest(local, carry)


class LastNonNull(WindowMeasure):
    """Last non-null value up to and including the current row (forward fill)."""

    def local(self, value, row_window):
        return last(value, ignorenulls=True).over(_so_far(row_window))

    def summary(self, value, sort_key):
        return max_by(value, when(value.isNotNull(), sort_key))

    def carry(self, summary, slice_window):
        return last(summary, ignorenulls=True).over(_preceding_rows_frame(slice_window))

    def combine(self, local, carry):
        return coalesce(local, carry)


class _AdjacentValue(WindowMeasure):
    """Value of an adjacent row, wrapped in a struct to distinguish a null from a missing row."""

    def __init__(self, value: ColumnOrName):
        super().__init__(struct(column(value).alias("boxed")))

    def combine(self, local, carry):
        return coalesce(local, carry)["boxed"]


class Lag(_AdjacentValue):
    """Value of the previous row, or null for the first row."""

    def local(self, value, row_window):
        return lag(value).over(row_window)

    def summary(self, value, sort_key):
        return max_by(value, sort_key)

    def carry(self, summary, slice_window):
        return lag(summary).over(slice_window)


class Lead(_AdjacentValue):
    """Value of the next row, or null for the last row."""

    def local(self, value, row_window):
        return lead(value).over(row_window)

    def summary(self, value, sort_key):
        return min_by(value, sort_key)

    def carry(self, summary, slice_window):
        return lead(summary).over(slice_window)
