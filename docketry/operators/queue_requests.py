"""Evaluate a log of queue requests in a single batch.

A case matches at most 16 filters per search query: each of its three labels and its SLA breach flag
is either filtered on or unset. Enumerating those combinations turns matching cases to requests into
an equi-join, whose cost doesn't grow with the number of requests.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    lower,
    row_number,
    sequence,
    when,
)

from docketry import domain
from docketry.distributed.ordering import Ordering
from docketry.distributed.skew import HotKeys, broadcast_if_small
from docketry.functions.cases import sla_breached
from docketry.functions.columns import all_of, nested_literal, is_true, or_default
from docketry.functions.times import floor_div
from docketry.operators.queue import (
    QUEUE_ORDER,
    pagination_columns,
    with_queue_sort_key,
)
from docketry.operators.search import SearchIndex
from docketry.session import materialize, run_concurrently

# Maps each filter field to the value that means it is unset.
_FILTER_DEFAULTS = {
    "q": "",
    "status": "",
    "case_type": "",
    "priority": "",
    "breached": False,
}
_FILTER_COLUMNS = list(_FILTER_DEFAULTS)

# Maps each filter field to whether it is set.
_FilterMask = dict[str, bool]

# Bin size, in queue positions, for the range join between pages and slices.
_BLOCK = 65_536


def distinct_queue_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``params`` and parse them into filter, page and page size columns.

    The lowest ``request_id`` is kept. Requests whose page or page size is not an integer of up to
    nine digits are dropped. The query is lowercased so that case variants share a single search.
    """
    params = col("params")
    page = _parse_int(params["page"], default=1)
    size = _parse_int(params["page_size"], default=domain.DEFAULT_PAGE_SIZE)
    label_columns = ("status", "case_type", "priority")
    return (
        requests.filter(params.isNotNull())
        .groupBy("params")
        .agg(F.min("request_id").alias("request_id"))
        .filter(page.isNotNull() & size.isNotNull())
        .select(
            "request_id",
            lower(or_default(params["q"], "")).alias("q"),
            *(or_default(params[name], "").alias(name) for name in label_columns),
            is_true(params["sla_breached"] == "true").alias("breached"),
            greatest(page, lit(1)).alias("page"),
            least(greatest(size, lit(1)), lit(domain.MAX_PAGE_SIZE)).alias("page_size"),
        )
    )


def summarize_queue_requests(
    requests: DataFrame, cases: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the match count and pagination metadata for each distinct request."""
    parsed_requests = materialize(distinct_queue_requests(requests))
    candidates = _find_candidates(
        _with_queue_columns(cases, as_of), SearchIndex(parsed_requests, cases)
    )
    totals = _count_per_filter(candidates, _collect_filter_masks(parsed_requests))
    joined = HotKeys.find(parsed_requests, *_FILTER_COLUMNS).join(
        parsed_requests, totals, "left", "request_id"
    )
    pagination = pagination_columns(
        or_default("matches", 0), col("page"), col("page_size")
    )
    return joined.select("request_id", *pagination)


def serve_queue_requests(
    requests: DataFrame, cases: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the cases on each distinct request's page, with their position among its matches.

    The queue is range-partitioned into slices and each filter's matches are counted per slice to
    find the slices that overlap a requested page. Only those are searched again and sorted, so the
    matches of a broad search are never materialized.
    """
    parsed_requests = materialize(distinct_queue_requests(requests))
    last_position = col("page") * col("page_size")
    pages = parsed_requests.withColumns(
        {"first": last_position - col("page_size") + 1, "last": last_position}
    )

    keyed_cases = _with_queue_columns(cases, as_of)
    jobs = {
        "order": lambda: Ordering.fit(keyed_cases, QUEUE_ORDER),
        "searches": lambda: SearchIndex(parsed_requests, cases),
        "shapes": lambda: _collect_filter_masks(parsed_requests),
    }
    ordering, search_index, masks = run_concurrently(cases.sparkSession, jobs).values()
    slice_column = ordering.slice_column
    sliced_cases = ordering.sliced(keyed_cases)
    counts = _count_per_filter(
        _find_candidates(sliced_cases, search_index), masks, slice_column
    )
    page_slices = broadcast_if_small(_select_page_slices(counts, pages, slice_column))
    (slice_ids,) = page_slices.agg(collect_set(slice_column)).first()
    candidates = _find_candidates(
        sliced_cases.filter(col(slice_column).isin(slice_ids)), search_index
    )

    slice_window = Window.partitionBy(*_FILTER_COLUMNS, slice_column).orderBy(
        *QUEUE_ORDER
    )
    ranked = (
        _explode_by_filter(
            candidates.join(page_slices, ["q", slice_column], "left_semi"), masks
        )
        .join(page_slices, [*_FILTER_COLUMNS, slice_column])
        .withColumn("position", col("before") + row_number().over(slice_window))
        .filter(col("position").between(col("first"), col("last")))
    )
    page_positions = pages.select(
        "request_id",
        *_FILTER_COLUMNS,
        explode(sequence("first", "last")).alias("position"),
    )
    return ranked.join(
        page_positions.hint("merge"), [*_FILTER_COLUMNS, "position"]
    ).select("request_id", "position", col("id").alias("case_id"), "case_number")


def _parse_int(text: Column, default: int) -> Column:
    is_integer = text.rlike(r"\A-?[0-9]{1,9}\z")
    return when(or_default(text, "") == "", default).when(
        is_integer, text.try_cast("bigint")
    )


def _with_queue_columns(cases: DataFrame, as_of: datetime) -> DataFrame:
    return with_queue_sort_key(cases).withColumn(
        "breached", is_true(sla_breached(as_of))
    )


def _find_candidates(cases: DataFrame, searches: SearchIndex) -> DataFrame:
    """Return all cases for the empty query, plus the search hits for each non-empty query."""
    return cases.withColumn("q", lit("")).unionByName(searches.hits(cases))


def _collect_filter_masks(parsed_requests: DataFrame) -> list[_FilterMask]:
    """Collect the distinct filter masks: at most 32, regardless of the number of filters."""
    is_set = (
        (col(name) != unset).alias(name) for name, unset in _FILTER_DEFAULTS.items()
    )
    return [
        row.asDict() for row in parsed_requests.select(*is_set).distinct().collect()
    ]


def _explode_by_filter(rows: DataFrame, shapes: list[_FilterMask]) -> DataFrame:
    """Explode each row into one row per matching filter whose mask is in ``shapes``."""
    masks_schema = (
        f"array<struct<{', '.join(f'{name} boolean' for name in _FILTER_DEFAULTS)}>>"
    )
    masks_with_query, masks_without_query = (
        nested_literal(
            [mask for mask in shapes if mask["q"] == has_query], masks_schema
        )
        for has_query in (True, False)
    )
    is_set = col("_shape")
    is_match = all_of(
        ~is_set[name] | (col(name) != unset) for name, unset in _FILTER_DEFAULTS.items()
    )
    filter_keys = {
        n: when(is_set[n], col(n)).otherwise(unset)
        for n, unset in _FILTER_DEFAULTS.items()
    }
    applicable_masks = when(col("q") != "", masks_with_query).otherwise(
        masks_without_query
    )
    return (
        rows.withColumn("_shape", explode(applicable_masks))
        .filter(is_match)
        .withColumns(filter_keys)
    )


def _count_per_filter(
    candidates: DataFrame, shapes: list[_FilterMask], *extra_keys: str
) -> DataFrame:
    partial_counts = _explode_by_filter(
        candidates.groupBy(*_FILTER_COLUMNS, *extra_keys).count(), shapes
    )
    counts = partial_counts.groupBy(*_FILTER_COLUMNS, *extra_keys).agg(
        F.sum("count").alias("matches")
    )
    # Spark's size estimate ignores generators, so force a sort-merge join to prevent a broadcast.
    return counts.hint("merge")


def _select_page_slices(
    counts: DataFrame, pages: DataFrame, slice_column: str
) -> DataFrame:
    """Return each filter's slices that overlap a page, with the match count ``before`` each one."""
    first, last, before, through = map(col, ("first", "last", "before", "through"))
    cumulative_window = Window.partitionBy(*_FILTER_COLUMNS).orderBy(slice_column)
    return (
        counts.join(pages.select(*_FILTER_COLUMNS).distinct(), _FILTER_COLUMNS)
        .withColumn("through", F.sum("matches").over(cumulative_window))
        .withColumn("before", through - col("matches"))
        .withColumn("block", _explode_blocks(before + 1, through))
        .join(
            pages.withColumn("block", _explode_blocks(first, last)),
            [*_FILTER_COLUMNS, "block"],
        )
        .filter((first <= through) & (last > before))
        .groupBy(*_FILTER_COLUMNS, slice_column, "before")
        .agg(F.min(first).alias("first"), F.max(last).alias("last"))
    )


def _explode_blocks(first: Column, last: Column) -> Column:
    return explode(sequence(floor_div(first, _BLOCK), floor_div(last, _BLOCK)))
