"""Tests that skew-resistant primitives match their naive equivalents and distribute hot keys."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    lag,
    last,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
)

from docketry.distributed import skew
from docketry.distributed.components import connected_components
from docketry.distributed.lists import collect_ordered_lists
from docketry.distributed.measures import (
    PrecedingMax,
    Lead,
    GroupSum,
    LastNonNull,
    Lag,
    RowNumber,
    RunningSum,
)
from docketry.distributed.medians import with_median_component
from docketry.distributed.ordering import Ordering
from docketry.distributed.skew import HotKeys, broadcast_if_small
from tests.brute_force import find_connected_components
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    explain_plan,
    to_records,
    values,
)

NUM_NODES = 6_000


@pytest.fixture(scope="module")
def events(spark):
    """Skewed events: a third share one key and a third share one timestamp. Both are nullable."""
    rng = random.Random(7)
    rows = [
        {
            "key": rng.choice(
                ["hot", "hot", None, "warm", *[str(rng.randrange(300))] * 2]
            ),
            "ts": rng.choice(
                [at(), at(), None, *[at(seconds=rng.randint(-99, 99))] * 3]
            ),
            "id": (index - NUM_NODES // 2) * 2**50,
            "value": rng.randrange(100) if rng.random() < 0.3 else None,
            "rare": index if rng.random() < 0.001 else None,
        }
        for index in range(NUM_NODES)
    ]
    return make_df(
        spark, rows, "key string, ts timestamp, id bigint, value bigint, rare bigint"
    )


@pytest.mark.parametrize("within", [[], ["key"]])
@pytest.mark.parametrize("fitted_on", ["true", "value < 10", "false"])
def test_scan_matches_window_functions_for_any_slice_boundaries(
    events, within, fitted_on
):
    window = Window.partitionBy(*within).orderBy("ts", "id")
    expected = events.withColumns(
        {
            "place": row_number().over(window),
            "so_far": coalesce(F.sum("value").over(window), lit(0)),
            "total": F.sum("value").over(Window.partitionBy(*within)),
            "peak": F.max("rare").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "known": last("rare", ignorenulls=True).over(window),
            "before": lag("value").over(window),
            "after": lead("value").over(window),
        }
    )
    actual = Ordering.fit(events.filter(fitted_on), ["ts", "id"], within).scan(
        events,
        place=RowNumber(),
        so_far=RunningSum("value"),
        total=GroupSum("value"),
        peak=PrecedingMax("rare"),
        known=LastNonNull("rare"),
        before=Lag("value"),
        after=Lead("value"),
    )
    assert_same_rows(actual, expected)


def test_last_non_null_forward_fills_across_all_null_slices(events):
    last_non_null = last("rare", ignorenulls=True).over(Window.orderBy("id"))
    actual = Ordering.fit(events, ["id"]).scan(events, known=LastNonNull("rare"))
    assert_same_rows(actual, events.withColumn("known", last_non_null))


@pytest.mark.parametrize("within", [[], ["key"]])
def test_slice_sizes_are_bounded(events, within):
    ordering = Ordering.fit(events, ["ts", "id"], within)
    sizes = Counter(values(ordering.sliced(events), *within, ordering.slice_column))
    assert max(sizes.values()) < NUM_NODES / 12


def test_slices_do_not_depend_on_partitioning(events):
    ordering = Ordering.fit(events, ["ts", "id"], ["key"])
    assert_same_rows(
        ordering.sliced(events.repartition(5)), ordering.sliced(events.coalesce(1))
    )


def test_single_pass_balances_slices_for_sorted_skewed_partitions(spark):
    df = spark.range(300_000, numPartitions=1).union(
        spark.range(300_000, 310_000, 1, 5)
    )
    ordering = Ordering.fit(df, ["id"])
    sizes = values(ordering.sliced(df).groupBy(ordering.slice_column).count(), "count")
    assert len(sizes) > 100 and max(sizes) < 3 * statistics.mean(sizes)


def test_ordering_rejects_string_sort_column(events):
    with pytest.raises(TypeError, match="cannot order by key"):
        Ordering.fit(events, ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, events, how):
    keys = ["hot", "hot", None, *map(str, range(150))]
    rows = [{"key": key, "tag": tag} for tag, key in enumerate(keys)]
    lookup = make_df(spark, rows, "key string, tag int")
    hot_keys = HotKeys.find(events, "key")
    assert len(hot_keys.shares) == 3 and max(hot_keys.shares.values()) >= 8
    assert_same_rows(
        hot_keys.join(events, lookup, how, "id"), events.join(lookup, "key", how)
    )


def test_salted_join_matches_int_and_bigint_keys(spark):
    facts = spark.range(500).withColumn("key", lit(1).cast("bigint"))
    lookup = make_df(spark, [{"key": 1}], "key int")
    assert HotKeys.find(facts, "key").join(facts, lookup, "inner", "id").count() == 500


def test_salted_join_rejects_full_outer_join(events):
    with pytest.raises(ValueError, match="full join"):
        HotKeys.find(events, "key").join(events, events, "full", "id")


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**9, "BroadcastHash"), (100, "SortMerge")]
)
def test_broadcasts_only_below_size_threshold(events, monkeypatch, limit, strategy):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    assert strategy in explain_plan(
        events.join(broadcast_if_small(events.select("id", "key")), "id")
    )


def test_ordered_lists_match_sorted_collect_list(events):
    ordering = Ordering.fit(events, ["ts", "id"], ["key"])
    keyed_df = events.filter("key IS NOT NULL")
    actual = collect_ordered_lists(
        keyed_df, ordering, col("value"), "items", wanted=keyed_df.select("key")
    )
    items = sort_array(collect_list(struct("ts", "id", "value")))["value"]
    assert_same_rows(actual, keyed_df.groupBy("key").agg(items.alias("items")))


def test_medians_are_exact(events):
    groups = defaultdict(list)
    for row in to_records(events):
        groups[row["key"]] += [] if row["value"] is None else [row["value"]]
    expected = [
        {
            "key": key,
            "median": float(statistics.median(group_values)) if group_values else None,
        }
        for key, group_values in groups.items()
    ]
    median_df = with_median_component(
        events.groupBy("key", "value").count(), ["key"], "value", "count"
    )
    assert_same_rows(
        median_df.groupBy("key").agg(avg("middle").alias("median")), expected
    )


def assert_components(spark, edges):
    rows = [{"a": a, "b": b} for a, b in edges]
    actual = connected_components(make_df(spark, rows, "a bigint, b bigint"))
    groups = find_connected_components({node for edge in edges for node in edge}, edges)
    expected = [(node, min(group), len(group)) for group in groups for node in group]
    non_singletons = sorted(row for row in expected if row[2] > 1)
    assert values(actual, "node", "group_id", "group_size") == non_singletons


def test_components_of_chain_star_and_ring_graphs(spark):
    chain = [(node, node + 1) for node in range(3_000)]
    star = [(-1, -node) for node in range(2, 2_000)]
    ring = [(2**60 + node, 2**60 + (node + 1) % 9) for node in range(9)]
    assert_components(spark, [*chain, *star, *ring, *ring, (7_000, 7_000)])


def test_components_of_graph_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 400)
    star = [(0, node) for node in range(1, 30)]
    chain = [(node, node + 1) for node in range(29, 60)]
    assert_components(spark, [*star, *chain, (70, 71)])


def test_components_of_empty_graph(spark):
    assert_components(spark, [])
