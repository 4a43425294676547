"""Tests for the generic operators on skewed inputs, where one key has at least a third of the rows."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from cabinvoice import settings
from cabinvoice.operators import paging, ranking
from cabinvoice.operators.batches import split_into_batches
from cabinvoice.operators.components import connected_components
from cabinvoice.operators.joins import LookupTable, RepeatedJoin, null_safe_join
from cabinvoice.operators.quantiles import Histogram
from cabinvoice.operators.sessions import merge_spans, aggregate_event_spans
from tests.support import assert_rows_equal, at, create_df, get_physical_plan, rows


@pytest.fixture
def skewed(spark):
    """Return fact and lookup DataFrames. Half the facts have key 0; keys >= 90 have no lookup match."""
    join_key = (
        when(col("id") % 2 == 0, 0).otherwise(col("id") % 100).cast("long").alias("key")
    )
    lookup_df = spark.range(90).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    return spark.range(6000, numPartitions=24).select("id", join_key), lookup_df


def get_largest_partition_fraction(df) -> float:
    partition_sizes = [
        size for _, size in rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_small_lookup_uses_broadcast_join(skewed):
    facts_df, lookup_df = skewed
    assert "BroadcastHashJoin" in get_physical_plan(
        LookupTable(lookup_df, "key").attach(facts_df)
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_large_lookup_spreads_hot_key_across_partitions(skewed, tight_limits, hot_key):
    facts_df, lookup_df = skewed
    facts_df = facts_df.replace({0: hot_key}, subset="key")
    joined_df = LookupTable(lookup_df, "key").attach(facts_df)
    assert_rows_equal(joined_df, facts_df.join(lookup_df, "key", "left"))
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert get_largest_partition_fraction(joined_df) < 0.25


def test_repeated_join_spreads_hot_key_across_partitions(skewed, tight_limits):
    facts_df, lookup_df = skewed
    with RepeatedJoin(
        facts_df, "key", next_key="id", numbers_per_key=1
    ) as repeated_join:
        assert_rows_equal(
            repeated_join.join(lookup_df), facts_df.join(lookup_df, "key")
        )
        assert get_largest_partition_fraction(repeated_join.join(lookup_df)) < 0.25


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_df(spark, "key string, a int", [(None, 1), ("x", 2)])
    right_df = create_df(spark, "key string, b int", [(None, 3)])
    assert_rows_equal(
        null_safe_join(left_df, right_df, ["key"], "left"),
        [(None, 1, 3), ("x", 2, None)],
    )


@pytest.mark.parametrize(
    ("counts", "ranks"),
    [
        ([9, 8, 7, 6, 5, 5, 1], [1, 2, 3, 4, 5, 5]),
        ([9, 9, 9, 9, 9, 1], [1, 1, 1, 1, 1]),
    ],
)
def test_rank_top_k_assigns_same_rank_to_ties(spark, counts, ranks):
    df = create_df(spark, "team int, n long", [(0, count) for count in counts])
    assert (
        sorted(row[-1] for row in rows(ranking.rank_top_k(df, ["team"], "n", 5)))
        == ranks
    )


def test_most_frequent_item_allows_null_but_prefers_non_null_on_ties(spark):
    counts = [(1, None, 3), (1, "a", 2), (2, None, 2), (2, "b", 2), (2, "B", 2)]
    df = create_df(spark, "team int, item string, n long", counts)
    assert_rows_equal(
        df.groupBy("team").agg(ranking.most_frequent_item("item", "n")),
        [(1, None), (2, "B")],
    )


def test_row_numbers_are_consecutive_across_partitions(spark, tight_limits):
    numbered_df, row_count = paging.add_row_numbers(
        spark.range(500).repartition(5), [desc("id")]
    )
    assert row_count == 500
    assert_rows_equal(numbered_df, [(row_id, 500 - row_id) for row_id in range(500)])
    assert get_largest_partition_fraction(numbered_df) < 0.25


def test_shallow_and_deep_pagination_returns_each_row_once(spark, configure):
    configure(settings.ROWS_PER_SHARD.key, 25)
    df = spark.range(0, 123, 3).repartition(4)
    pages = [rows(paging.paginate(df, "id", page)) for page in (1, 2, 3, 4)]
    assert list(map(len, pages)) == [20, 20, 1, 0]
    assert sum(pages, []) == [(row_id,) for row_id in range(0, 123, 3)]
    assert rows(paging.count_pages(df)) == [(3,)]
    assert rows(paging.count_pages(df.limit(0))) == [(0,)]


@pytest.mark.parametrize(("page", "per_page"), [(0, 20), (1, 0)])
def test_paginate_rejects_zero_page_or_page_size(spark, page, per_page):
    with pytest.raises(ValueError):
        paging.paginate(spark.range(3), "id", page, per_page)


def test_quantiles_are_exact_for_group_spanning_many_partitions(spark, tight_limits):
    rng = random.Random(3)
    values_by_group = {
        "hot": [rng.random() for _ in range(1500)] + [0.5] * 500,
        "four": [1.0, 2.0, 3.0, 10.0],
        None: [7.0],
    }
    records = [
        (group, value)
        for group, values in values_by_group.items()
        for value in [*values, None]
    ]
    probabilities = {"least": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "most": 1.0}
    histogram = Histogram(
        create_df(spark, "team string, x double", records), "team", "x"
    )
    expected = [
        (
            group,
            len(values),
            np.mean(values),
            *np.quantile(values, list(probabilities.values())),
        )
        for group, values in values_by_group.items()
    ]
    assert_rows_equal(histogram.summary(probabilities), expected)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain_nodes = random.Random(5).sample(range(100, 160), 60)
    star_edges = [(999, leaf) for leaf in range(500, 700)]
    edges = [*zip(chain_nodes, chain_nodes[1:]), *star_edges, (2, 1), (1, 2), (7, 7)]
    expected = [(node, 100) for node in chain_nodes] + [
        (node, 500) for node in [999, *range(500, 700)]
    ]
    components_df = connected_components(
        create_df(spark, "a long, b long", edges), "a", "b"
    )
    assert_rows_equal(components_df, [*expected, (1, 1), (2, 1)])


def test_session_gap_boundary_is_inclusive(spark):
    time_strings = ["10:00:00", "10:00:00", "10:30:00", "11:00:00.000001"]
    start, _, end, next_start = timestamps = [
        at(f"2025-03-01 {time}") for time in time_strings
    ]
    events_df = create_df(spark, "key int, t timestamp", [(1, t) for t in timestamps])
    gap = timedelta(minutes=30)
    sessions_df = merge_spans(
        aggregate_event_spans(events_df, "key", "t", gap), "key", gap
    )
    assert_rows_equal(sessions_df, [(1, start, end, 3), (1, next_start, next_start, 1)])


@pytest.mark.parametrize(
    "ids", [[], [5], [1, 2], list(range(10)), [-(2**63), 0, 2**63 - 1]]
)
def test_split_into_batches_preserves_order_and_all_rows(spark, ids):
    batches = split_into_batches(create_df(spark, "id long", zip(ids)), col("id"), 3)
    assert 1 <= len(batches) <= 3
    assert [row[0] for batch_df in batches for row in sorted(rows(batch_df))] == ids
