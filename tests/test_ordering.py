"""Tests for row numbers, cumulative aggregates, top-N, ordered lists and quantiles on groups spanning partitions."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tallymill.operators import ordering
from tallymill.operators.quantiles import quantiles
from tallymill.operators.skew import SLICE, slice_by_range
from tallymill.scratch import materialize
from tallymill.session import session_setting
from tests.helpers import in_order, get_physical_plan, rows, table

pytestmark = pytest.mark.usefixtures("as_if_large")

_random = random.Random(7)
RECORDS = [
    (
        _random.choice(["hot"] * 6 + [None] * 3 + ["a", "b"]),
        i,
        _random.choice([None, -1, 1, 1, 2]),
    )
    for i in range(200)
] + [("single", 200, 4), ("blank", 201, None)]
GROUPS = {key: [row for row in RECORDS if row[0] == key] for key, _, _ in RECORDS}


@pytest.fixture
def records(spark):
    return table(spark, "k string, id int, v int", RECORDS).repartition(5)


def test_hot_group_is_split_across_range_partitions(records):
    slice_counts = slice_by_range(records, ["k", "id"]).groupBy(SLICE).count().collect()
    assert max(size for _, size in slice_counts) < len(GROUPS["hot"]) / 3


def test_cumulative_columns_skip_nulls_and_span_partitions(records):
    aggs = {"sum": sum, "product": math.prod, "min": min, "max": max}
    result_df = ordering.add_cumulative_columns(
        records, "k", "id", {op: (op, "v") for op in aggs}, {"total": "sum"}
    )

    def aggregate(agg_func, key, last_id):
        values = [v for _, i, v in GROUPS[key] if i <= last_id and v is not None]
        return agg_func(values) if values else None

    expected = [
        (k, i, v, *[aggregate(f, k, i) for f in aggs.values()], aggregate(sum, k, 999))
        for k, i, v in RECORDS
    ]
    assert rows(result_df) == in_order(expected)


def test_rows_are_numbered_per_group_and_globally(records):
    numbered_df = ordering.add_row_numbers(records, desc("id"), by="k", size="size")
    expected = [
        (row[1], position, len(group))
        for group in GROUPS.values()
        for position, row in enumerate(group[::-1])
    ]
    assert rows(numbered_df, "id", "position", "size") == sorted(expected)
    assert rows(ordering.add_row_numbers(records, "id"), "id", "position") == [
        (i, i) for i in range(202)
    ]
    assert rows(ordering.add_row_numbers(records.limit(0), "id")) == []


def test_small_groups_use_one_shuffle_without_range_partitioning(spark, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "repartitionByRange", None)
    numbered_df = ordering.add_row_numbers(
        spark.range(300).withColumn("k", col("id") % 100), "id", by="k"
    )
    assert get_physical_plan(numbered_df).count("Exchange") == 1
    assert rows(numbered_df, "id", "position") == [(i, i // 100) for i in range(300)]


def test_hot_groups_use_one_shuffle_into_balanced_range_partitions(
    records, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    ordering.add_row_numbers(records, desc("id"), by="k", size="size")
    assert re.findall(r"\bExchange (\w+)", get_physical_plan(materialized_dfs[-1])) == [
        "rangepartitioning"
    ]
    assert (
        max(size for _, size in materialized_dfs[-1].groupBy(SLICE).count().collect())
        < len(GROUPS["hot"]) / 3
    )


def test_head_tail_and_slice(records):
    sorted_rows = ordering.SortedRows(records, desc("id"))
    assert rows(sorted_rows.head(2), "position", "id") == [(0, 201), (1, 200)]
    assert rows(sorted_rows.tail(2), "position", "id") == [(200, 1), (201, 0)]
    assert rows(sorted_rows.slice(100, 2), "id") == [(100,), (101,)]
    assert (sorted_rows.tail(500).count(), sorted_rows.tail(0).count()) == (202, 0)


def test_top_n_applies_partial_limit_before_shuffle(spark, records):
    expected = [
        (row[1], rank)
        for group in GROUPS.values()
        for rank, row in enumerate(group[:3], 1)
    ]
    top_df = ordering.top_n(records, "id", 3, by="k")
    assert ", Partial" in get_physical_plan(top_df)
    assert rows(top_df, "id", "rank") == sorted(expected)
    with session_setting(spark, "spark.sql.optimizer.windowGroupLimitThreshold", "2"):
        assert rows(ordering.top_n(records, "id", 3, by="k"), "id", "rank") == sorted(
            expected
        )


def test_large_top_n_avoids_single_partition_merge(records, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_MERGED_ROWS", 100)
    top_df = ordering.top_n(records, "id", 50)
    assert rows(top_df, "id", "rank") == [(i, i + 1) for i in range(50)]
    assert "TakeOrdered" not in get_physical_plan(
        top_df
    ) and "SinglePartition" not in get_physical_plan(top_df)


def test_top_n_final_merge_does_not_grow_with_input_partition_count(spark):
    top_df = ordering.top_n(spark.range(6_400, numPartitions=64), desc("id"), 5)
    assert rows(top_df, "rank", "id") == [(rank, 6_400 - rank) for rank in range(1, 6)]
    plan = get_physical_plan(top_df)
    assert (
        plan.index("TakeOrderedAndProject")
        < plan.index("RoundRobinPartitioning(8)")
        < plan.index("Range (")
    )


def test_top_n_by_total_selects_largest_or_smallest(spark):
    df = table(
        spark, "name string, x int", [("a", 1), ("a", 4), ("b", 5), ("c", 2), (None, 9)]
    )
    assert rows(ordering.top_n_by_total(df, [], "name", "x", 2), "rank", "name") == [
        (1, "a"),
        (2, "b"),
    ]
    assert rows(
        ordering.top_n_by_total(df, [], "name", "x", 1, largest=False), "name", "total"
    ) == [("c", 2)]


def test_collected_lists_are_complete_and_ordered_and_hot_groups_are_paginated(records):
    lists_df = ordering.collect_by_key(records, "k", "id", "v", "values")
    assert (
        get_physical_plan(lists_df).count("Exchange")
        == get_physical_plan(records).count("Exchange") + 1
    )
    assert dict(lists_df.collect()) == {
        key: [v for _, _, v in group] for key, group in GROUPS.items()
    }
    assert (
        ordering.collect_pages(records, "k", "id", "v", "values")
        .filter("k = 'hot'")
        .count()
        > 2
    )


@pytest.mark.parametrize("method", ["linear", "lower", "rank"])
def test_quantiles_match_numpy(records, method):
    probs = [0, 0.05, 0.25, 0.5, 0.75, 1]
    value_col = col("v") * (col("id") % 17)
    result_df = quantiles(
        records,
        "k",
        value_col,
        {f"q{i}": prob for i, prob in enumerate(probs)},
        method=method,
    )
    assert result_df.count() == len(GROUPS)
    for key, n, *actual in result_df.collect():
        values = sorted(v * (i % 17) for _, i, v in GROUPS[key] if v is not None)
        assert n == len(values)
        if not values:
            assert actual == [None] * len(probs)
        elif method == "rank":
            assert actual == [values[min(int(prob * n), n - 1)] for prob in probs]
        else:
            assert actual == pytest.approx(np.quantile(values, probs, method=method))


def test_quantile_indices_have_no_rounding_error(spark):
    assert (
        quantiles(spark.range(101), [], "id", {"q": 0.29}, method="lower").first().q
        == 29
    )
    assert (
        quantiles(spark.range(1000), [], "id", {"q": 0.05}, method="rank").first().q
        == 50
    )
