"""Tests for joins with hot and null keys, using a nested loop join as the reference."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    raise_error,
    repeat,
    spark_partition_id,
    when,
)

from tallymill.operators import joins
from tallymill.operators.skew import NUM_SALTS, find_hot_keys
from tests.helpers import in_order, get_physical_plan, rows, table

# Key 1 is hot on the left, 2 on the right and 3 on both sides. Keys 4 and 5 are hot on one side and unmatched.
LEFT_ROWS = [
    (key, i % 7)
    for key, n in {1: 60, 2: 2, 3: 12, 4: 50, None: 40, 6: 1}.items()
    for i in range(n)
]
RIGHT_ROWS = [
    (key, i % 5)
    for key, n in {1: 1, 2: 45, 3: 11, 5: 50, None: 9, 6: 1, 7: 1}.items()
    for i in range(n)
]


def nested_loop_join(how: str, null_safe: bool) -> list[tuple]:
    def keys_match(key, other):
        return key == other and (null_safe or key is not None)

    result = [
        (key, x, y)
        for key, x in LEFT_ROWS
        for other, y in RIGHT_ROWS
        if keys_match(key, other)
    ]
    if how in ("left", "full"):
        result += [
            (key, x, None)
            for key, x in LEFT_ROWS
            if not any(keys_match(key, other) for other, _ in RIGHT_ROWS)
        ]
    if how in ("right", "full"):
        result += [
            (key, None, y)
            for key, y in RIGHT_ROWS
            if not any(keys_match(key, other) for other, _ in LEFT_ROWS)
        ]
    return in_order(result)


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_join_matches_nested_loop_join(spark, how, null_safe):
    left_df = table(spark, "k int, v int", LEFT_ROWS)
    right_df = table(spark, "k int, v int", RIGHT_ROWS)
    joined_df = joins.join(left_df, right_df, "k", how, null_safe=null_safe)
    assert joined_df.columns == ["k", "v_x", "v_y"]
    assert rows(joined_df) == nested_loop_join(how, null_safe)


def test_join_on_common_or_differently_named_keys(spark):
    left_df = table(spark, "a int, b int", [(1, 2)])
    right_df = table(spark, "a int, c int", [(1, 2), (5, 1)])
    assert rows(joins.join(left_df, right_df)) == [(1, 2, 2)]
    joined_df = joins.join(left_df, right_df, "a", right_on="c")
    assert (joined_df.columns, rows(joined_df)) == (["a", "b", "a_y"], [(1, 2, 5)])


def test_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(3_000).select(
        when(col("id") < 1_000, 0).otherwise(col("id")).alias("k"), "id"
    )
    joined_df = joins.join(skewed_df, skewed_df, "k")
    assert joined_df.count() == 1_000**2 + 2_000
    assert get_max_partition_fraction(joined_df) < 0.3


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_distributes_duplicate_rows_across_partitions(spark):
    skewed_df = spark.range(64_000, numPartitions=64).select(
        when(col("id") >= 0, 1).alias("k")
    )
    assert (
        get_max_partition_fraction(
            joins.lookup_join(skewed_df, table(spark, "k int, v int", [(1, 2)]), "k")
        )
        < 0.3
    )


@pytest.mark.usefixtures("as_if_large")
def test_one_pass_lookup_does_not_eagerly_evaluate_left_side(spark):
    failing_df = spark.range(3).select(raise_error("computed").cast("int").alias("k"))
    joined_df = joins.lookup_join(
        failing_df, table(spark, "k int, v int", [(1, 2)]), "k", one_pass=True
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)


@pytest.mark.usefixtures("as_if_large")
def test_find_hot_keys_returns_only_keys_above_threshold(spark):
    uniform_df = spark.range(1_000).withColumn("n", lit(50))
    assert find_hot_keys(uniform_df, "n") is None
    ((key, num_salts),) = rows(
        find_hot_keys(
            uniform_df.union(table(spark, "id long, n int", [(-1, 25_000)])), "n"
        ),
        "id",
        NUM_SALTS,
    )
    assert key == -1 and num_salts >= 4


def test_lookup_table_is_broadcast_only_when_small(spark):
    facts_df = spark.range(10)
    small_lookup = joins.LookupTable(spark.range(100).withColumn("v", lit("x")), "id")
    assert small_lookup.is_small and "BroadcastHashJoin" in get_physical_plan(
        small_lookup.attach(facts_df)
    )
    # These 100 rows are tiny when compressed but take 100 MB uncompressed.
    large_lookup = joins.LookupTable(
        spark.range(100).withColumn("v", repeat(lit("x"), 2**20)), "id"
    )
    assert not large_lookup.is_small and "BroadcastHashJoin" not in get_physical_plan(
        large_lookup.attach(facts_df)
    )


@pytest.mark.usefixtures("at_any_size")
def test_group_stats_are_attached_to_every_row(spark):
    df = table(spark, "k int, v int", LEFT_ROWS)
    expected = [
        (key, v, sum(x for other, x in LEFT_ROWS if other == key))
        for key, v in LEFT_ROWS
    ]
    assert rows(joins.attach_group_stats(df, "k", {"total": F.sum("v")})) == in_order(
        expected
    )
    global_stats_df = joins.attach_group_stats(df, [], {"n": count("*")})
    assert rows(global_stats_df) == in_order(
        (*row, len(LEFT_ROWS)) for row in LEFT_ROWS
    )


def test_flag_key_membership(spark):
    df = table(
        spark,
        "v int, place int",
        [(v, i) for i, v in enumerate([6, 0, 0, 3, 2, None, 6])],
    )
    flagged_df = joins.flag_key_membership(
        df, table(spark, "v int", [(2,), (3,), (6,), (6,), (None,)]), "v"
    )
    assert [flag for _, flag in rows(flagged_df, "place", "is_member")] == [
        1,
        0,
        0,
        1,
        1,
        0,
        1,
    ]


def test_alignment_by_key(spark):
    left_df = table(
        spark,
        "k string, a double, b double",
        [("x", 1, None), ("y", None, 2), ("z", None, None)],
    )
    right_df = table(
        spark,
        "k string, a double, c double",
        [("x", 10, 5), ("y", 20, None), ("w", 30, 6)],
    )
    assert rows(joins.aligned_add(left_df, right_df, "k"), "k", "a") == [
        ("w", None),
        ("x", 11),
        ("y", None),
        ("z", None),
    ]
    null_row = ("z", None, None, None)
    expected_filled = [
        ("w", 30, None, 6),
        ("x", 11, None, 5),
        ("y", 20, 2, None),
        null_row,
    ]
    assert rows(joins.aligned_add(left_df, right_df, "k", fill=0)) == expected_filled
    expected_coalesced = [
        ("w", 30, None, 6),
        ("x", 1, None, 5),
        ("y", 20, 2, None),
        null_row,
    ]
    assert rows(joins.combine_first(left_df, right_df, "k")) == expected_coalesced
    index_df = table(spark, "k string", [("x",), ("q",)])
    assert rows(joins.reindex(left_df, index_df, "k"), "k", "a") == [
        ("q", None),
        ("x", 1),
    ]
    joined_df = joins.join_many({"l": left_df, "r": right_df}, "k", "inner")
    assert rows(joined_df, "k", "l_a", "r_a") == [("x", 1, 10), ("y", None, 20)]


def test_cogroup_fills_missing_metrics_with_zero(spark):
    views_df = table(spark, "k int", [(1,), (1,), (2,)])
    sales_df = table(spark, "k int, v int", [(2, 5), (3, 7)])
    result_df = joins.cogroup_metrics(
        [(views_df, {"views": lit(1)}), (sales_df, {"sold": col("v")})], "k"
    )
    assert rows(result_df) == [(1, 2, 0), (2, 1, 5), (3, 0, 7)]
