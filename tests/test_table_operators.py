"""Test set operations, reshaping, cleaning, binning, encoding and statistics, against pandas where applicable."""

from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode, format_string, lit, upper

from tallymill.operators import binning, cleaning, encoding, reshape, sets, statistics
from tests.helpers import INF, NAN, rows, table

ROWS_WITH_DUPLICATES = list(
    zip(range(7), ["one"] * 3 + ["two"] * 4, [1, 1, 2, 3, 3, None, None])
)


@pytest.fixture
def repeats(spark):
    return table(spark, "id int, k1 string, k2 int", ROWS_WITH_DUPLICATES).repartition(
        3
    )


def test_dedupe_keeps_first_or_last_row_per_key(repeats):
    assert rows(sets.dedupe_by_key(repeats, "k1", "id", keep="first")) == [
        ROWS_WITH_DUPLICATES[0],
        ROWS_WITH_DUPLICATES[3],
    ]
    assert rows(sets.dedupe_by_key(repeats, "k1", "id")) == [
        ROWS_WITH_DUPLICATES[2],
        ROWS_WITH_DUPLICATES[6],
    ]
    assert rows(sets.dedupe_by_key(repeats, ["k1", "k2"], "id"), "id") == [
        (1,),
        (2,),
        (4,),
        (6,),
    ]
    assert rows(sets.dedupe_by_key(repeats, "k1", ["k2", "id"])) == [
        ROWS_WITH_DUPLICATES[2],
        ROWS_WITH_DUPLICATES[4],
    ]
    assert rows(sets.get_latest_non_null(repeats, "k1", "id")) == [
        ("one", 3, 2),
        ("two", 4, 3),
    ]


def test_flag_duplicates_treats_nulls_as_equal(repeats):
    flagged_df = sets.flag_duplicates(repeats, ["k1", "k2"], "id")
    assert rows(flagged_df.where("is_duplicate"), "id", "first_id", "copies") == [
        (1, 0, 2),
        (4, 3, 2),
        (6, 5, 2),
    ]
    assert rows(flagged_df.where("is_last"), "id") == [(1,), (2,), (4,), (6,)]


def test_unions_and_intersections(spark, repeats):
    first_df = table(spark, "a int, b int", [(1, 2)] * 2)
    second_df = table(spark, "c int, a int", [(3, 4)])
    union_df = sets.union_tagged({"x": first_df, "y": second_df})
    assert rows(union_df) == [("x", 1, 2, None), ("x", 1, 2, None), ("y", 4, None, 3)]
    assert rows(sets.intersect_keys(repeats, "k1", [col("id") < 4, col("id") > 4])) == [
        ("two",)
    ]


def test_stack_unstack_round_trip(spark):
    wide_df = table(spark, "k string, one int, two int", [("a", 1, 2), ("b", None, 4)])
    long_df = reshape.stack(wide_df, "k", ["one", "two"])
    assert rows(long_df) == [("a", "one", 1), ("a", "two", 2), ("b", "two", 4)]
    assert reshape.stack(wide_df, "k", ["one", "two"], drop_nulls=False).count() == 4
    assert rows(
        reshape.unstack(long_df, "k", "item", {"one": "one", "two": "two"}, "value")
    ) == rows(wide_df)
    doubled_df = long_df.withColumn("twice", col("value") * 2)
    multi_value_df = reshape.unstack(
        doubled_df, "k", "item", {"two": "two"}, ["value", "twice"]
    )
    assert rows(multi_value_df, "value_two", "twice_two") == [(2, 4), (4, 8)]


def test_unstack_rejects_duplicate_entries(spark):
    long_df = table(
        spark, "k int, item string, v int", [(1, "a", 1), (1, "a", None), (2, "a", 3)]
    )
    with pytest.raises(Exception, match="comes twice"):
        reshape.unstack(long_df, "k", "item", {"a": "a"}, "v").collect()
    assert rows(
        reshape.unstack(long_df, "k", "item", {"a": "a"}, "v", clashes="twice")
    ) == [(1, None, ["a"]), (2, 3, [])]


def test_margins_aggregate_source_rows_and_do_not_collide_with_literal_all_key(spark):
    df = table(
        spark,
        "who string, hand string, x int",
        [("All", "l", 1), ("All", "r", 2), ("m", "r", 6)],
    )
    labels = {"l": "left", "r": "right"}
    counts_df = reshape.crosstab(df, "who", "hand", labels, margins=True)
    assert rows(counts_df) == [
        (False, "All", 1, 1, 2),
        (False, "m", 0, 1, 1),
        (True, "All", 1, 2, 3),
    ]
    means_df = reshape.pivot_table(
        df, "who", "hand", labels, {"x": (avg, "x")}, margins=True, fill=0
    )
    assert rows(means_df) == [
        (False, "All", 1, 2, 1.5),
        (False, "m", 0, 6, 6),
        (True, "All", 1, 4, 3),
    ]
    assert rows(reshape.crosstab(df.limit(0), "who", "hand", labels, margins=True)) == [
        (True, "All", 0, 0, 0)
    ]


def test_row_shares(spark):
    df = table(spark, "a int, b int", [(1, 3), (0, 0), (None, 2)])
    share_columns = {"a_share": "a", "b_share": "b"}
    assert rows(reshape.add_row_shares(df, share_columns), *share_columns) == [
        (None, None),
        (None, 1),
        (0.25, 0.75),
    ]
    assert rows(reshape.add_row_shares(df, share_columns, above=2), "a") == [(1,)]


@pytest.mark.parametrize(
    "largest, scaled", [(1000.0, 1), (1000.5, 0.10005), (0.001, 1), (-0.02, -0.2)]
)
def test_decimal_scaling_at_powers_of_ten(spark, largest, scaled):
    df = table(spark, "x double", [(largest,)])
    (scaler,) = cleaning.fit_scalers(df, ["x"])
    assert df.select(scaler.decimal()).first()[0] == pytest.approx(scaled)


def test_scaling_ignores_non_finite_values_and_returns_null_when_undefined(spark):
    df = table(
        spark,
        "x double, zero double, blank double",
        [(x, 0, None) for x in (1, 2, 3, NAN, INF)],
    )
    x_scaler, *degenerate_scalers = cleaning.fit_scalers(df, df.columns)
    scaled_df = df.select(
        x_scaler.minmax().alias("range"), x_scaler.zscore().alias("score")
    )
    assert rows(scaled_df) == [(None, None), (None, None), (0, -1), (0.5, 0), (1, 1)]
    for scaler in degenerate_scalers:
        assert set(
            df.select(scaler.minmax(), scaler.zscore(), scaler.decimal()).first()
        ) == {None}


def test_mean_imputation_and_centering(spark):
    df = table(
        spark,
        "k string, x double",
        [("a", 1), ("a", None), (None, 5), (None, None), ("b", None)],
    )
    assert rows(cleaning.fill_mean(df, "x", "k")) == [
        (None, 5),
        (None, 5),
        ("a", 1),
        ("a", 1),
        ("b", None),
    ]
    assert rows(cleaning.fill_mean(df, "x"), "x") == [(1,), (3,), (3,), (3,), (5,)]
    decimal_df = table(
        spark,
        "k int, x decimal(12,2)",
        [(1, Decimal(x)) for x in ("0.10", "0.20", "0.30")],
    )
    assert rows(cleaning.demean(decimal_df, "k", "x"), "demeaned")[1] == (0,)


def test_conform_to_schema_casts_fills_defaults_and_drops_invalid_rows(spark):
    df = table(
        spark,
        "id string, n string, extra int",
        [("a", "1", 0), ("", "2", 0), (None, "3", 0)],
    )
    conformed_df = cleaning.conform_to_schema(
        df, "id string, n int, kind string, absent date", {"kind": lit("x")}, ["id"]
    )
    assert rows(conformed_df) == [("a", 1, "x", None)]


@pytest.mark.parametrize("bins", [4, [0, 0.1, 0.5, 0.9, 1]])
def test_quantile_bins_match_pandas(spark, bins):
    values = sorted(float(i * i % 37) for i in range(50))
    binned_df = binning.qcut(
        table(spark, "x double", [(v,) for v in values]), "x", bins
    )
    assert rows(binned_df) == list(zip(values, pd.qcut(values, bins, labels=False)))


def test_skewed_values_leave_quantile_bins_empty(spark):
    binned_df = binning.qcut(
        table(spark, "x int", [(1,)] * 8 + [(2,), (None,)]), "x", 4
    )
    assert rows(binned_df.distinct()) == [(None, None), (1, 0), (2, 3)]


def test_equal_width_bins_match_pandas_and_include_empty_bins(spark):
    values = [0.0, 1.0, 2.5, 10.0]
    df = table(spark, "x double", [(v,) for v in [*values, NAN, INF, None]])
    edges = binning.compute_equal_width_edges(df, "x", 4)
    assert edges == list(pd.cut(values, 4, retbins=True)[1])
    stats_df = binning.compute_bin_stats(df, "x", edges, {"top": F.max("x")})
    assert rows(stats_df, "bin", "n_rows", "top") == [
        (0, 3, 2.5),
        (1, 0, None),
        (2, 0, None),
        (3, 1, 10),
    ]
    constant_df = df.where("x = 1")
    assert (
        rows(
            binning.compute_bin_stats(
                constant_df,
                "x",
                binning.compute_equal_width_edges(constant_df, "x", 4),
                {},
            )
        )
        == []
    )


def test_multi_hot_encoding_is_case_sensitive_and_enforces_category_limit(spark):
    df = table(
        spark,
        "id int, tags array<string>",
        [(1, ["b", "B"]), (2, ["a.c"]), (3, []), (4, None)],
    )
    categories = encoding.collect_categories(df, explode("tags"))
    encoded_df = df.select(
        "id",
        encoding.multi_hot_array("tags", categories),
        *encoding.multi_hot("tags", categories, "is_"),
    )
    assert encoded_df.columns[2:] == ["is_B", "is_a.c", "is_b_2"]
    expected = [[1, 0, 1], [0, 1, 0], [0, 0, 0], [0, 0, 0]]
    assert rows(encoded_df) == [
        (i, flags, *flags) for i, flags in enumerate(expected, 1)
    ]
    with pytest.raises(ValueError, match="more than 3"):
        encoding.collect_categories(df, "id", limit=3)


def test_multi_hot_array_supports_high_cardinality(spark):
    names_df = spark.range(10_001).select(
        format_string("name %05d", "id").alias("name")
    )
    flags = encoding.multi_hot_array(
        array("name"), encoding.collect_categories(names_df, "name")
    )
    assert rows(names_df.where("name = 'name 10000'").select(flags)) == [
        ([0] * 10_000 + [1],)
    ]


def test_pivots_infer_labels(spark):
    df = table(
        spark,
        "k int, c string, v int",
        [(1, "b", 1), (1, "B", 2), (2, "all", 3), (2, "x.y", 4), (2, None, 5)],
    )
    counts_df = reshape.crosstab(df, "k", "c", margins=True)
    assert counts_df.columns == [
        "is_margin",
        "k",
        "n_B",
        "n_all_2",
        "n_b_2",
        "n_x.y",
        "n_all",
    ]
    assert rows(counts_df) == [
        (False, "1", 1, 0, 1, 0, 2),
        (False, "2", 0, 1, 0, 1, 3),
        (True, "All", 1, 1, 1, 1, 5),
    ]
    assert rows(reshape.unstack(df, "k", "c", None, "v")) == [
        (1, 2, None, 1, None),
        (2, None, 3, None, 4),
    ]


def test_describe_matches_pandas(spark):
    values = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, None]
    summary = statistics.describe(
        table(spark, "x double", [(v,) for v in values]), [], "x"
    ).first()
    assert tuple(summary) == pytest.approx(tuple(pd.Series(values).describe()))


def test_summary_statistics(repeats):
    aggregations = {"id": ["range", ("twice", lambda column: F.sum(column) * 2)]}
    summary_df = statistics.aggregate_many(
        repeats, upper("k1").alias("k"), aggregations, size="n"
    )
    assert rows(summary_df, "k", "n", "id_range", "id_twice") == [
        ("ONE", 3, 2, 6),
        ("TWO", 4, 3, 36),
    ]
    assert statistics.aggregate_numeric(repeats, "k2", ["max"]).columns == [
        "k2",
        "id_max",
    ]
    assert rows(statistics.value_counts(repeats, "k2")) == [
        (1, 1, 2),
        (2, 3, 2),
        (3, 2, 1),
    ]
    assert rows(statistics.profile(repeats))[2] == ("k2", 2, "int", 5, 2, 3)
