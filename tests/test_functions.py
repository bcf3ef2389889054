"""Tests for column functions, using Python equivalents as a reference where available. Email addresses are fake."""

import json
import math
import re
from datetime import date, datetime, timezone
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros

from tallymill.functions import (
    aggregates,
    dates,
    numbers,
    patterns,
    recode,
    text,
    vectors,
)
from tallymill.functions.json import format_json, json_integer, json_number, parse_json
from tests.helpers import INF, NAN, table


@pytest.fixture
def each(spark):
    """Return a helper that loads values into column ``x`` and evaluates an expression on each row."""

    def evaluate(data_type, values, expression):
        return (
            table(spark, f"x {data_type}", [(v,) for v in values])
            .select(expression)
            .toArrow()[0]
            .to_pylist()
        )

    return evaluate


def test_invalid_numbers_become_null(each):
    values = [1.5, -2.0, 0.0, NAN, INF, -INF, None]
    assert each("double", values, numbers.finite_or_null("x")) == [
        1.5,
        -2.0,
        0.0,
        None,
        None,
        None,
        None,
    ]
    assert each("double", values, numbers.nan_to_null("x")) == [
        1.5,
        -2.0,
        0.0,
        None,
        INF,
        -INF,
        None,
    ]
    assert each("double", values, numbers.positive_or_null("x")) == [
        1.5,
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_range_bounds_are_inclusive_and_clipping_preserves_sign(each):
    assert each(
        "double",
        [399, 400, 5000, 5001, NAN],
        numbers.null_if_out_of_range("x", 400, 5000),
    ) == [
        None,
        400,
        5000,
        None,
        None,
    ]
    assert each("double", [-7, -3, 0.5, 4, None], numbers.clip_values("x", 3)) == [
        -3,
        -3,
        0.5,
        3,
        None,
    ]
    assert each("double", [-7, 3, None], numbers.any_abs_exceeds(["x", lit(1)], 3)) == [
        True,
        False,
        False,
    ]


def test_modf_and_elementary_functions(each):
    values = [2.75, -2.75, 0.0, 1e18]
    assert each("double", values, F.array(*numbers.modf("x"))) == [
        list(math.modf(v)) for v in values
    ]
    math_cols = numbers.math_columns("x")
    assert each("double", [4, -4, NAN], math_cols["sqrt"]) == [2, None, None]
    assert each("double", [0, 1000], math_cols["exp"]) == [1, None]
    assert each("double", [1.2, -1.2, 1e30], math_cols["ceil"]) == [2, -1, 1e30]


def test_row_aggregates_skip_nulls_but_pairwise_max_does_not(each):
    pairs = [[1.0, 4.0], [None, 4.0], [None, None]]
    columns = [col("x")[0], col("x")[1]]
    assert each("array<double>", pairs, numbers.row_sum(columns)) == [5, 4, None]
    assert each("array<double>", pairs, numbers.row_mean(columns)) == [2.5, 4, None]
    assert each("array<double>", pairs, numbers.row_non_null_count(columns)) == [
        2,
        1,
        0,
    ]
    assert each("array<double>", pairs, numbers.pairwise_max(*columns)) == [
        4,
        None,
        None,
    ]


def test_map_and_replace_handle_unmapped_values(each):
    mapping = {"a": "b", "b": None, None: "none"}
    assert each("string", ["a", "b", "c", None], recode.map_values("x", mapping)) == [
        "b",
        None,
        None,
        "none",
    ]
    assert each("string", ["a", "b", "c"], recode.replace_values("x", mapping)) == [
        "b",
        None,
        "c",
    ]
    assert each("string", ["a"], recode.replace_values("x", {})) == ["a"]
    with pytest.raises(Exception, match="no mapping for 'c'"):
        each("string", ["a", "c"], recode.map_values("x", mapping, on_miss="error"))


def test_fill_constant_by_group(each):
    null_col = lit(None).cast("int")
    assert each(
        "string", ["east", "west"], recode.fill_constant(null_col, {"east": 5}, by="x")
    ) == [5, None]


def test_cut_supports_left_and_right_closed_bins(each):
    ages = [18, 19, 25, 26, 100, 101, NAN, None]
    edges = [18, 25, 35, 100]
    assert each("double", ages, recode.cut("x", edges)) == [
        None,
        0,
        0,
        1,
        2,
        None,
        None,
        None,
    ]
    assert each("double", ages, recode.cut("x", edges, right=False)) == [
        0,
        0,
        1,
        1,
        None,
        None,
        None,
        None,
    ]
    assert each(
        "double", [30], recode.cut("x", edges, labels=["young", "adult", "old"])
    ) == ["adult"]
    with pytest.raises(ValueError, match="ascending"):
        recode.cut("x", [2, 1])


def test_split_and_search_operate_on_code_points(each):
    names = ["a,b, \t guido\n", "", "🙂é,,", "plain"]
    assert each("string", names, text.split_literal("x", ",", trim=True)) == [
        [token.strip() for token in name.split(",")] for name in names
    ]
    assert each("string", names, text.find_substring("x", ",")) == [
        name.find(",") for name in names
    ]
    assert each("string", ["a.b|.c"], text.count_substring("x", ".")) == [2]
    assert each("string", ["|a||b"], text.split_literal("x", "|", drop_empty=True)) == [
        ["a", "b"]
    ]
    assert each("string", [" a\x0bb c "], text.words("x")) == [["a", "b c"]]
    assert each("string", ["a", None], text.join_strings(["x", lit("b")], "::")) == [
        "a::b",
        None,
    ]
    with pytest.raises(Exception, match="not found"):
        each("string", names, text.find_substring("x", ":", required=True))


@pytest.mark.parametrize("start, stop", [(0, 2), (1, -1), (-2, None), (3, 1), (-9, 9)])
def test_slice_text_matches_python_slicing(each, start, stop):
    values = ["", "a", "🙂bcdé"]
    assert each("string", values, text.slice_text("x", start, stop)) == [
        v[start:stop] for v in values
    ]


def test_title_case_capitalizes_after_any_non_letter(each):
    values = ["D'ÉZU-BO", "mc2donald\tjr", "", "ЖУК жук", None]
    assert each("string", values, text.title_case("x")) == [
        "D'Ézu-Bo",
        "Mc2Donald\tJr",
        "",
        "Жук Жук",
        None,
    ]


def test_numbers_are_parsed_strictly(each):
    assert each("string", ["-12", "007"], text.parse_integer("x")) == [-12, 7]
    assert not any(
        each(
            "string",
            [" 1", "1\n", "+1", "1.0", "2147483648", "٣"],
            text.parse_integer("x"),
        )
    )
    assert each("string", ["-1.50", "3"], text.parse_number("x")) == [-1.5, 3]
    assert not any(
        each("string", ["1e3", "NaN", "1,5", "2d", "", "."], text.parse_number("x"))
    )


def test_format_money_preserves_precision(each):
    cents = [123450, -5, 0, 2**63 - 1]
    assert each("bigint", cents, text.format_money("x")) == [
        "1234.50",
        "-0.05",
        "0.00",
        "92233720368547758.07",
    ]
    expected_grouped = ["1,234.50", "-0.05", "0.00", "92,233,720,368,547,758.07"]
    assert (
        each("bigint", cents, text.format_money("x", grouping=True)) == expected_grouped
    )


def test_email_search_and_replace_match_python_regex(each):
    rng = np.random.default_rng(1)
    fuzz_inputs = [
        "".join(rng.choice(["ab", "@", ".", "cd", " ", "🙂", "-", "_"], 30))
        for _ in range(300)
    ]
    memos = [
        "zoé🙂 <A+1@X.TEST>; a@b.example@c.de",
        "a@b.co a@b.co",
        "no one@",
        "",
        *fuzz_inputs,
    ]
    expected = [
        [
            {
                "text": m[0],
                **dict(zip(patterns.EMAIL_GROUPS, m.groups())),
                "start": m.start(),
            }
            for m in matches
        ]
        for matches in (re.finditer(patterns.EMAIL_PATTERN, memo) for memo in memos)
    ]
    assert each("string", memos, patterns.find_emails("x")) == expected
    assert each("string", [*memos, None], patterns.has_email("x")) == [
        *map(bool, expected),
        None,
    ]
    expected_replaced = [
        re.sub(patterns.EMAIL_PATTERN, r"\2 <\1>", memo) for memo in memos
    ]
    assert (
        each("string", memos, patterns.replace_emails("x", "$2 <$1>"))
        == expected_replaced
    )


def test_finds_emails_at_end_of_long_text(each):
    memo = "a" * 300_000 + " x@y.zz" * 5_000
    (matches,) = each("string", [memo], patterns.find_emails("x"))
    assert [match["start"] for match in matches] == list(range(300_001, len(memo), 7))


def test_regex_search_and_groups(each):
    values = ["🙂ab12", "7", "none", None]
    first = {"start": 3, "end": 5, "text": "12"}
    second = {"start": 0, "end": 1, "text": "7"}
    assert each("string", values, patterns.regex_search("x", r"\d+")) == [
        first,
        second,
        None,
        None,
    ]
    assert each(
        "string", values, patterns.regex_search("x", r"\d+", anchored=True)
    ) == [None, second, None, None]
    groups = patterns.regex_groups("x", r"([a-z]*)(\d+)", ["word", "digits"])
    assert each("string", values[1:3], groups) == [{"word": "", "digits": "7"}, None]


def test_date_parsing_rejects_invalid_and_malformed_values(each):
    assert each("string", ["29-02-2012"], dates.parse_date("x", "dd-MM-yyyy")) == [
        date(2012, 2, 29)
    ]
    invalid = [
        "29-02-2011",
        "1-02-2011",
        "2011-02-01",
        "01/02/2011",
        "01-02-2011 ",
        "01-02-0000",
        "",
        None,
    ]
    assert not any(each("string", invalid, dates.parse_date("x", "dd-MM-yyyy")))
    invalid = [
        "2017-03-14 24:00:00",
        "2017-03-14 23:59:60",
        "2017-02-30 01:00:00",
        "2017-03-14T01:00:00",
    ]
    assert not any(each("string", invalid, dates.parse_wall_time("x")))


def test_timestamp_functions_ignore_session_time_zone(each):
    instant = datetime(2013, 6, 19, 23, 59, 59, 999999, timezone.utc)
    assert each("timestamp", [instant], dates.to_utc_wall_time("x")) == [
        instant.replace(tzinfo=None)
    ]
    assert each(
        "timestamp", [instant], dates.from_utc_wall_time(dates.to_utc_wall_time("x"))
    ) == [instant]
    assert each(
        "bigint", [1500, 2**62], unix_micros(dates.from_epoch_millis("x"))
    ) == [1_500_000, None]


def test_calendar_functions(each):
    quarter_ends = [date(2009, 3, 31), date(2009, 12, 31), None, None]
    assert each("int", [1, 4, 5, 0], dates.quarter_end(lit(2009), "x")) == quarter_ends
    assert each("date", [date(2012, 1, 1)], dates.week_start("x")) == [
        date(2011, 12, 26)
    ]
    timestamps = ["2017-03-14 05:04:59", "2017-03-14 23:50:00"]
    assert each(
        "string", timestamps, F.array(*dates.time_slot_columns("x").values())
    ) == [
        ["2017-03-14", "05", "00", "2017-03-14 05:00:00"],
        ["2017-03-14", "23", "50", "2017-03-14 23:50:00"],
    ]


def test_parse_json_requires_single_value_matching_schema(each):
    valid = ['{"a": 1, "other": [2]}', ' {\n"a": null}\n', "{}"]
    assert each("string", valid, parse_json("x", "struct<a bigint>")) == [
        {"a": 1},
        {"a": None},
        {"a": None},
    ]
    # Synthetic inputs that are deliberately malformed or do not match the schema.
    invalid = [
        '{"a":1}x',
        '{"a":1}{"a":2}',
        '{"a":1},{}',
        '{"a":"1"}',
        '{"a":1.5}',
        "{'a':1}",
        '{"a":',
        '[{"a":1}]',
    ]
    invalid += [
        '{"a":1},null]} <html>',
        '{"a":1}}} x',
        '{"a":1},"/":null}} x',
        '{}},"items":{"":{"a":1}',
        '{},"k":{}',
    ]
    assert set(
        each(
            "string",
            [*invalid, "null", "7", "", None],
            parse_json("x", "struct<a bigint>"),
        )
    ) == {None}
    assert each(
        "string", ['{"a":1}', "[]"], parse_json("x", "array<struct<a bigint>>")
    ) == [None, []]


def test_variant_fields_are_extracted_without_type_coercion(each):
    docs = [
        f'{{"v": {value}}}'
        for value in ("7", "7.5", "1e2", '"7"', "true", "null", "[7]")
    ]
    value = parse_json("x", "struct<v variant>")["v"]
    assert each("string", docs, json_integer(value)) == [
        7,
        None,
        None,
        None,
        None,
        None,
        None,
    ]
    assert each("string", docs, json_number(value)) == [
        7,
        7.5,
        100,
        None,
        None,
        None,
        None,
    ]


def test_format_json_keeps_or_omits_nulls(each):
    record = struct("x", lit(1).alias("n"))
    assert json.loads(each("string", [None], format_json(record))[0]) == {
        "x": None,
        "n": 1,
    }
    assert json.loads(
        each("string", [None], format_json(record, keep_nulls=False))[0]
    ) == {"n": 1}


def test_array_cumulative_product_and_sum(each):
    matrix = [[0, 1, 2], [3, 4, 5], [], None]
    assert each("array<float>", matrix, vectors.running_product("x")) == [
        [0, 0, 0],
        [3, 12, 60],
        [],
        None,
    ]
    arrays = [list(range(1, size + 1)) for size in range(20)]
    assert each("array<int>", arrays, vectors.cumulative_sum("x")) == [
        list(accumulate(array)) for array in arrays
    ]


def test_vector_validation_dot_product_and_mean(each):
    values = [[1, 2], [1], [1, None], [1, NAN], None]
    assert each("array<float>", values, vectors.is_valid_vector("x", 2)) == [
        True,
        False,
        False,
        False,
        False,
    ]
    assert each("array<float>", values[:2], vectors.dot("x", [10.0, 100.0])) == [
        210,
        None,
    ]
    assert each("array<float>", [[1, 2], []], vectors.vector_mean("x")) == [1.5, None]


def test_softmax_and_cross_entropy_are_numerically_stable(each):
    logits = [[0.0, math.log(3)], [-5000.0, -5000.0], [5000.0, -5000.0]]
    assert np.allclose(
        each("array<double>", logits, vectors.softmax("x")),
        [[0.25, 0.75], [0.5, 0.5], [1, 0]],
    )
    losses = each("array<double>", logits, vectors.cross_entropy("x", lit(1)))
    assert losses == pytest.approx([-math.log(0.75), math.log(2), 10_000])
    assert each("array<double>", logits, vectors.vector_argmax("x")) == [1, 0, 0]


def test_aggregates_use_complete_pairs_and_detect_constant_columns(spark):
    records = [
        (1, 1.0, 2.0, 0.1),
        (2, 4.0, 1.0, 0.1),
        (3, 4.0, 5.0, 0.1),
        (4, None, 9.0, 0.1),
        (5, 1.0, None, 0.1),
    ]
    df = table(spark, "id int, x double, y double, flat double", records).repartition(3)
    result = df.agg(
        aggregates.weighted_mean("x", "y"),
        aggregates.correlation("x", "y"),
        aggregates.variance("x", sample=True),
        aggregates.variance("flat", sample=False),
        aggregates.correlation("x", "flat"),
        aggregates.arg_max("id", "x", "id"),
        aggregates.arg_min("id", "x", "id"),
        aggregates.estimate_distinct_count("x", count_null=True),
    ).first()
    assert result[:3] == pytest.approx(
        (26 / 8, np.corrcoef([1, 4, 4], [2, 1, 5])[0, 1], 3)
    )
    assert result[3:] == (0, None, 2, 1, 3)


def test_distinct_estimate_is_accurate_and_independent_of_duplicates_and_partitioning(
    spark,
):
    df = spark.range(200_000, numPartitions=1)
    estimate = df.agg(aggregates.estimate_distinct_count("id")).first()[0]
    estimate_with_duplicates = (
        df.union(df)
        .repartition(7)
        .agg(aggregates.estimate_distinct_count("id"))
        .first()[0]
    )
    assert estimate == estimate_with_duplicates == pytest.approx(200_000, rel=0.03)
