"""Tests for user-defined value, row and group callbacks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallymill.operators import callbacks
from tallymill.plans import outlets, traffic
from tests.helpers import rows, table, write_table


@pytest.fixture
def words(spark):
    return table(
        spark, "k int, word string", [(1, "ab"), (1, "b"), (2, None), (None, "")]
    ).repartition(2)


def test_map_value_skips_callback_for_nulls(words):
    lengths = words.select(callbacks.map_value("word", len, "int"))
    assert rows(lengths) == [(None,), (0,), (1,), (2,)]


def test_flat_map_rows_emits_zero_or_more_rows_per_input(words):
    def explode_letters(row):
        return ({"k": row["k"], "letter": letter} for letter in row["word"] or "")

    assert rows(
        callbacks.flat_map_rows(words, explode_letters, "k int, letter string")
    ) == [(1, "a"), (1, "b"), (1, "b")]


def test_setup_state_can_be_flushed_by_cleanup(words):
    def count_letters(row, counts):
        counts.update(row["word"] or "")
        return ()

    def flush(counts):
        return ({"letter": letter, "n": n} for letter, n in counts.items())

    partial_counts = callbacks.flat_map_rows(
        words, count_letters, "letter string, n int", setup=Counter, cleanup=flush
    )
    assert rows(partial_counts.groupBy("letter").sum("n")) == [("a", 1), ("b", 2)]


def test_cleanup_runs_after_an_error(words, tmp_path):
    marker = tmp_path / "cleaned"
    failing_df = callbacks.flat_map_rows(
        words, lambda row: [1 / 0], "k int", cleanup=lambda _: marker.touch()
    )
    with pytest.raises(Exception, match="ZeroDivisionError"):
        failing_df.collect()
    assert marker.exists()


def test_group_callbacks_receive_full_groups_and_extra_arguments(words):
    def add_group_size(group, factor, offset):
        return group.assign(size=len(group) * factor + offset)[["word", "size"]]

    result = callbacks.apply_groups(
        words, "k", add_group_size, "word string, size int", 10, offset=1
    )
    assert rows(result) == [(None, 11), ("", 11), ("ab", 21), ("b", 21)]
    assert rows(callbacks.aggregate_groups(words, "k", {"n": (len, "int")})) == [
        (None, 1),
        (1, 2),
        (2, 1),
    ]


def test_combiner_is_applied_to_small_and_large_groups(spark):
    df = spark.range(90_000).selectExpr(
        "IF(id < 4, NULL, id DIV 89990) AS k", "1 AS n", "false AS combined"
    )
    combined_df = callbacks.combine_groups(
        df, "k", lambda chunk: chunk.head(1).assign(n=len(chunk), combined=True)
    )
    assert rows(combined_df.groupBy("k", "combined").sum("n")) == [
        (None, True, 4),
        (0, True, 89_986),
        (1, True, 10),
    ]
    assert combined_df.agg(F.max("n")).first()[0] < 15_000
    assert combined_df.count() < 100


def test_group_report_passes_full_group_to_callback_for_hot_key(
    spark, tmp_path, monkeypatch
):
    days = [(i, int(i < 50_000), 500.0, 1.0) for i in range(50_001)]
    schema = "report_id long, outlet_id long, sold double, energy_in double"
    data_dir = write_table(tmp_path, "outlet_days", schema, days)
    monkeypatch.setattr(outlets, "_sales_range", lambda group: float(len(group)))
    group_sizes = outlets.custom_group_callbacks(spark, data_dir, n=1)
    assert rows(group_sizes, "outlet_id", "sold_range") == [(0, 1), (1, 50_000)]


def test_row_report_passes_every_row_to_mapper(spark, tmp_path, monkeypatch):
    log = [("d", "a", "/?x=1"), ("d", "b", "/plain"), ("d", "c", None)]
    data_dir = write_table(
        tmp_path, "access_log", "dt string, host string, url string", log
    )
    assert rows(traffic.custom_row_mappers(spark, data_dir)) == [
        ("d", "a", 0, "x", "1")
    ]
    monkeypatch.setattr(traffic, "_query_parameters", lambda request: [request])
    assert rows(traffic.custom_row_mappers(spark, data_dir), "site") == [
        ("a",),
        ("b",),
        ("c",),
    ]
