"""Tests for the access-log jobs and their CLI."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tallymill.cli import main
from tallymill.jobs import traffic
from tallymill.plans import traffic as reports
from tallymill.sources import catalog
from tests.helpers import get_physical_plan, read_records, rows, table

REQUESTS = [
    ("a", 1, "d1"),
    ("a", 1, "d1"),
    ("a", None, "d1"),
    (None, 2, "d1"),
    ("", 3, "d1"),
    ("A", 1, "d2"),
]


@pytest.fixture
def database(spark) -> str:
    name = catalog.create_scratch_database(spark)
    catalog.create_table(spark, f"{name}.log", "host string, city int", ["dt"])
    catalog.write_table(
        table(spark, "host string, city int, dt string", REQUESTS), f"{name}.log"
    )
    return name


def run_host_counts(
    input_table: str, database: str, last_dt: str, output_dt: str
) -> int:
    table_args = [
        "--input-table",
        f"{database}.{input_table}",
        "--output-table",
        f"{database}.counts",
    ]
    return main(
        [
            "host-counts",
            *table_args,
            "--first-dt",
            "d1",
            "--last-dt",
            last_dt,
            "--output-dt",
            output_dt,
        ]
    )


def test_host_counts_overwrites_only_target_partition(spark, database):
    assert [
        run_host_counts("log", database, *days)
        for days in (("d2", "x"), ("d2", "y"), ("d1", "y"))
    ] == [0, 0, 0]
    expected = [("", 2, "x"), ("", 2, "y"), ("A", 1, "x"), ("a", 3, "x"), ("a", 3, "y")]
    assert rows(spark.table(f"{database}.counts")) == expected


def test_host_counts_fails_on_missing_host_column_or_input_table(
    spark, database, caplog
):
    catalog.create_table(spark, f"{database}.hostless", "city int", ["dt"])
    assert run_host_counts("hostless", database, "d2", "x") == 1
    assert "lacks the column(s) host" in caplog.text
    assert run_host_counts("absent", database, "d2", "x") == 1


def test_rerun_after_partial_write_makes_both_tables_consistent(spark, database):
    first_table, second_table = (
        f"{database}.{name}" for name in traffic.TRAFFIC_TABLES
    )
    traffic.write_host_traffic(
        spark, f"{database}.log", "d2", [first_table, second_table]
    )
    traffic.write_host_traffic(spark, f"{database}.log", "d1", [first_table])
    assert (
        main(
            [
                "host-traffic",
                "--dt",
                "d1",
                "--input-table",
                f"{database}.log",
                "--database",
                database,
            ]
        )
        == 0
    )
    expected = [("", 2, 2, "d1"), ("A", 1, 1, "d2"), ("a", 3, 2, "d1")]
    assert rows(spark.table(first_table)) == rows(spark.table(second_table)) == expected


def test_output_schema_mismatch_fails_before_any_write(spark, database):
    catalog.create_table(spark, f"{database}.narrow", "name string, pv bigint", ["dt"])
    with pytest.raises(ValueError, match="citycount"):
        traffic.write_host_traffic(
            spark, f"{database}.log", "d1", [f"{database}.sound", f"{database}.narrow"]
        )
    assert rows(spark.table(f"{database}.sound")) == []


def test_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_physical_plan(reports.top_urls(spark, data_dir))
    assert (
        "PushedFilters: [IsNotNull(url)]" in plan
        and "ReadSchema: struct<url:string>" in plan
    )


@pytest.fixture
def requests_by_host(odd_data_dir) -> dict[str, list[dict]]:
    by_host = defaultdict(list)
    for request in read_records(odd_data_dir, "access_log"):
        by_host[request["host"] or ""].append(request)
    return by_host


def test_approx_host_reach_is_exact_within_sketch_capacity(
    spark, odd_data_dir, requests_by_host
):
    expected = [
        (
            host,
            len(requests),
            len({r["ip"] for r in requests} - {None}),
            len({r["city"] for r in requests}),
        )
        for host, requests in requests_by_host.items()
    ]
    assert rows(reports.approx_host_reach(spark, odd_data_dir)) == sorted(expected)


def test_approx_size_quantiles_are_observed_values_within_rank_tolerance(
    spark, odd_data_dir, requests_by_host
):
    actual = {
        host: stats
        for host, *stats in rows(reports.approx_size_quantiles(spark, odd_data_dir))
    }
    for host, requests in requests_by_host.items():
        if sizes := sorted(
            r["bytes_sent"] for r in requests if r["bytes_sent"] is not None
        ):
            n, *estimates = actual.pop(host)
            assert n == len(sizes) and set(estimates) <= set(sizes)
            for quantile, size in zip((0.5, 0.9, 0.99), estimates):
                tolerance = n / 10_000 + 1
                assert (
                    bisect_left(sizes, size) + 1 - tolerance
                    <= quantile * n
                    <= bisect_right(sizes, size) + tolerance
                )
    assert not actual
