"""Tests for URL rules and the blocklist. All URLs and credentials are synthetic."""

import pytest
from pyspark.sql.functions import format_string

from tallymill.llm.url_filter import (
    HostRule,
    UrlBlocklist,
    canonical_url,
    url_host,
    url_path,
)
from tests.helpers import in_order, get_physical_plan, rows, table
from tests.llm.corpora import with_extra_columns


def urls(spark, values):
    return table(spark, "url string", [(value,) for value in values])


def test_extracts_host_path_and_canonical_url(spark):
    cases = [
        (None, "", "", None),
        ("a.example/x", "", "", None),
        ("file:///x", "", "/x", None),
        ("http://A.example", "a.example", "", "a.example"),
        (
            "https://me@WWW.É.example.:443/X/#f?g",
            "me@www.É.example.:443",
            "/X/",
            "É.example/X",
        ),
        (
            "http://a.example:8080?z=1&utm_source=s&&b=2&ref",
            "a.example:8080",
            "",
            "a.example:8080?b=2&z=1",
        ),
        (
            "http://a.example/go?refer=ftp://b.example/",
            "a.example",
            "/go",
            "a.example/go?refer=ftp://b.example/",
        ),
    ]
    columns = [func("url") for func in (url_host, url_path, canonical_url)]
    assert rows(
        urls(spark, [case[0] for case in cases]).select("url", *columns)
    ) == in_order(cases)


@pytest.mark.parametrize(
    ("max_filter_bytes", "false_positives"),
    [(2**20, range(100)), (64, range(15_000, 18_001))],
)
def test_filter_has_no_false_negatives_and_join_removes_false_positives(
    spark, max_filter_bytes, false_positives
):
    pages = spark.range(20_000).withColumn(
        "url", format_string("http://a.example/%d", "id")
    )
    blocked = pages.filter("id % 10 = 0").select(
        format_string("https://www.A.example/%d/#top", "id").alias("url")
    )
    blocklist = UrlBlocklist(blocked, max_filter_bytes=max_filter_bytes)
    screened = blocklist.screen(
        pages.withColumn("key", canonical_url("url")), "key", "possible"
    )
    assert screened.filter("possible").count() - 2_000 in false_positives
    flagged = blocklist.mark(pages)
    assert rows(flagged, "id", "listed") == [(i, i % 10 == 0) for i in range(20_000)]
    assert "ShuffledHashJoin" in get_physical_plan(flagged)


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    rules = [
        HostRule("allow", "test"),
        HostRule("block", "a.test", "/en/"),
        HostRule("allow", "ok.a.test", "/en/"),
    ]
    long_url = "http://b.example/" + "x" * 100_000
    cases = [
        ("http://a.test/en/1", "a.test/en/", "block"),
        ("http://m.A.test/en/1", "a.test/en/", "block"),
        ("http://x.ok.a.test/en/1", "ok.a.test/en/", "allow"),
        ("http://nota.test/en/1", "test/", "allow"),
        ("http://a.test/listed", "test/", "allow"),
        ("http://a.test", None, "allow"),
        *[(long_url, None, "block")] * 2,
        (None, None, "allow"),
        ("", None, "allow"),
    ]
    blocked = with_extra_columns(
        urls(spark, ["http://a.test/listed", long_url, long_url, None, ""]), "canonical"
    )
    extras = ["_canonical", "_possible", "_block", "_words", "_match", "block"]
    pages = with_extra_columns(
        urls(spark, [case[0] for case in cases]), *extras, "host", "listed", "verdict"
    )
    classified = UrlBlocklist(blocked).judge(pages, rules)
    assert rows(classified, "url", "rule", "verdict", *extras) == in_order(
        (*case, *extras) for case in cases
    )


def test_handles_empty_blocklist_and_empty_input(spark):
    blocklist = UrlBlocklist(urls(spark, []))
    assert rows(blocklist.judge(urls(spark, ["http://a.example/"])), "verdict") == [
        ("allow",)
    ]
    assert rows(blocklist.judge(urls(spark, []))) == []
