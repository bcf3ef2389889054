"""Test reports on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from tallymill.jobs.prices import DELIVERY_SCHEMA
from tallymill.jobs.shop import REQUEST_SCHEMA
from tallymill.plans import foods, gifts, matrices, outlets, prices, traffic
from tests.helpers import NAN, rows, write_table

NOON = datetime(2013, 6, 24, 12, tzinfo=timezone.utc)
NEXT_DAY_NOON = NOON + timedelta(days=1)


def test_traffic_reports(spark, tmp_path):
    schema = "host string, city int, ts timestamp, url string, http_status int, bytes_sent long, dt string"
    log_records = [
        ("a", 1, NOON, "/s/p7.html", 200, 10, "2013-06-24"),
        ("a", 2, NOON, "/s/p7.html", 304, None, "2013-06-24"),
        ("a", 2, NEXT_DAY_NOON, "/s/p7.html", 200, 4, "2013-06-25"),
        ("b", 1, NEXT_DAY_NOON, "/", 500, 1, "2013-06-25"),
    ]
    data_dir = write_table(tmp_path, "access_log", schema, log_records)
    assert rows(traffic.host_period_comparison(spark, data_dir)) == [
        ("a", 2, 2, 1, 1),
        ("b", None, None, 1, 1),
    ]
    trend = rows(
        traffic.host_load_trend(spark, data_dir),
        "name",
        "total_bytes",
        "peak_bytes",
        "recent_mean",
    )
    assert trend == [("a", 10, 10, 10), ("a", 14, 10, 7), ("b", 1, 1, 1)]
    outcomes = rows(
        traffic.traffic_by_outcome(spark, data_dir),
        "outcome",
        "n_requests",
        "bytes_sum",
    )
    assert outcomes == [
        ("cached", 1, 0),
        ("other", 1, 1),
        ("served", 1, 4),
        ("served", 1, 10),
    ]
    ranks = rows(traffic.url_frequency_ranks(spark, data_dir), "rank", "url", "hits")
    assert ranks == [(1, "/s/p7.html", 3), (2, "/", 1)]
    length_stats = rows(
        traffic.url_length_profile(spark, data_dir),
        "url_length",
        "failed_n_true",
        "bytes_sent_mean",
    )
    assert length_stats == [(1, 1, 1), (10, 0, 7)]
    url_parts = rows(
        traffic.page_address_parts(spark, data_dir),
        "address",
        "section",
        "page",
        "first_number",
        "terms",
    )
    assert url_parts == [("a/s/p7.html", "s", "p7", "7", ["s", "p7", "html"])]


def test_outlet_reports_treat_sentinel_values_as_missing(spark, tmp_path):
    schema = """report_id long, outlet_id long, district string, report_date date,
                sold double, energy_in double, energy_out double"""
    readings = [
        (1, 1000, 100, 30),
        (2, 2000, 200, 10),
        (3, 3000, -999, -1000),
        (4, 9000, 300, NAN),
        (4, 50, -999, 20),
    ]
    reports = [
        (i, 7, "North", date(2015, 1, day), *measures)
        for i, (day, *measures) in enumerate(readings)
    ]
    data_dir = write_table(tmp_path, "outlet_days", schema, reports)
    measures_df = outlets.district_measures(spark, data_dir)
    assert rows(
        measures_df, "sold_mean", "sold_var", "energy_in_mean", "energy_out_var"
    ) == [(2000, 10**6, 200, 100)]
    correlations = (
        outlets.district_sales_correlation(spark, data_dir)
        .select("energy_in", "energy_out")
        .first()
    )
    assert tuple(correlations) == pytest.approx((1, -1))
    features = rows(
        outlets.sales_features(spark, data_dir),
        "report_id",
        "sold_square",
        "energy_mean",
    )
    assert features == [
        (0, 1, 65),
        (1, 4, 105),
        (2, 9, None),
        (3, None, 300),
        (4, None, 20),
    ]
    assert rows(outlets.sales_energy_grid(spark, data_dir).filter("n_reports > 0")) == [
        (1000, 0, 1),
        (2000, 250, 1),
    ]
    assert rows(outlets.outlet_extreme_days(spark, data_dir)) == [
        (7, date(2015, 1, 3), 3000, date(2015, 1, 1), 1000)
    ]
    filled_df = outlets.outlet_first_reports(spark, data_dir).filter("report_id = 3")
    assert rows(filled_df, "sold", "energy_in", "energy_out") == [(9000, 300, 20)]


def test_forward_bands_on_linear_uptrend(spark, tmp_path):
    bars = [
        (day, "A", f"{day:02}-01-2011", day, day, day, day, 1) for day in range(1, 13)
    ]
    bands_df = prices.forward_bollinger_bands(
        spark, write_table(tmp_path, "daily_bars", DELIVERY_SCHEMA, bars)
    )
    complete_rows = [
        (middle, pytest.approx(middle + 2 * math.sqrt(2)), True) for middle in (3, 4, 5)
    ]
    assert rows(bands_df, "middle", "upper_band", "inside") == complete_rows + [
        (middle, None, None) for middle in range(6, 11)
    ]


def test_contribution_reports(spark, tmp_path):
    schema = """contribution_id long, cand_nm string, contbr_employer string,
                contb_receipt_amt decimal(12,2), contb_receipt_dt date"""
    contributions = [
        (0, "all", "X", 40),
        (1, "all", "X", 30),
        (2, "all", "", 20),
        (3, "All", "X", 10),
    ]
    records = [
        (*contribution[:3], Decimal(contribution[3]), date(2012, 1, 1))
        for contribution in contributions
    ]
    data_dir = write_table(tmp_path, "contributions", schema, records)
    slices_df = gifts.contribution_slices(spark, data_dir, n=1)
    assert rows(slices_df, "slice", "contribution_id") == [
        ("head", 0),
        ("middle", 2),
        ("tail", 3),
    ]
    assert rows(gifts.candidate_tail_amounts(spark, data_dir)) == [
        ("All", 1, 10, 10),
        ("all", 3, 20, 40),
    ]
    cells = {
        row[:2]: row[2:]
        for row in rows(gifts.employer_candidate_pivot(spark, data_dir))
    }
    assert len(cells) == 9
    assert [
        cells[key] for key in [(None, None), (None, "all"), ("X", None), ("", "All")]
    ] == [
        (100, 4),
        (90, 3),
        (80, 3),
        (0, 0),
    ]


def test_food_load_audit(spark, tmp_path):
    docs = [
        '{"id": 1, "nutrients": [{"value": 2}, {"value": 2}, {"value": 3}]}',
        '{"id": 2',
        '{"id": 3}',
    ]
    data_dir = write_table(
        tmp_path, "food_docs", "doc_no long, doc string", enumerate(docs)
    )
    assert rows(foods.food_load_audit(spark, data_dir)) == [(3, 1, 1)]


def test_book_reports(spark, tmp_path):
    pairs = [(1, 2, 0.5), (1, 2, 0.125), (1, 3, 0.25), (3, 2, 1.0), (2, 1, NAN)]
    data_dir = write_table(
        tmp_path,
        "book_similarities",
        "book_id1 long, book_id2 long, sim_score double",
        pairs,
    )
    assert rows(matrices.book_similarity_totals(spark, data_dir)) == [
        (1, 0.75),
        (2, 1.5),
        (3, 1.25),
    ]
    assert rows(matrices.book_neighbor_popularity(spark, data_dir)) == [
        (1, 0.5 * 1.5 + 0.25 * 0.25),
        (3, 1.5),
    ]
