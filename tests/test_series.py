"""Test indicators and interpolation against reference implementations, for daily and block-partitioned series."""

import math
from fractions import Fraction
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallymill.operators import indicators
from tallymill.operators.interpolation import interpolate_lagrange
from tallymill.operators.series import DailySeries, Series
from tallymill.plans import outlets, prices, prices_sql
from tests.helpers import read_records, rows, run_sql, table

_rng = np.random.default_rng(3)
CLOSES = {
    "long": np.round(50 + _rng.normal(size=60).cumsum(), 2),
    "flat": np.full(25, 0.1),
    "jump": np.array([7.1, 7.1, 7.1, 7.1, 9.3, 9.3, 7.1]),
    "single": np.array([4.0]),
}
SPREADS = {
    symbol: _rng.uniform(0, 0.05, len(closes)) for symbol, closes in CLOSES.items()
}


@pytest.fixture(
    params=[DailySeries(["symbol"], ["day"]), Series(["symbol"], ["day"], 3)],
    ids=["daily", "blocks"],
)
def series(request, as_if_large):
    return request.param


@pytest.fixture
def bars(spark):
    records = [
        (symbol, day, close + spread, close - spread, close)
        for symbol, closes in CLOSES.items()
        for day, (close, spread) in enumerate(zip(closes, SPREADS[symbol]))
    ]
    return table(
        spark,
        "symbol string, day int, high_px double, low_px double, close_px double",
        records,
    )


def collect_by_symbol(df, *columns, time="day") -> dict[str, np.ndarray]:
    sorted_rows = rows(df, "symbol", time, *columns)
    return {
        symbol: np.array([row[2:] for row in group])
        for symbol, group in groupby(sorted_rows, lambda r: r[0])
    }


def test_moving_averages_match_convolution(bars, series):
    def build_averages(window):
        return {
            "simple": indicators.sma("close_px", window, 5),
            "newest": indicators.exp_weighted_ma("close_px", window, 5),
            "oldest": indicators.exp_weighted_ma(
                "close_px", window, 5, heaviest="oldest"
            ),
        }

    actual = collect_by_symbol(
        indicators.with_rolling_columns(bars, series, 5, build_averages),
        "simple",
        "newest",
        "oldest",
    )
    exp_weights = np.exp([-1, -0.75, -0.5, -0.25, 0])
    assert set(actual) == {"long", "flat", "jump"}
    for symbol, values in actual.items():
        expected = [
            np.correlate(CLOSES[symbol], w / w.sum())
            for w in (np.ones(5), exp_weights, exp_weights[::-1])
        ]
        np.testing.assert_allclose(values.T, expected)


def test_bollinger_inside_flag_matches_exact_arithmetic(bars, series):
    bands_df = indicators.with_bollinger_bands(bars, series, "close_px")
    for symbol, values in collect_by_symbol(
        bands_df, "upper_band", "inside", "inside_share"
    ).items():
        windows = np.lib.stride_tricks.sliding_window_view(CLOSES[symbol], 5)
        deviations = [
            [Fraction(x) - sum(map(Fraction, window)) / 5 for x in window]
            for window in windows
        ]
        inside = [d[-1] ** 2 < 4 * sum(x * x for x in d) / 5 for d in deviations]
        np.testing.assert_allclose(
            values[:, 0], windows.mean(axis=1) + 2 * windows.std(axis=1)
        )
        assert list(values[:, 1]) == inside
        np.testing.assert_allclose(values[:, 2], np.mean(inside))


def compute_forward_upper_band(closes: np.ndarray) -> np.ndarray:
    windows = np.lib.stride_tricks.sliding_window_view(closes, 5)
    forward_stddevs = np.r_[
        windows[5:].std(axis=1), np.full(min(len(windows), 5), np.nan)
    ]
    return windows.mean(axis=1) + 2 * forward_stddevs


def test_forward_bands(bars, series):
    bands_df = indicators.with_bollinger_bands(
        bars, series, "close_px", alignment="forward"
    )
    for symbol, values in collect_by_symbol(bands_df, "upper_band").items():
        np.testing.assert_allclose(
            values[:, 0].astype(float), compute_forward_upper_band(CLOSES[symbol])
        )


@pytest.mark.parametrize("gaps_down", [True, False])
def test_average_true_range_matches_recurrence(bars, gaps_down):
    atr_df = indicators.average_true_range(
        bars, Series(["symbol"], ["day"]), 7, gaps_down=gaps_down
    )
    actual = collect_by_symbol(atr_df, "true_range", "atr")
    assert set(actual) == {"long", "flat"}
    price_changes = np.diff(CLOSES["long"])[-7:]
    spreads = SPREADS["long"][-7:]
    true_ranges = np.maximum(
        2 * spreads, spreads + (np.abs(price_changes) if gaps_down else price_changes)
    )
    expected_atr = [true_ranges.mean()]
    for value in true_ranges[1:]:
        expected_atr.append(expected_atr[-1] + (value - expected_atr[-1]) / 7)
    np.testing.assert_allclose(actual["long"].T, [true_ranges, expected_atr])


def test_volatility(bars, series):
    actual = {
        row.symbol: row
        for row in indicators.compute_volatility(bars, series, "close_px").collect()
    }
    log_returns = np.diff(np.log(CLOSES["long"]))
    assert actual["long"].annual == pytest.approx(
        log_returns.std() / log_returns.mean() * math.sqrt(252)
    )
    assert actual["long"].tail_return == pytest.approx(
        np.sort(np.expm1(log_returns))[59 // 20]
    )
    assert (
        actual["flat"].conventional,
        actual["flat"].annual,
        actual["jump"].monthly,
    ) == (0, None, None)
    assert "single" not in actual


def test_trend_channel_matches_polyfit(bars, series):
    actual = {
        row.symbol: row for row in indicators.trend_channel(bars, series).collect()
    }
    assert set(actual) == {"long", "flat", "jump"}
    for symbol, row in actual.items():
        closes, days = CLOSES[symbol], np.arange(len(CLOSES[symbol]))
        low, high = (
            np.poly1d(np.polyfit(days, closes + factor * SPREADS[symbol], 1))
            for factor in (-2, 2)
        )
        inside_share = np.mean((low(days) < closes) & (closes < high(days)))
        assert row[1:] == pytest.approx(
            (len(days), low(0), low(len(days)), high(0), high(len(days)), inside_share)
        )


def test_first_passage(spark, series):
    steps_df = table(
        spark,
        "symbol string, day int, step int",
        [("a", *s) for s in enumerate([1, -1, -1, -1, 1] * 3)],
    )
    result_df = indicators.first_passage(steps_df, series, "step", levels=(2, 4, 5))
    assert rows(result_df) == [("a", -4, 1, 3, 13, None)]


def interpolate_gaps_exactly(values: list, radius: int = 5) -> list:
    """Fill gaps in order using Neville's algorithm in rational arithmetic. Gaps with no known neighbors become NaN."""
    filled = [None if value is None else Fraction(value) for value in values]
    for gap in (index for index, value in enumerate(values) if value is None):
        window = range(max(gap - radius, 0), min(gap + radius + 1, len(values)))
        xs = [x for x in window if filled[x] is not None]
        ys = [filled[x] for x in xs]
        for degree in range(1, len(xs)):
            ys = [
                ((gap - b) * y + (a - gap) * z) / (a - b)
                for a, b, y, z in zip(xs, xs[degree:], ys, ys[1:])
            ]
        filled[gap] = ys[0] if ys else None
    return [math.nan if value is None else float(value) for value in filled]


def test_interpolates_isolated_leading_and_long_gaps(spark, series):
    cases = {
        "scattered": [
            None if i % 4 == 1 or i in (20, 21, 22, 39) else 1000.1 + i * i % 23
            for i in range(40)
        ],
        "far apart": [None if i % 13 == 6 else 500.0 + i**3 % 101 for i in range(40)],
        "leading": [None] * 8 + [3.5, 4.25],
        "long run": [401.3, 977.7, 512.9, 800.1, 650.3] + [None] * 90,
        "empty": [None] * 3,
    }
    records = [
        (name, day, value)
        for name, values in cases.items()
        for day, value in enumerate(values)
    ]
    filled_df = interpolate_lagrange(
        table(spark, "symbol string, day int, x double", records), series, "x"
    )
    actual = collect_by_symbol(filled_df, "x", "was_gap")
    for name, values in cases.items():
        np.testing.assert_allclose(
            actual[name][:, 0].astype(float),
            interpolate_gaps_exactly(values),
            rtol=1e-14,
        )
        assert list(actual[name][:, 1]) == [value is None for value in values]


def test_sales_gap_report_matches_exact_interpolation(spark, odd_data_dir):
    reports = sorted(
        read_records(odd_data_dir, "outlet_days"),
        key=lambda report: report["report_id"],
    )
    latest_sales = {(r["outlet_id"], r["report_date"]): r["sold"] for r in reports}
    expected = []
    for _, outlet_days in groupby(
        sorted(latest_sales), key=lambda outlet_day: outlet_day[0]
    ):
        sales = [latest_sales[outlet_day] for outlet_day in outlet_days]
        expected += interpolate_gaps_exactly(
            [
                sold if sold is not None and 400 <= sold <= 5000 else None
                for sold in sales
            ]
        )
    actual = rows(outlets.sales_gap_interpolation(spark, odd_data_dir))
    assert [row[:2] for row in actual] == sorted(latest_sales)
    np.testing.assert_allclose(
        np.array([row[2] for row in actual], float), expected, rtol=1e-12
    )


@pytest.fixture
def delivered_closes(data_dir) -> dict[str, np.ndarray]:
    sql = f"SELECT symbol, list(close_px ORDER BY trade_date) AS closes FROM ({prices_sql.BARS}) GROUP BY 1"
    return {
        row["symbol"]: np.array(row["closes"])
        for row in run_sql(data_dir, sql).to_pylist()
    }


def test_forecast_report_matches_least_squares(
    spark, data_dir, delivered_closes, tmp_path
):
    forecasts = {
        row.symbol: row
        for row in prices.lag_model_forecast(
            spark, data_dir, 5, str(tmp_path)
        ).collect()
    }
    models = {
        row["symbol"]: row["coefficients"]
        for row in read_records(str(tmp_path), "lag_models")
    }
    assert set(forecasts) == {
        symbol for symbol, closes in delivered_closes.items() if len(closes) >= 10
    }
    for symbol, row in forecasts.items():
        last_closes = delivered_closes[symbol][-10:]
        weights, _, rank, _ = np.linalg.lstsq(
            [last_closes[i : i + 5] for i in range(5)], last_closes[5:], rcond=1e-10
        )
        assert row[1:] == pytest.approx(
            (rank, weights @ last_closes[5:], weights @ last_closes[:4:-1]), rel=1e-8
        )
        assert models[symbol] == pytest.approx(weights, abs=1e-7)


def test_constant_series_has_constant_forecast(bars):
    result_df = indicators.lag_forecast(
        bars.filter(col("symbol") == "flat"), Series(["symbol"], ["day"]), "close_px"
    )
    assert result_df.select(
        "matrix_rank", "forecast", "forecast_reversed"
    ).first() == pytest.approx((1, 0.1, 0.1))


def test_forward_band_report(spark, data_dir, delivered_closes):
    actual = collect_by_symbol(
        prices.forward_bollinger_bands(spark, data_dir), "upper_band", time="trade_date"
    )
    assert set(actual) == {
        symbol for symbol, closes in delivered_closes.items() if len(closes) >= 5
    }
    for symbol, values in actual.items():
        np.testing.assert_allclose(
            values[:, 0].astype(float),
            compute_forward_upper_band(delivered_closes[symbol]),
        )
