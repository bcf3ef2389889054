"""Returns, moving averages, bands, trends and forecasts across multiple time series.

Values must be non-null and finite. Operators on price bars expect ``high_px``, ``low_px`` and ``close_px``.
"""

import math
import operator
from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction
from functools import reduce
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    desc,
    expr,
    first,
    greatest,
    isnotnull,
    lit,
    log,
    max_by,
    min_by,
    regr_intercept,
    regr_slope,
    reverse,
    size,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tallymill.columns import ColumnOrName
from tallymill.functions.aggregates import deviation
from tallymill.operators.ordering import collect_top_n, top_n
from tallymill.operators.series import Series, WindowColumns
from tallymill.tensors import from_matrix, to_matrix

TRADING_DAYS_PER_YEAR = 252


def with_lag(
    df: DataFrame, series: Series, column: str, name: str = "previous"
) -> DataFrame:
    """Add the previous row's value and drop the first row of each series, where the lag is null."""
    lagged_df = series.framed(
        df, lambda window: {name: F.lag(column).over(window)}, before=1
    )
    return lagged_df.filter(isnotnull(name))


def with_returns(df: DataFrame, series: Series, column: str) -> DataFrame:
    """Add ``previous``, ``simple_return`` and ``log_return``, dropping the first row of each series."""
    value, previous = col(column), col("previous")
    return with_lag(df, series, column).withColumns(
        {
            "simple_return": try_divide(value - previous, previous),
            "log_return": log(try_divide(value, previous)),
        }
    )


def compute_volatility(
    df: DataFrame, series: Series, column: str, tail_prob: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Compute return volatility statistics for each series.

    ``conventional`` is the annualized population standard deviation of log returns. ``annual`` and
    ``monthly`` are normalized by the mean log return, so they take its sign. ``tail_return`` is the simple
    return at zero-based index floor(``tail_prob`` * n) in ascending order.
    """
    series_by_return = replace(series, order=["simple_return", *series.order])
    ranked_df = series_by_return.numbered(
        with_returns(df, series, column), "_place", "_length"
    )
    is_tail_quantile = expr(
        f"_place = _length * {tail_prob.numerator} DIV {tail_prob.denominator}"
    )
    sort_key = struct(*series.order)
    # Log returns sum to log(last / first), which is exactly 0 when the two values are equal.
    mean_log_return = log(
        try_divide(max_by(column, sort_key), min_by("previous", sort_key))
    ) / count("*")
    annualized_stddev = deviation("log_return", sample=False) * math.sqrt(
        TRADING_DAYS_PER_YEAR
    )
    normalized_volatility = try_divide(annualized_stddev, mean_log_return)
    return ranked_df.groupBy(*series.by).agg(
        count("*").alias("n_returns"),
        deviation("simple_return", sample=False).alias("return_std"),
        annualized_stddev.alias("conventional"),
        normalized_volatility.alias("annual"),
        (normalized_volatility * math.sqrt(1 / 12)).alias("monthly"),
        F.max(when(is_tail_quantile, col("simple_return"))).alias("tail_return"),
    )


def with_rolling_columns(
    df: DataFrame, series: Series, n: int, columns: WindowColumns
) -> DataFrame:
    """Add columns computed over a trailing ``n``-row window, dropping rows with an incomplete window."""
    if n < 1:
        raise ValueError("a window has at least one row")

    def with_full_window_flag(window: WindowSpec) -> dict[str, Column]:
        return {**columns(window), "_is_full": F.lag(lit(True), n - 1).over(window)}

    return (
        series.framed(df, with_full_window_flag, before=n - 1)
        .filter("_is_full")
        .drop("_is_full")
    )


def sma(column: ColumnOrName, window: WindowSpec, n: int) -> Column:
    """Return the simple moving average, for use in :func:`with_rolling_columns`."""
    return avg(column).over(window.rowsBetween(1 - n, 0))


def exp_weighted_ma(
    column: ColumnOrName,
    window: WindowSpec,
    n: int,
    heaviest: Literal["newest", "oldest"] = "newest",
) -> Column:
    """Return a moving average with weights decaying exponentially from 1 to 1/e, for :func:`with_rolling_columns`."""
    weights = np.exp(
        np.linspace(0, -1, n) if heaviest == "newest" else np.linspace(-1, 0, n)
    )
    norm_weights = (weights / weights.sum()).tolist()
    return reduce(
        operator.add,
        [
            F.lag(column, lag).over(window) * weight
            for lag, weight in enumerate(norm_weights)
        ],
    )


def with_bollinger_bands(
    df: DataFrame,
    series: Series,
    column: str,
    n: int = 5,
    num_std: float = 2,
    alignment: Literal["trailing", "forward"] = "trailing",
) -> DataFrame:
    """Add bands ``num_std`` standard deviations around the moving average and flag values strictly ``inside``.

    By default the standard deviation uses the same trailing window. The ``forward`` alignment is for
    historical analysis: it uses the standard deviation of the *next* n values. Rows with fewer than n
    following rows then have null bands and are excluded from ``inside_share``.
    """
    if n < 2:
        raise ValueError("bands need a window of at least two rows")
    value = col(column)

    def build_window_stats(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(1 - n, -1)
        return {
            "middle": sma(value, window, n),
            "_spread": stddev_pop(value).over(window.rowsBetween(1 - n, 0)),
            "_earlier_vary": F.max(value).over(preceding_window)
            > F.min(value).over(preceding_window),
        }

    if alignment == "forward":
        stats_df = with_rolling_columns(
            _with_forward_stddev(df, series, value, n), series, n, build_window_stats
        )
        stats_df = stats_df.drop("_spread").withColumnRenamed(
            "_spread_ahead", "_spread"
        )
    else:
        stats_df = with_rolling_columns(df, series, n, build_window_stats)
    upper = col("middle") + num_std * col("_spread")
    lower = col("middle") - num_std * col("_spread")
    # A value is at most sqrt(n - 1) standard deviations from its window's mean, and reaches that bound only if
    # all other values are equal. Checking that condition is exact, unlike comparing doubles at the boundary.
    is_boundary_case = alignment == "trailing" and num_std**2 == n - 1
    is_inside = (
        col("_earlier_vary") if is_boundary_case else (lower < value) & (value < upper)
    )
    bands_df = stats_df.withColumns(
        {"upper_band": upper, "lower_band": lower, "inside": is_inside}
    )
    aggregates = {"inside_share": avg(col("inside").cast("double"))}
    return series.with_totals(bands_df.drop("_spread", "_earlier_vary"), aggregates)


def _with_forward_stddev(
    df: DataFrame, series: Series, value: Column, n: int
) -> DataFrame:
    def build_forward_stddev(window: WindowSpec) -> dict[str, Column]:
        following = window.rowsBetween(1, n)
        return {
            "_spread_ahead": when(
                count(value).over(following) == n, stddev_pop(value).over(following)
            )
        }

    return series.framed(df, build_forward_stddev, before=0, after=n)


def average_true_range(
    bars_df: DataFrame, series: Series, n: int = 20, *, gaps_down: bool = True
) -> DataFrame:
    """Compute ``true_range`` and ``atr`` for the last ``n`` bars of each series with more than ``n`` bars.

    The ATR is seeded with the mean of all n true ranges, then exponentially smoothed with alpha = 1/n. If
    ``gaps_down`` is false, the drop from the previous close to the low is excluded from the true range.
    """
    if n < 2:
        raise ValueError("smoothing needs at least two bars")
    high = col("high_px")
    low = col("low_px")
    prev_close = col("_previous")
    candidate_ranges = [
        high - low,
        high - prev_close,
        *([prev_close - low] if gaps_down else []),
    ]
    latest_df = top_n(
        bars_df, [desc(name) for name in series.order], n + 1, series.by, rank="_age"
    )
    window = Window.partitionBy(*series.by).orderBy(desc("_age"))
    true_range_df = (
        latest_df.withColumns(
            {
                "_previous": F.lag("close_px").over(window),
                "_oldest": first("_age").over(window),
            }
        )
        .filter((col("_oldest") > n) & (col("_age") <= n))
        .withColumn("true_range", greatest(*candidate_ranges))
    )
    # The recurrence unrolls to decay * (initial_atr + running sum of true_range / decay / n).
    step = n - col("_age")
    decay = F.pow(lit((n - 1) / n), step)
    initial_atr = avg("true_range").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    weighted_sum = F.sum(
        when(step > 0, col("true_range") / decay / n).otherwise(0.0)
    ).over(window)
    return true_range_df.withColumn("atr", decay * (initial_atr + weighted_sum)).drop(
        "_age", "_previous", "_oldest"
    )


def lag_forecast(
    df: DataFrame, series: Series, column: str, lags: int = 5, rcond: float = 1e-10
) -> DataFrame:
    """Fit an autoregressive model to each series and forecast the next value.

    Each of the last ``lags`` values is regressed on the ``lags`` values before it.
    The ``coefficients`` (oldest lag first, no intercept) are the minimum-norm least-squares solution.
    Singular values below ``rcond`` times the largest are treated as zero; ``matrix_rank`` counts the rest.
    ``forecast_reversed`` applies the coefficients to the latest values in reverse order, newest first.
    """

    @arrow_udf(
        "coefficients array<double>, matrix_rank int, forecast double, forecast_reversed double"
    )
    def fit(histories: pa.Array) -> pa.Array:
        values = to_matrix(histories, 2 * lags)
        latest = values[:, lags:]
        u, sigma, vt = np.linalg.svd(
            np.lib.stride_tricks.sliding_window_view(values[:, :-1], lags, axis=1)
        )
        rank_mask = (sigma >= rcond * sigma[:, :1]) & (sigma > 0)
        svd_coefficients = np.divide(
            np.einsum("sij,si->sj", u, latest),
            sigma,
            np.zeros_like(sigma),
            where=rank_mask,
        )
        coefficients = np.einsum("sji,sj->si", vt, svd_coefficients)
        fields = {
            "coefficients": from_matrix(coefficients),
            "matrix_rank": rank_mask.sum(axis=1, dtype=np.int32),
            "forecast": (coefficients * latest).sum(axis=1),
            "forecast_reversed": (coefficients * latest[:, ::-1]).sum(axis=1),
        }
        return pa.record_batch(fields).to_struct_array()

    newest_first = [desc(name) for name in series.order]
    history_df = collect_top_n(
        df, series.by, newest_first, 2 * lags, col(column).cast("double"), "_values"
    )
    fitted_df = history_df.filter(size("_values") == 2 * lags).withColumn(
        "_fit", fit(reverse("_values"))
    )
    return fitted_df.select(*series.by, "_fit.*")


def trend_channel(
    bars_df: DataFrame, series: Series, tolerance: float = 1e-9
) -> DataFrame:
    """Fit support and resistance lines per series and compute the fraction of closes between them.

    The lines are least-squares regressions on bar index of the pivot (the mean of high, low and close)
    minus and plus the bar's range. A close must clear both lines by more than ``tolerance`` to count as
    inside. Series with fewer than two bars are dropped.
    """
    high = col("high_px")
    low = col("low_px")
    close = col("close_px")
    position = col("_position")
    pivot = (high + low + close) / 3
    targets = {"support": pivot - (high - low), "resistance": pivot + (high - low)}
    regression_aggs, endpoint_aggs = {}, []
    for name, target in targets.items():
        regression_aggs[f"{name}_start"] = regr_intercept(target, position)
        regression_aggs[f"{name}_slope"] = regr_slope(target, position)
        intercept = F.max(f"{name}_start")
        slope = F.max(f"{name}_slope")
        endpoint_aggs += [
            intercept.alias(f"{name}_start"),
            (intercept + slope * count("*")).alias(f"{name}_next"),
        ]
    support, resistance = (
        col(f"{name}_start") + col(f"{name}_slope") * position for name in targets
    )
    is_inside = (close - support > tolerance) & (resistance - close > tolerance)
    return (
        series.with_totals(series.numbered(bars_df, "_position"), regression_aggs)
        .groupBy(*series.by)
        .agg(
            count("*").alias("n_bars"),
            *endpoint_aggs,
            avg(is_inside.cast("double")).alias("inside_share"),
        )
        .filter("n_bars >= 2")
    )


def first_passage(
    df: DataFrame, series: Series, step: ColumnOrName, levels: Sequence[int]
) -> DataFrame:
    """Compute first-passage times for the cumulative sum of ``step`` in each series.

    Returns the sum's extremes as ``walk_min`` and ``walk_max``. Each ``first_<level>`` column holds the first
    zero-based step at which its absolute value reaches that level, or null if it never does.
    """
    walk_df = series.accumulated(
        df, {"_walk": ("sum", step), "_steps": ("sum", lit(1))}
    )
    passage_times = [
        F.min(when(F.abs("_walk") >= level, col("_steps") - 1)).alias(f"first_{level}")
        for level in levels
    ]
    extremes = [F.min("_walk").alias("walk_min"), F.max("_walk").alias("walk_max")]
    return walk_df.groupBy(*series.by).agg(*extremes, *passage_times)
