"""Daily price reports for all symbols. Windows are row-based and ignore date gaps between bars."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import avg, col, count, log10, signum

from tallymill.functions import numbers
from tallymill.functions.recode import case_when
from tallymill.jobs import prices
from tallymill.jobs.prices import BY_SYMBOL
from tallymill.operators import indicators
from tallymill.operators.joins import attach_group_stats
from tallymill.scratch import materialize, scratch_path
from tallymill.sources.delimited import read_csv, write_csv
from tallymill.sources.tables import load_table, save_table

_BAR_KEYS = ("symbol", "trade_date")
_BAND_COLUMNS = ("middle", "upper_band", "lower_band", "inside", "inside_share")


def _load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.clean_bars(load_table(spark, data_dir, "daily_bars"))


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each symbol: simple and weighted mean close, median, variance, extremes and spreads."""
    return prices.summarise_bars(_load_bars(spark, data_dir))


def weekly_price_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resample to weekly OHLC bars per symbol, write them as headerless CSV and read them back."""
    weekly_bars = prices.resample_weekly_bars(_load_bars(spark, data_dir))
    path = f"{output_dir or scratch_path(spark, 'output')}/weekly_prices.csv"
    write_csv(weekly_bars, path, header=False)
    # The data has no nulls. Use a non-printable null marker so that no symbol, even an empty one, is read as null.
    return read_csv(
        spark,
        [path],
        weekly_bars.schema,
        header=False,
        null="\0",
        multiline=True,
        line_end="\n",
    )


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean close by weekday, along with its best and worst weekday."""
    return prices.compute_weekday_means(_load_bars(spark, data_dir))


def yearly_return_correlation(
    spark: SparkSession, data_dir: str, index_symbol: str = "MKT0"
) -> DataFrame:
    """Correlate each symbol's daily returns with those of the market index, per year."""
    return prices.compute_yearly_correlation(_load_bars(spark, data_dir), index_symbol)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple and log returns per bar, with cumulative growth and a running count of up days."""
    running_aggs = {
        "growth": ("product", col("close_px") / col("previous")),
        "up_days": ("sum", (col("close_px") > col("previous")).cast("int")),
    }
    returns = BY_SYMBOL.accumulated(
        indicators.with_returns(_load_bars(spark, data_dir), BY_SYMBOL, "close_px"),
        running_aggs,
    )
    return returns.select(*_BAR_KEYS, "simple_return", "log_return", *running_aggs)


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's annual and monthly volatility and its 5th percentile daily return."""
    return indicators.compute_volatility(
        _load_bars(spark, data_dir), BY_SYMBOL, "close_px"
    )


def average_true_range(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Compute the true range and average true range (ATR) for each symbol's latest bars."""
    ranges = indicators.average_true_range(_load_bars(spark, data_dir), BY_SYMBOL, n)
    return ranges.select(*_BAR_KEYS, "true_range", "atr")


def moving_averages(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Compute the SMA of the close and two EWMAs, weighted towards the newest and the oldest bar respectively."""

    def build_averages(window: WindowSpec) -> dict[str, Column]:
        return {
            "sma": indicators.sma("close_px", window, n),
            "ewma": indicators.exp_weighted_ma("close_px", window, n),
            "ewma_oldest": indicators.exp_weighted_ma(
                "close_px", window, n, heaviest="oldest"
            ),
        }

    averages = indicators.with_rolling_columns(
        _load_bars(spark, data_dir), BY_SYMBOL, n, build_averages
    )
    return averages.select(*_BAR_KEYS, "sma", "ewma", "ewma_oldest")


def bollinger_bands(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Compute Bollinger Bands at two standard deviations and the fraction of closes inside them."""
    bands = indicators.with_bollinger_bands(
        _load_bars(spark, data_dir), BY_SYMBOL, "close_px", n
    )
    return bands.select(*_BAR_KEYS, *_BAND_COLUMNS)


def forward_bollinger_bands(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Compute look-ahead Bollinger Bands for historical analysis.

    The band width comes from the next ``n`` closes, so the bands are null where fewer remain.
    """
    bands = indicators.with_bollinger_bands(
        _load_bars(spark, data_dir), BY_SYMBOL, "close_px", n, alignment="forward"
    )
    return bands.select(*_BAR_KEYS, *_BAND_COLUMNS)


def lag_model_forecast(
    spark: SparkSession, data_dir: str, lags: int = 5, output_dir: str | None = None
) -> DataFrame:
    """Forecast each symbol's next close with a linear autoregressive model, saving the models to ``lag_models``."""
    models = indicators.lag_forecast(
        _load_bars(spark, data_dir), BY_SYMBOL, "close_px", lags
    )
    return save_table(
        models, output_dir or scratch_path(spark, "output"), "lag_models"
    ).drop("coefficients")


def trend_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit support and resistance lines per symbol, with their next values and the fraction of closes between them."""
    return indicators.trend_channel(_load_bars(spark, data_dir), BY_SYMBOL)


def first_passage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each symbol's net count of up and down days first reaches +/-10 and +/-30, with market-wide stats."""
    lagged_bars = indicators.with_lag(
        _load_bars(spark, data_dir), BY_SYMBOL, "close_px"
    )
    step = signum(col("close_px") - col("previous")).cast("int")
    walk_stats = materialize(
        indicators.first_passage(lagged_bars, BY_SYMBOL, step, levels=(10, 30))
    )
    return attach_group_stats(
        walk_stats, [], {"hits_30": count("first_30"), "mean_first_30": avg("first_30")}
    )


def bar_row_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-wise metrics for all raw bars, including invalid ones. NaN and infinity are treated as null."""
    bars = load_table(spark, data_dir, "daily_bars")
    bars = bars.withColumns(
        {
            name: numbers.finite_or_null(name)
            for name in (*prices.PRICE_COLUMNS, "volume")
        }
    )
    body_cols = ["open_px", "close_px"]
    wick_cols = ["high_px", "low_px"]
    closed_up = col("close_px") > col("open_px")
    has_volume = col("volume") > 0
    fractional_part, integer_part = numbers.modf("close_px")
    return bars.select(
        "line_id",
        numbers.row_sum(body_cols).alias("body_sum"),
        numbers.row_non_null_count(body_cols).alias("body_count"),
        numbers.row_sum(wick_cols).alias("wick_sum"),
        numbers.row_non_null_count(wick_cols).alias("wick_count"),
        numbers.pairwise_max(*body_cols).alias("body_top"),
        case_when(
            [(closed_up & has_volume, 0), (closed_up, 1), (has_volume, 2)], 3
        ).alias("day_code"),
        integer_part.alias("close_whole"),
        fractional_part.alias("close_fraction"),
        numbers.square_root("close_px").alias("close_sqrt"),
        log10("close_px").alias("close_log10"),
    )
