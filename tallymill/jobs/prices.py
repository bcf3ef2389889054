"""Daily OHLC price bars: raw feed cleaning and aggregations by symbol, week and weekday."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnotnull,
    least,
    max_by,
    median,
    min_by,
    try_divide,
    weekday,
    year,
)

from tallymill.columns import alias_columns, with_column_evaluated_once
from tallymill.functions.aggregates import (
    correlation,
    value_range,
    variance,
    weighted_mean,
)
from tallymill.functions.dates import parse_date, week_start
from tallymill.functions.numbers import finite_or_null, positive_or_null
from tallymill.functions.recode import case_when
from tallymill.operators.indicators import with_lag
from tallymill.operators.joins import lookup_join
from tallymill.operators.reshape import pivot_table
from tallymill.operators.series import DailySeries
from tallymill.operators.sets import dedupe_by_key
from tallymill.sources.delimited import read_csv
from tallymill.sources.text import Paths

PRICE_COLUMNS = ("open_px", "high_px", "low_px", "close_px")
DELIVERY_SCHEMA = """line_id bigint, symbol string, trade_date string,
                     open_px double, high_px double, low_px double, close_px double, volume double"""
DELIVERY_DATE_FORMAT = "dd-MM-yyyy"

# The fields needed to compute turnover, and their column indices in an exchange price file.
TRADE_SCHEMA = (
    "symbol string, trade_date date, line_id bigint, close_px double, volume double"
)
TRADE_COLUMN_INDICES = (0, 1, 2, 6, 7)

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri")

# Cleaned bars have one row per symbol and day.
BY_SYMBOL = DailySeries(by=["symbol"], order=["trade_date"])


def clean_bars(raw_bars: DataFrame) -> DataFrame:
    """Deduplicate bars by symbol and day, keeping the latest row with a valid date and four positive prices.

    An invalid correction does not replace the earlier bar. Non-finite volumes become null, and
    ``weekday`` is zero-based (Monday = 0).
    """
    is_valid = reduce(
        operator.and_,
        [positive_or_null(name).isNotNull() for name in PRICE_COLUMNS],
        isnotnull("symbol"),
    )
    trade_date = parse_date("trade_date", DELIVERY_DATE_FORMAT)
    parsed = with_column_evaluated_once(
        raw_bars.filter(is_valid), "trade_date", trade_date
    )
    valid = parsed.filter(isnotnull("trade_date")).withColumn(
        "volume", finite_or_null("volume")
    )
    bars = dedupe_by_key(valid, ["symbol", "trade_date"], "line_id")
    return bars.select(
        "symbol",
        "trade_date",
        weekday("trade_date").alias("weekday"),
        *PRICE_COLUMNS,
        "volume",
    )


def read_bar_files(
    spark: SparkSession, paths: Paths, *, null_value: str = ""
) -> DataFrame:
    """Read and clean bars from headerless CSV files. A malformed date or number rejects only that row."""
    return clean_bars(
        read_csv(spark, paths, DELIVERY_SCHEMA, header=False, null=null_value)
    )


def read_trades(
    spark: SparkSession,
    paths: Paths,
    column_indices: Sequence[int] = TRADE_COLUMN_INDICES,
) -> DataFrame:
    """Read the ``TRADE_SCHEMA`` columns from headerless price files. A malformed value rejects only that row."""
    return read_csv(
        spark,
        paths,
        TRADE_SCHEMA,
        header=False,
        positions=column_indices,
        date_layout=DELIVERY_DATE_FORMAT,
    )


def compute_daily_turnover(trades: DataFrame) -> DataFrame:
    """Compute daily volume, turnover and volume-weighted close (VWAP) across all symbols.

    Uses the latest record per symbol and day with a finite positive close and a finite non-negative volume.
    """
    is_valid = (
        (col("symbol") != "")
        & isnotnull("trade_date")
        & (finite_or_null("close_px") > 0)
        & (finite_or_null("volume") >= 0)
    )
    volume = F.sum("volume")
    turnover = F.sum(col("close_px") * col("volume"))
    metrics = {
        "volume": volume,
        "turnover": turnover,
        "vwap": try_divide(turnover, volume),
    }
    latest = dedupe_by_key(trades.filter(is_valid), ["symbol", "trade_date"], "line_id")
    return latest.groupBy("trade_date").agg(
        count("*").alias("n_symbols"), *alias_columns(metrics)
    )


def summarise_bars(bars: DataFrame) -> DataFrame:
    """Summarise each symbol: mean, median and population variance of the close, weighted means, extremes and ranges.

    ``vwap`` weights closes by volume. ``twap`` weights them by zero-based position in date order, so
    recent closes have the most weight.
    """
    highest = F.max("high_px")
    lowest = F.min("low_px")
    return (
        BY_SYMBOL.numbered(bars, "position")
        .groupBy("symbol")
        .agg(
            count("*").alias("n_bars"),
            avg("close_px").alias("mean_close"),
            median("close_px").alias("median_close"),
            variance("close_px", sample=False).alias("var_close"),
            weighted_mean("close_px", positive_or_null("volume")).alias("vwap"),
            weighted_mean("close_px", "position").alias("twap"),
            highest.alias("highest"),
            lowest.alias("lowest"),
            ((highest + lowest) / 2).alias("midpoint"),
            value_range("high_px").alias("high_spread"),
            value_range("low_px").alias("low_spread"),
        )
    )


def resample_weekly_bars(bars: DataFrame) -> DataFrame:
    """Resample daily bars to weekly (Monday to Friday) OHLC bars per symbol."""
    return (
        _filter_weekdays(bars)
        .groupBy("symbol", week_start("trade_date").alias("week_start"))
        .agg(
            min_by("open_px", "trade_date").alias("open_px"),
            F.max("high_px").alias("high_px"),
            F.min("low_px").alias("low_px"),
            max_by("close_px", "trade_date").alias("close_px"),
            count("*").cast("int").alias("n_days"),
        )
    )


def compute_weekday_means(bars: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Compute each symbol's mean close per weekday, and the days with the highest and lowest mean (Monday = 0).

    Means within ``tolerance`` of the maximum or minimum count as ties, which resolve to the earliest weekday.
    """
    means = [col(f"mean_{day}") for day in WEEKDAYS]

    def find_first_weekday(target: Column) -> Column:
        return case_when(
            [(F.abs(mean - target) <= tolerance, day) for day, mean in enumerate(means)]
        )

    labels = dict(enumerate(WEEKDAYS))
    measures = {"mean": (avg, "close_px")}
    pivoted = pivot_table(_filter_weekdays(bars), "symbol", "weekday", labels, measures)
    return pivoted.withColumns(
        {
            "best_day": find_first_weekday(greatest(*means)),
            "worst_day": find_first_weekday(least(*means)),
        }
    )


def compute_yearly_correlation(bars: DataFrame, index_symbol: str) -> DataFrame:
    """Compute the correlation between daily returns and same-day index returns, per symbol and year."""

    def compute_daily_returns(df: DataFrame, output_column: str) -> DataFrame:
        daily_return = col("close_px") / col("previous") - 1
        return with_lag(df, BY_SYMBOL, "close_px").select(
            "symbol", "trade_date", daily_return.alias(output_column)
        )

    index_returns = compute_daily_returns(
        bars.filter(col("symbol") == index_symbol), "index_change"
    ).drop("symbol")
    pairs = lookup_join(
        compute_daily_returns(bars, "change"), index_returns, "trade_date", "inner"
    )
    return pairs.groupBy("symbol", year("trade_date").alias("year")).agg(
        count("*").alias("n_pairs"),
        correlation("change", "index_change").alias("correlation"),
    )


def _filter_weekdays(bars: DataFrame) -> DataFrame:
    return bars.filter(col("weekday") < len(WEEKDAYS))
