"""DuckDB SQL equivalents of the price reports."""

BARS = """
SELECT symbol, parsed AS trade_date, (isodow(parsed) - 1)::INT AS weekday, open_px, high_px, low_px, close_px,
       CASE WHEN isfinite(volume) THEN volume END AS volume
FROM (SELECT *, trade_date AS written, try_strptime(trade_date, '%d-%m-%Y')::DATE AS parsed FROM daily_bars)
WHERE symbol IS NOT NULL AND strftime(parsed, '%d-%m-%Y') = written AND year(parsed) >= 1
  AND isfinite(open_px) AND isfinite(high_px) AND isfinite(low_px) AND isfinite(close_px)
  AND least(open_px, high_px, low_px, close_px) > 0
QUALIFY row_number() OVER (PARTITION BY symbol, parsed ORDER BY line_id DESC) = 1
"""

_SERIES = f"""
SELECT *, row_number() OVER in_time - 1 AS place, count(*) OVER (PARTITION BY symbol) AS n_bars,
       lag(close_px) OVER in_time AS previous, first(close_px) OVER in_time AS first_close,
       list(close_px) OVER (in_time ROWS 4 PRECEDING) AS closes
FROM ({BARS}) WINDOW in_time AS (PARTITION BY symbol ORDER BY trade_date)
"""

PRICE_SUMMARY = f"""
SELECT symbol, count(*) AS n_bars, avg(close_px) AS mean_close, median(close_px) AS median_close,
       var_pop(close_px) AS var_close,
       sum(close_px * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS vwap,
       sum(close_px * place) / nullif(sum(place), 0) AS twap, max(high_px) AS highest, min(low_px) AS lowest,
       (highest + lowest) / 2 AS midpoint, highest - min(high_px) AS high_spread,
       max(low_px) - lowest AS low_spread
FROM ({_SERIES}) GROUP BY symbol
"""

WEEKLY_PRICE_SUMMARY = f"""
SELECT symbol, trade_date - weekday AS week_start, first(open_px ORDER BY trade_date) AS open_px,
       max(high_px) AS high_px, min(low_px) AS low_px, last(close_px ORDER BY trade_date) AS close_px,
       count(*)::INT AS n_days
FROM ({BARS}) WHERE weekday < 5 GROUP BY 1, 2
"""

WEEKDAY_PROFILE = f"""
WITH means AS (
    SELECT symbol, weekday, avg(close_px) AS mean,
           max(mean) OVER (PARTITION BY symbol) AS top, min(mean) OVER (PARTITION BY symbol) AS bottom
    FROM ({BARS}) WHERE weekday < 5 GROUP BY 1, 2
)
SELECT symbol, max(mean) FILTER (weekday = 0) AS mean_mon, max(mean) FILTER (weekday = 1) AS mean_tue,
       max(mean) FILTER (weekday = 2) AS mean_wed, max(mean) FILTER (weekday = 3) AS mean_thu,
       max(mean) FILTER (weekday = 4) AS mean_fri, min(weekday) FILTER (top - mean <= 1e-9) AS best_day,
       min(weekday) FILTER (mean - bottom <= 1e-9) AS worst_day
FROM means GROUP BY symbol
"""

YEARLY_RETURN_CORRELATION = f"""
WITH changes AS (SELECT symbol, trade_date, close_px / previous - 1 AS r FROM ({_SERIES}) WHERE place > 0)
SELECT own.symbol, year(trade_date)::INT AS "year", count(*) AS n_pairs,
       CASE WHEN count(DISTINCT own.r) > 1 AND count(DISTINCT market.r) > 1
            THEN corr(own.r, market.r) END AS correlation
FROM changes own JOIN changes market USING (trade_date) WHERE market.symbol = 'MKT0' GROUP BY 1, 2
"""

DAILY_RETURNS = f"""
SELECT symbol, trade_date, (close_px - previous) / previous AS simple_return,
       ln(close_px / previous) AS log_return, close_px / first_close AS growth,
       count(*) FILTER (close_px > previous) OVER (PARTITION BY symbol ORDER BY trade_date) AS up_days
FROM ({_SERIES}) WHERE place > 0
"""

RETURN_VOLATILITY = f"""
SELECT symbol, count(*) AS n_returns, stddev_pop(simple_return) AS return_std,
       stddev_pop(log_return) * sqrt(252) AS conventional,
       CASE WHEN last(growth ORDER BY trade_date) <> 1 THEN conventional / avg(log_return) END AS annual,
       annual * sqrt(1 / 12) AS monthly,
       list(simple_return ORDER BY simple_return)[n_returns // 20 + 1] AS tail_return
FROM ({DAILY_RETURNS}) GROUP BY symbol
"""

AVERAGE_TRUE_RANGE = f"""
WITH RECURSIVE ranges AS (
    SELECT symbol, trade_date, place - n_bars + 20 AS step,
           greatest(high_px - low_px, high_px - previous, previous - low_px) AS true_range
    FROM ({_SERIES}) WHERE n_bars > 20 AND step >= 0
), smoothed AS (
    SELECT symbol, 0::BIGINT AS step, avg(true_range) AS atr FROM ranges GROUP BY symbol
    UNION ALL
    SELECT r.symbol, r.step, (19 * s.atr + r.true_range) / 20
    FROM smoothed s JOIN ranges r ON r.symbol = s.symbol AND r.step = s.step + 1
)
SELECT symbol, trade_date, true_range, atr FROM ranges JOIN smoothed USING (symbol, step)
"""

MOVING_AVERAGES = f"""
SELECT symbol, trade_date, list_avg(closes) AS sma,
       list_dot_product(closes, weights) / list_sum(weights) AS ewma,
       list_dot_product(list_reverse(closes), weights) / list_sum(weights) AS ewma_oldest
FROM (SELECT *, [exp(-1), exp(-0.75), exp(-0.5), exp(-0.25), 1] AS weights FROM ({_SERIES})) WHERE place >= 4
"""

BOLLINGER_BANDS = f"""
SELECT symbol, trade_date, list_avg(closes) AS middle, middle + 2 * list_stddev_pop(closes) AS upper_band,
       middle - 2 * list_stddev_pop(closes) AS lower_band, list_unique(closes[1:4]) > 1 AS inside,
       avg(inside::INT) OVER (PARTITION BY symbol) AS inside_share
FROM ({_SERIES}) WHERE place >= 4
"""

TREND_CHANNEL = f"""
WITH points AS (
    SELECT *, (high_px + low_px + close_px) / 3 AS centre, high_px - low_px AS reach
    FROM ({_SERIES}) WHERE n_bars >= 2
), lines AS (
    SELECT symbol, regr_intercept(centre - reach, place) AS low, regr_slope(centre - reach, place) AS low_slope,
           regr_intercept(centre + reach, place) AS high, regr_slope(centre + reach, place) AS high_slope
    FROM points GROUP BY symbol
)
SELECT symbol, n_bars, low AS support_start, low + low_slope * n_bars AS support_next,
       high AS resistance_start, high + high_slope * n_bars AS resistance_next,
       avg((close_px > low + low_slope * place + 1e-9 AND close_px < high + high_slope * place - 1e-9)::INT)
           AS inside_share
FROM points JOIN lines USING (symbol) GROUP BY ALL
"""

FIRST_PASSAGE = f"""
WITH walks AS (
    SELECT symbol, place - 1 AS step,
           sum(sign(close_px - previous)) OVER (PARTITION BY symbol ORDER BY place)::BIGINT AS walk
    FROM ({_SERIES}) WHERE place > 0
)
SELECT symbol, min(walk) AS walk_min, max(walk) AS walk_max, min(step) FILTER (abs(walk) >= 10) AS first_10,
       min(step) FILTER (abs(walk) >= 30) AS first_30,
       count(first_30) OVER () AS hits_30, avg(first_30) OVER () AS mean_first_30
FROM walks GROUP BY symbol
"""

BAR_ROW_MEASURES = """
WITH finite AS (
    SELECT line_id, CASE WHEN isfinite(COLUMNS('_px|volume')) THEN COLUMNS('_px|volume') END FROM daily_bars
)
SELECT line_id, list_sum([open_px, close_px]) AS body_sum, list_count([open_px, close_px])::INT AS body_count,
       list_sum([high_px, low_px]) AS wick_sum, list_count([high_px, low_px])::INT AS wick_count,
       CASE WHEN body_count = 2 THEN greatest(open_px, close_px) END AS body_top,
       if(close_px > open_px, 0, 2) + if(volume > 0, 0, 1) AS day_code,
       trunc(close_px) AS close_whole, close_px - trunc(close_px) AS close_fraction,
       CASE WHEN close_px >= 0 THEN sqrt(close_px) END AS close_sqrt,
       CASE WHEN close_px > 0 THEN log10(close_px) END AS close_log10
FROM finite
"""
