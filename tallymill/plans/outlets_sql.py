"""DuckDB SQL equivalents of the outlet reports."""

from tallymill.jobs.outlets import MEASURES

FINITE_REPORTS = """
SELECT report_id, outlet_id, district, report_date,
       CASE WHEN isfinite(COLUMNS('sold|energy')) THEN COLUMNS('sold|energy') END
FROM outlet_days
"""

CLEAN_REPORTS = f"""
SELECT report_id, outlet_id, district, report_date, CASE WHEN sold BETWEEN 400 AND 5000 THEN sold END AS sold,
       CASE WHEN COLUMNS('energy') NOT IN (-999, -1000) THEN COLUMNS('energy') END
FROM ({FINITE_REPORTS})
"""

OUTLET_CALENDAR = f"""
WITH days AS (
    SELECT outlet_id, unnest(range(100))::INT AS day_no FROM (SELECT DISTINCT outlet_id FROM outlet_days)
), latest AS (
    SELECT * FROM ({FINITE_REPORTS})
    QUALIFY row_number() OVER (PARTITION BY outlet_id, report_date ORDER BY report_id DESC) = 1
)
SELECT outlet_id, report_date, day_no, report_id IS NOT NULL AS reported, sold
FROM (SELECT *, DATE '2015-01-01' + day_no AS report_date FROM days)
LEFT JOIN latest USING (outlet_id, report_date)
"""

OUTLET_REPORT_PATCH = """
SELECT outlet_id, report_date, count(*) AS n_reports,
       last(district ORDER BY report_id) FILTER (district IS NOT NULL) AS district,
       last(sold ORDER BY report_id) FILTER (NOT isnan(sold)) AS sold,
       last(energy_in ORDER BY report_id) FILTER (NOT isnan(energy_in)) AS energy_in,
       last(energy_out ORDER BY report_id) FILTER (NOT isnan(energy_out)) AS energy_out
FROM outlet_days GROUP BY 1, 2
"""

OUTLET_FIRST_REPORTS = f"""
SELECT outlet_id, report_date, min(report_id) AS report_id,
       coalesce(arg_min_null(COLUMNS('district|sold|energy'), report_id),
                arg_max_null(COLUMNS('district|sold|energy'), report_id))
FROM ({FINITE_REPORTS}) GROUP BY 1, 2
"""

OUTLET_EXTREME_DAYS = """
SELECT outlet_id, first(report_date ORDER BY sold DESC, report_date) AS best_date, max(sold) AS best_sold,
       first(report_date ORDER BY sold, report_date) AS worst_date, min(sold) AS worst_sold
FROM (SELECT outlet_id, report_date, arg_max_null(sold, report_id) AS sold FROM outlet_days GROUP BY 1, 2)
WHERE sold BETWEEN 400 AND 5000 GROUP BY 1
"""

_MOMENTS = ", ".join(
    f"avg({x}) AS {x}_mean, var_samp({x}) AS {x}_var, stddev_pop({x}) AS {x}_std_pop"
    for x in MEASURES
)

DISTRICT_MEASURES = f"SELECT district, {_MOMENTS} FROM ({CLEAN_REPORTS}) GROUP BY 1"

DISTRICT_SALES_CORRELATION = f"""
SELECT district, date_trunc('month', report_date)::DATE AS "month",
       nullif(corr(energy_in, sold), 'NaN') AS energy_in, nullif(corr(energy_out, sold), 'NaN') AS energy_out
FROM ({CLEAN_REPORTS}) GROUP BY 1, 2
"""

SALES_FEATURES = f"""
SELECT report_id, CASE WHEN x >= 0 THEN sqrt(x) END AS sold_sqrt, nullif(x * x, 'Infinity') AS sold_square,
       nullif(exp(x), 'Infinity') AS sold_exp, CASE WHEN x > 0 THEN ln(x) END AS sold_log,
       CASE WHEN x > 0 THEN log10(x) END AS sold_log10, abs(x) AS sold_abs, sign(x)::DOUBLE AS sold_sign,
       ceil(x) AS sold_ceil, list_avg([energy_in, energy_out]) AS energy_mean
FROM (SELECT *, sold / 1000 AS x FROM ({CLEAN_REPORTS}))
"""

SALES_ENERGY_GRID = f"""
WITH reports AS (
    SELECT greatest(least(round(sold / 250), 20), 0) * 21 + greatest(least(round(energy_in / 250), 20), 0) AS cell
    FROM ({CLEAN_REPORTS}) WHERE sold IS NOT NULL AND energy_in IS NOT NULL
)
SELECT (point // 21 * 250)::DOUBLE AS sold, (point % 21 * 250)::DOUBLE AS energy_in, count(cell) AS n_reports
FROM range(441) points(point) LEFT JOIN reports ON cell = point GROUP BY point
"""

READING_GAP_FILL = f"""
SELECT report_id, CASE energy_in WHEN -999 THEN NULL WHEN -1000 THEN 0 ELSE energy_in END AS reading,
       reading IS NULL AS is_missing,
       coalesce(reading, avg(reading) OVER (PARTITION BY district)) AS filled_by_district,
       coalesce(reading, avg(reading) OVER ()) AS filled_overall
FROM ({FINITE_REPORTS})
"""

_Z_SCORE_TEMPLATE = "({x} - avg({x}) OVER ()) / nullif(stddev_samp({x}) OVER (), 0)"

_SCALINGS = ", ".join(
    f"""({x} - min({x}) OVER ()) / nullif(max({x}) OVER () - min({x}) OVER (), 0) AS {x}_minmax,
        {_Z_SCORE_TEMPLATE.format(x=x)} AS {x}_zscore,
        {x} / 10 ** ceil(log10(nullif(max(abs({x})) OVER (), 0))) AS {x}_decimal"""
    for x in MEASURES
)

COLUMN_SCALING = f"SELECT report_id, {_SCALINGS} FROM ({FINITE_REPORTS})"

_Z_SCORES = ", ".join(f"{_Z_SCORE_TEMPLATE.format(x=x)} AS {x}" for x in MEASURES)
_CAPPED_Z_SCORES = ", ".join(
    f"CASE WHEN {x} > 3 THEN 3 WHEN {x} < -3 THEN -3 ELSE {x} END AS {x}_score"
    for x in MEASURES
)

OUTLIER_CAPPING = f"""
SELECT report_id, greatest(abs(sold), abs(energy_in), abs(energy_out), 0) > 3 AS is_outlier, {_CAPPED_Z_SCORES}
FROM (SELECT report_id, {_Z_SCORES} FROM ({FINITE_REPORTS}))
"""

EQUAL_WIDTH_BUCKET_STATS = f"""
WITH reports AS ({FINITE_REPORTS}), spans AS (
    SELECT min(sold) AS low, max(sold) AS high, unnest(range(4))::INT AS bin FROM reports HAVING high > low
), bins AS (
    SELECT bin, low + (high - low) * if(bin = 0, -0.001, bin / 4) AS bin_low,
           if(bin = 3, high, low + (high - low) * (bin + 1) / 4) AS bin_high
    FROM spans
)
SELECT bin, bin_low, bin_high, count(sold) AS n_rows, count(energy_in) AS energy_count,
       min(energy_in) AS energy_min, max(energy_in) AS energy_max, avg(energy_in) AS energy_mean
FROM bins LEFT JOIN reports ON sold > bin_low AND sold <= bin_high GROUP BY 1, 2, 3
"""

CUSTOM_GROUP_CALLBACKS = f"""
SELECT outlet_id, row_number() OVER (outlet ORDER BY sold DESC, report_id)::INT AS "rank", report_id, sold,
       max(sold) OVER outlet - min(sold) OVER outlet AS sold_range,
       sum(sold * energy_in) FILTER (energy_in > 0) OVER outlet
           / sum(energy_in) FILTER (energy_in > 0) OVER outlet AS weighted_sold
FROM ({FINITE_REPORTS}) WHERE sold IS NOT NULL WINDOW outlet AS (PARTITION BY outlet_id) QUALIFY "rank" <= 5
"""
