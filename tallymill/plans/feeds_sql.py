"""DuckDB reference queries for the reports on imported files."""

DECIMAL_NUMBER = r"'-?(\d+\.?\d*|\.\d+)'"

LOOKUP_LOAD = """
SELECT feed, f[1] AS lookup_key, arg_max(f[2], line_id) AS lookup_value, count(*) AS n_lines
FROM (SELECT *, string_split(rtrim(line_text, chr(9)), chr(9)) AS f FROM import_lines)
WHERE feed IN ('ideas', 'parties') AND len(f) = 2 GROUP BY 1, 2
"""

_TIPS_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 8)

TIPS = f"""
WITH fields AS (
    SELECT file_name, regexp_extract(line_text, '^{_TIPS_LINE_PATTERN}$', ['a', 'b', 'c', 'd', 'e', 'f', 'g', 'h']) AS s
    FROM import_lines WHERE feed = 'tips' AND line_no > 3 AND regexp_full_match(line_text, '{_TIPS_LINE_PATTERN}')
), texts AS (
    SELECT file_name,
           [CASE WHEN t NOT IN ('', 'NA', 'NULL') THEN t END
            FOR t IN [CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
                      FOR x IN [s.a, s.b, s.c, s.d, s.e, s.f, s.g, s.h]]] AS f
    FROM fields
)
SELECT file_name,
       CASE WHEN regexp_full_match(f[1], {DECIMAL_NUMBER}) THEN f[1]::DOUBLE END AS total_bill,
       CASE WHEN regexp_full_match(f[2], {DECIMAL_NUMBER}) THEN f[2]::DOUBLE END AS tip,
       f[3] AS sex, f[4] AS smoker, f[5] AS "day", f[6] AS "time",
       CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN try_cast(f[7] AS INT) END AS size,
       nullif(f[8], 'foo') AS message
FROM texts
"""

_TIPS_WITH_RATE = f"SELECT *, tip / nullif(total_bill, 0) AS rate FROM ({TIPS})"

TIP_RATE_REPORT = f"""
SELECT sex, smoker, count(*) AS n_rows, count(rate) AS rate_count, avg(rate) AS rate_mean,
       stddev_samp(rate) AS rate_std, max(rate) - min(rate) AS rate_range,
       avg(total_bill) AS bill_mean, max(tip) AS tip_max, sum(size)::BIGINT AS size_sum
FROM ({_TIPS_WITH_RATE}) WHERE sex IS NOT NULL AND smoker IS NOT NULL GROUP BY 1, 2
"""

TIP_PIVOT_MARGINS = f"""
SELECT grouping(sex) = 1 AS is_margin, coalesce(sex, 'All') AS sex, coalesce("day", 'All') AS "day",
       avg(rate) FILTER (smoker = 'No') AS rate_no, avg(rate) FILTER (smoker = 'Yes') AS rate_yes,
       avg(rate) AS rate_all,
       avg(size) FILTER (smoker = 'No') AS size_no, avg(size) FILTER (smoker = 'Yes') AS size_yes,
       avg(size) AS size_all
FROM ({_TIPS_WITH_RATE})
WHERE smoker IN ('No', 'Yes') AND sex IS NOT NULL AND "day" IS NOT NULL AND size + rate IS NOT NULL
GROUP BY GROUPING SETS ((sex, "day"), ())
"""
