"""DuckDB SQL equivalents of the access log reports."""

HOST_COUNTS = """
SELECT coalesce(host, '') AS name, count(*) AS "count", '2013-06-27' AS dt
FROM access_log WHERE dt BETWEEN '2013-06-20' AND '2013-06-27' GROUP BY 1
"""

HOST_TRAFFIC_BACKFILL = """
SELECT dt, coalesce(host, '') AS name, count(*) AS pv,
       (count(DISTINCT city) + bool_or(city IS NULL)::INT)::INT AS citycount
FROM access_log GROUP BY 1, 2
"""

HOST_TRAFFIC = f"""
SELECT unnest(['hostcount1', 'hostcount2']) AS table_name, name, pv, citycount, dt
FROM ({HOST_TRAFFIC_BACKFILL}) WHERE dt = '2013-06-25'
"""

TOP_URLS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, url)::INT AS "rank", url, count(*) AS hits
FROM access_log WHERE url IS NOT NULL GROUP BY url QUALIFY "rank" <= 10
"""

STATUS_CROSSTAB = """
SELECT grouping(dt) = 1 AS is_margin, coalesce(dt, 'All') AS dt, coalesce(host_name, 'All') AS name,
       count(*) FILTER (http_status BETWEEN 200 AND 299) AS n_2xx,
       count(*) FILTER (http_status BETWEEN 300 AND 399) AS n_3xx,
       count(*) FILTER (http_status BETWEEN 400 AND 499) AS n_4xx,
       count(*) FILTER (http_status BETWEEN 500 AND 599) AS n_5xx,
       count(*) FILTER (coalesce(http_status, 0) NOT BETWEEN 200 AND 599) AS n_other,
       count(*) AS n_all
FROM (SELECT dt, coalesce(host, '') AS host_name, http_status FROM access_log)
GROUP BY GROUPING SETS ((dt, host_name), ())
"""

HOST_ERROR_FLAGS = """
SELECT coalesce(host, '') AS name, hour(make_timestamp(epoch_us(ts)))::INT AS "hour",
       count(*) AS n_requests, count(*) FILTER (http_status >= 400) AS n_failed,
       max(http_status) >= 400 AS any_failed, min(http_status) >= 400 AS all_failed
FROM access_log WHERE ts IS NOT NULL AND http_status IS NOT NULL GROUP BY 1, 2
"""

RETURNING_VISITORS = """
SELECT coalesce(host, '') AS name, ip FROM access_log WHERE ip IS NOT NULL AND dt < '2013-06-25'
INTERSECT
SELECT coalesce(host, ''), ip FROM access_log WHERE dt >= '2013-06-25'
"""

_PERIOD = """
SELECT coalesce(host, '') AS name, count(*) AS {label}_pv,
       (count(DISTINCT city) + bool_or(city IS NULL)::INT)::INT AS {label}_citycount
FROM access_log WHERE dt {comparison} '2013-06-25' GROUP BY 1
"""

HOST_PERIOD_COMPARISON = f"""
SELECT * FROM ({_PERIOD.format(label="before", comparison="<")})
FULL JOIN ({_PERIOD.format(label="since", comparison=">=")}) USING (name)
"""

HOST_LOAD_TREND = """
SELECT *, (sum(bytes) OVER in_time)::BIGINT AS total_bytes, max(bytes) OVER in_time AS peak_bytes,
       avg(bytes) OVER (in_time ROWS 4 PRECEDING) AS recent_mean
FROM (SELECT coalesce(host, '') AS name, ts, sum(bytes_sent)::BIGINT AS bytes
      FROM access_log WHERE ts IS NOT NULL AND bytes_sent IS NOT NULL GROUP BY 1, 2)
WINDOW in_time AS (PARTITION BY name ORDER BY ts)
"""

TRAFFIC_BY_OUTCOME = """
SELECT dt, CASE WHEN http_status = 200 THEN 'served' WHEN http_status IN (301, 302) THEN 'redirected'
                WHEN http_status = 304 THEN 'cached' WHEN http_status = 404 THEN 'missing'
                ELSE 'other' END AS outcome,
       count(*) AS n_requests, count(bytes) AS bytes_count, sum(bytes)::BIGINT AS bytes_sum,
       avg(bytes) AS bytes_mean
FROM (SELECT *, coalesce(bytes_sent, if(http_status IN (301, 302, 304), 0, NULL)) AS bytes FROM access_log)
GROUP BY 1, 2
"""

URL_FREQUENCY_RANKS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, url) AS "rank", url, count(*) AS hits
FROM access_log WHERE url IS NOT NULL GROUP BY url
"""

URL_LENGTH_PROFILE = """
SELECT length(url)::INT AS url_length, count(*) AS n_requests,
       count(*) FILTER (http_status >= 400) AS failed_n_true, min(http_status) >= 400 AS failed_all,
       avg(bytes_sent) AS bytes_sent_mean, max(bytes_sent) AS bytes_sent_max
FROM access_log WHERE url IS NOT NULL GROUP BY 1
"""

PAGE_ADDRESS_PARTS = r"""
SELECT host, url, host || url AS address, parts.section, parts.page, parts.extension,
       nullif(regexp_extract(url, '[0-9]+'), '') AS first_number,
       CASE WHEN first_number IS NOT NULL THEN length(regexp_extract(url, '^[^0-9]*'))::INT END AS number_at,
       regexp_extract_all(url, '[A-Za-z0-9]+') AS terms, hits
FROM (SELECT host, url, count(*) AS hits,
             regexp_extract(split_part(url, '?', 1), '(?s)^/([^/]+)/(.+)\.([a-z]+)$',
                            ['section', 'page', 'extension']) AS parts
      FROM access_log GROUP BY 1, 2)
WHERE parts.section <> ''
"""

CUSTOM_ROW_MAPPERS = """
WITH queries AS (
    SELECT dt, translate(trim(host, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS site,
           regexp_extract_all(substr(url, strpos(url, '?') + 1), '[^&]+') AS pieces
    FROM access_log WHERE contains(url, '?')
), pieces AS (
    SELECT dt, site, generate_subscripts(pieces, 1) - 1 AS place, unnest(pieces) AS piece FROM queries
)
SELECT dt, site, place::INT AS "position", split_part(piece, '=', 1) AS param,
       CASE WHEN contains(piece, '=') THEN substr(piece, strpos(piece, '=') + 1) END AS "value"
FROM pieces
"""
