"""DuckDB reference queries for the advertising reports."""

from tallymill.plans.feeds_sql import LOOKUP_LOAD

FUNNEL_STEPS = "['win', 'inview', 'click', 'land', 'start_dl', 'fin_dl', 'fin_install']"

PARSED_LINES = """
SELECT ds, hh, mi, line_text,
       f[1] AS log_time, f[2] AS ip, f[3] AS "type", f[4] AS id, f[5] AS idea_id, f[6] AS agent,
       coalesce(len(f) = 6 AND f[1] >= '0001' AND length(f[1]) = 19
                AND strftime(try_strptime(f[1], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = f[1],
                false) AS is_event
FROM (SELECT *, string_split(line_text, chr(9)) AS f FROM report_lines)
"""

KNOWN_EVENTS = f"""
SELECT * EXCLUDE (line_text, is_event) FROM ({PARSED_LINES}) WHERE is_event AND list_contains({FUNNEL_STEPS}, "type")
"""

EVENTS_WITH_TARGETS = f"""
SELECT events.*, lookup_value AS target
FROM ({KNOWN_EVENTS}) events LEFT JOIN ({LOOKUP_LOAD}) ON feed = 'ideas' AND lookup_key = idea_id
"""

LATEST_EVENT_ORDER = f'log_time DESC, list_position({FUNNEL_STEPS}, events."type") DESC, ip DESC, idea_id DESC, agent DESC'

REPORT_ROUTE_AUDIT = rf"""
SELECT ds, hh, mi,
       CASE WHEN is_event AND list_contains({FUNNEL_STEPS}, lines."type") THEN lines."type"
            WHEN is_event THEN 'unknown'
            WHEN regexp_full_match(line_text, '[ \t-\r]*') THEN 'blank'
            ELSE 'malformed' END AS route,
       CASE WHEN is_event THEN lines."type" ELSE '' END AS "type", count(*) AS n_lines
FROM ({PARSED_LINES}) lines GROUP BY 1, 2, 3, 4, 5
"""

TARGET_FUNNEL = f"""
SELECT coalesce(target, '') AS target,
       count(DISTINCT id) FILTER ("type" = 'win') AS n_win,
       count(DISTINCT id) FILTER ("type" = 'inview') AS n_inview,
       count(DISTINCT id) FILTER ("type" = 'click') AS n_click,
       count(DISTINCT id) FILTER ("type" = 'land') AS n_land,
       count(DISTINCT id) FILTER ("type" = 'start_dl') AS n_start_dl,
       count(DISTINCT id) FILTER ("type" = 'fin_dl') AS n_fin_dl,
       count(DISTINCT id) FILTER ("type" = 'fin_install') AS n_fin_install,
       n_click / nullif(n_win, 0) AS click_rate
FROM ({EVENTS_WITH_TARGETS}) WHERE id <> '' GROUP BY 1
"""
