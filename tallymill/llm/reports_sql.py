"""The corpus reports that SQL can state, for DuckDB, each by a plainer method than its operator's."""

from tallymill.llm.decontamination import UNSPACED_CHARACTER

_TOKENS = rf"regexp_extract_all(regexp_replace(lower(text), '{UNSPACED_CHARACTER}', ' \0 ', 'g'), '[\pL\pM\pN]+')"

# Two substitutions leave one of a window's first three runs of four tokens untouched, and one substitution leaves
# one of a short item's first two tokens.
BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_TOKENS} AS tokens
    FROM documents
), items AS MATERIALIZED (
    SELECT row_number() OVER () AS item_no, item_id, {_TOKENS} AS tokens
    FROM benchmark
), doc_tokens AS (
    SELECT row_no, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token FROM docs
), doc_runs AS (
    SELECT row_no, place, [token, lead(token) OVER w, lead(token, 2) OVER w, lead(token, 3) OVER w] AS run
    FROM doc_tokens WINDOW w AS (PARTITION BY row_no ORDER BY place)
), windows AS (
    SELECT item_id, item_start, tokens[item_start : item_start + 12] AS wanted
    FROM items, unnest(range(1, greatest(len(tokens) - 11, 2))) AS starts(item_start) WHERE len(tokens) >= 2
), aligned AS (
    SELECT DISTINCT row_no, place - skipped AS start, item_id, item_start, wanted
    FROM (SELECT *, unnest([0, 4, 8]) AS skipped FROM windows) JOIN doc_runs ON run = wanted[skipped + 1 : skipped + 4]
    WHERE len(wanted) = 13
    UNION
    SELECT row_no, place - skipped, item_id, item_start, wanted
    FROM (SELECT *, unnest([0, 1]) AS skipped FROM windows WHERE len(wanted) < 13)
    JOIN doc_tokens ON token = wanted[skipped + 1]
), found AS (
    SELECT row_no, count(DISTINCT [item_id]) AS n_items, count(*) AS n_windows
    FROM aligned JOIN docs USING (row_no)
    WHERE start >= 1 AND start + len(wanted) - 1 <= len(tokens)
      AND len(list_filter(wanted, lambda token, i: token <> tokens[start + i - 1]))
          <= CASE WHEN len(wanted) = 13 THEN 2 WHEN len(wanted) >= 6 THEN 1 ELSE 0 END
    GROUP BY row_no
)
SELECT doc_id, n_items IS NOT NULL AS contaminated, coalesce(n_items, 0) AS n_items, coalesce(n_windows, 0) AS n_windows
FROM docs LEFT JOIN found USING (row_no)
"""

JACCARD_COMPONENTS = r"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id,
           regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT node, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs
), shingles AS MATERIALIZED (
    SELECT DISTINCT node, string_agg(word, ' ') OVER (
        PARTITION BY node ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT node, count(*) AS size FROM shingles GROUP BY node
), links AS MATERIALIZED (
    SELECT a.node, b.node AS other
    FROM shingles a JOIN shingles b USING (shingle) JOIN sizes sa ON sa.node = a.node JOIN sizes sb ON sb.node = b.node
    GROUP BY a.node, b.node, sa.size, sb.size
    HAVING 100 * count(*) >= 80 * (sa.size + sb.size - count(*))
), reached(node, doc_id) AS (
    SELECT node, doc_id FROM docs
    UNION
    SELECT other, doc_id FROM reached JOIN links USING (node)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM docs LEFT JOIN sizes USING (node)
JOIN (SELECT node, min(doc_id) AS component_id FROM reached GROUP BY node) USING (node)
"""
