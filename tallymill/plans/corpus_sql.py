"""DuckDB reference queries for the corpus reports."""

_TOKENS = r"""
WITH words AS (
    SELECT doc_id, CASE right(doc_id::VARCHAR, 1) WHEN '8' THEN 'valid' WHEN '9' THEN 'test' ELSE 'train' END AS split,
           generate_subscripts(found, 1) - 1 AS place, unnest(found) AS word
    FROM (SELECT doc_id, regexp_extract_all(text, '[^ \t-\r]+') AS found FROM documents)
), vocabulary AS (
    SELECT word, row_number() OVER (ORDER BY count(*) DESC, word) - 1 AS word_id
    FROM words WHERE {counted} GROUP BY word
), tokens AS (
    SELECT doc_id, split, place, least(word_id, 9999)::INT AS token_id FROM words LEFT JOIN vocabulary USING (word)
)"""

_ALL_TOKENS = _TOKENS.format(counted="true")
_TRAIN_VOCAB_TOKENS = _TOKENS.format(counted="split = 'train'")

CORPUS_TOKEN_IDS = f"""{_ALL_TOKENS}
SELECT doc_id, coalesce(list(token_id ORDER BY place) FILTER (place >= 0), []) AS token_ids,
       count(*) FILTER (token_id = 9999) AS n_unknown
FROM documents LEFT JOIN tokens USING (doc_id) GROUP BY doc_id
"""

NEXT_WORD_WINDOWS = f"""{_ALL_TOKENS}, sequence AS (
    SELECT token_id, lead(token_id) OVER in_order AS next_id, row_number() OVER in_order - 1 AS k,
           count(*) OVER () // 20 AS lane_length
    FROM tokens WINDOW in_order AS (ORDER BY doc_id, place)
)
SELECT (k // lane_length)::INT AS lane, k % lane_length // 20 AS step,
       list(token_id ORDER BY k) AS inputs, list(next_id ORDER BY k) AS targets
FROM sequence WHERE lane_length > 0 AND lane < 20 AND step < (lane_length - 1) // 20 GROUP BY 1, 2
"""

TOKEN_EMBEDDING_LOOKUP = f"""{_ALL_TOKENS}
SELECT doc_id, place::INT AS "position", token_id, embedding FROM tokens LEFT JOIN embeddings ON vec_id = token_id
"""

CORPUS_PERPLEXITY = f"""{_TRAIN_VOCAB_TOKENS}, pairs AS (
    SELECT split, token_id AS a, lead(token_id) OVER (PARTITION BY doc_id ORDER BY place) AS b
    FROM tokens QUALIFY b IS NOT NULL
), losses AS (
    SELECT split, ln(coalesce(word_count, 0) + 10000) - ln(coalesce(pair_count, 0) + 1) AS loss
    FROM pairs
    LEFT JOIN (SELECT a, b, count(*) AS pair_count FROM pairs WHERE split = 'train' GROUP BY 1, 2) USING (a, b)
    LEFT JOIN (SELECT a, count(*) AS word_count FROM pairs WHERE split = 'train' GROUP BY 1) USING (a)
)
SELECT split, count(*) AS n_pairs, avg(loss) AS mean_loss, exp(mean_loss) AS perplexity FROM losses GROUP BY 1
"""
