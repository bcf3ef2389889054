"""DuckDB SQL equivalents of the matrix reports."""

_SIMILARITY_MATRIX = """
SELECT book_id1 AS row_id, book_id2 AS col_id, max(sim_score) AS score
FROM book_similarities WHERE isfinite(sim_score) GROUP BY 1, 2
"""

_VECTORS = """
SELECT vec_id, embedding, embedding::DOUBLE[] AS x FROM embeddings
WHERE len(embedding) = 64 AND len([v FOR v IN embedding IF isfinite(v)]) = 64
"""

MOST_SIMILAR_BOOKS = """
SELECT book_id1 AS book_id, list(book_id2 ORDER BY sim_score DESC, book_id2)[1:10] AS similar_ids,
       list(sim_score ORDER BY sim_score DESC)[1:10] AS similarities
FROM book_similarities WHERE isfinite(sim_score) GROUP BY 1
"""

BOOK_NEIGHBOR_LISTS = """
SELECT book_id2 AS book_id, count(*) AS n_rows, list(book_id1 ORDER BY book_id1) AS listed_by
FROM book_similarities GROUP BY 1
"""

SIMILARITY_MATRIX_PRODUCT = f"""
WITH cells AS ({_SIMILARITY_MATRIX})
SELECT a.row_id, b.col_id, sum(a.score * b.score) AS "value", count(*) AS n_terms
FROM cells a JOIN cells b ON a.col_id = b.row_id GROUP BY 1, 2
"""

SIMILARITY_TRANSPOSE_SUM = f"""
WITH cells AS ({_SIMILARITY_MATRIX})
SELECT row_id, col_id, transposed, score + transposed AS strict_sum,
       coalesce(score, 0) + coalesce(transposed, 0) AS filled_sum
FROM cells FULL JOIN (SELECT col_id AS row_id, row_id AS col_id, score AS transposed FROM cells)
USING (row_id, col_id)
"""

BOOK_SIMILARITY_TOTALS = f"""
SELECT book_id, sum(score) AS total FROM (SELECT unnest([row_id, col_id]) AS book_id, score FROM ({_SIMILARITY_MATRIX}))
GROUP BY 1
"""

BOOK_NEIGHBOR_POPULARITY = f"""
SELECT row_id AS book_id, sum(score * received) AS popularity
FROM (SELECT *, sum(score) OVER (PARTITION BY col_id) AS received FROM ({_SIMILARITY_MATRIX})) GROUP BY 1
"""

GRAM_MATRIX = f"""
WITH cells AS (SELECT x, unnest(range(4096))::INT AS cell FROM ({_VECTORS}))
SELECT cell // 64 AS i, cell % 64 AS j, sum(x[cell // 64 + 1] * x[cell % 64 + 1]) AS "value"
FROM cells GROUP BY cell
"""

VECTOR_ROW_MEASURES = f"""
SELECT vec_id, list_sort(embedding) AS sorted_values, list_avg(x) AS mean_value,
       [list_product(x[1:i]) FOR i IN range(1, 65)] AS running_product,
       list_sum([x[i] * i FOR i IN range(1, 65)]) AS dot_value, embedding || sorted_values AS extended
FROM ({_VECTORS})
"""
