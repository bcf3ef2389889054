"""Tests for sparse and tall-and-skinny matrix operations, using NumPy as a reference."""

import json

import numpy as np
import pytest
from tallymill.plans import matrices as reports
from tallymill.plans.matrices_sql import MOST_SIMILAR_BOOKS
from tests.helpers import assert_matches_sql, read_records, rows, table


def to_coordinate_df(spark, matrix):
    records = [
        (i, j, value) for (i, j), value in np.ndenumerate(np.array(matrix, float))
    ]
    return table(spark, "row_id int, col_id int, value double", records)


def to_dense_matrix(df, shape) -> np.ndarray:
    matrix = np.zeros(shape)
    for i, j, value, *_ in df.collect():
        matrix[i, j] = value
    return matrix


def to_vector_df(spark, matrix, num_partitions):
    return table(
        spark, "x array<double>", [(list(row),) for row in matrix]
    ).repartition(num_partitions)


def test_qr_report_matches_cholesky_factor(spark, odd_data_dir):
    x = np.array(
        [
            row["embedding"]
            for row in read_records(odd_data_dir, "embeddings")
            if row["embedding"]
        ]
    )
    factor_df = reports.tall_qr_factor(spark, odd_data_dir)
    assert factor_df.count() == 64 * 65 // 2
    np.testing.assert_allclose(
        to_dense_matrix(factor_df, (64, 64)), np.linalg.cholesky(x.T @ x).T, atol=1e-10
    )


def test_similar_books_match_sql_and_json_round_trips(spark, odd_data_dir):
    books_df = reports.similar_books_json(spark, odd_data_dir)
    assert_matches_sql(books_df.drop("similar_json"), odd_data_dir, MOST_SIMILAR_BOOKS)
    for book_id, similar_ids, scores, similar_json in books_df.collect():
        expected = [
            {"bookId1": book_id, "bookId2": i, "similarity": s}
            for i, s in zip(similar_ids, scores)
        ]
        assert json.loads(similar_json) == expected
