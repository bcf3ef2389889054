"""Reports on the sparse book similarity matrix and the tall-and-skinny embedding matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from tallymill.functions import vectors
from tallymill.functions.json import format_json
from tallymill.functions.numbers import is_finite, row_sum
from tallymill.operators import matrices
from tallymill.operators.joins import aligned_add
from tallymill.operators.ordering import collect_by_key, collect_top_n
from tallymill.scratch import materialize
from tallymill.sources.tables import load_table

EMBEDDING_WIDTH = 64


def _load_scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "book_similarities").filter(
        is_finite("sim_score")
    )


def _load_matrix_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _load_scored_pairs(spark, data_dir).select(
        "book_id1", "book_id2", "sim_score"
    )
    return pairs.toDF("row_id", "col_id", "value")


def _load_similarity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the similarity matrix, keeping the maximum score for duplicate pairs."""
    return (
        _load_matrix_entries(spark, data_dir)
        .groupBy("row_id", "col_id")
        .agg(F.max("value").alias("value"))
    )


def _load_complete_vectors(spark: SparkSession, data_dir: str, width: int) -> DataFrame:
    return load_table(spark, data_dir, "embeddings").filter(
        vectors.is_valid_vector("embedding", width)
    )


def similar_books_json(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return each book's top ``n`` similar books by descending score, as arrays and as a JSON string for serving."""
    record = struct(
        col("book_id1").alias("bookId1"),
        col("book_id2").alias("bookId2"),
        col("sim_score").alias("similarity"),
    )
    order_by = [desc("sim_score"), "book_id2"]
    return collect_top_n(
        _load_scored_pairs(spark, data_dir), "book_id1", order_by, n, record, "similar"
    ).select(
        col("book_id1").alias("book_id"),
        col("similar.bookId2").alias("similar_ids"),
        col("similar.similarity").alias("similarities"),
        format_json("similar").alias("similar_json"),
    )


def book_neighbor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a reverse adjacency list: for each book, the sorted IDs of all books that list it as similar."""
    pairs = load_table(spark, data_dir, "book_similarities").select(
        col("book_id2").alias("book_id"), "book_id1"
    )
    neighbor_lists = collect_by_key(
        pairs, "book_id", "book_id1", "book_id1", "listed_by"
    )
    return neighbor_lists.select(
        "book_id", size("listed_by").cast("long").alias("n_rows"), "listed_by"
    )


def similarity_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the similarity matrix by itself to score two-hop neighbors."""
    matrix = materialize(_load_similarity_matrix(spark, data_dir))
    return matrices.matmul(matrix, matrix)


def similarity_transpose_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the similarity matrix to its transpose.

    A missing entry on either side makes ``strict_sum`` null and is treated as 0 in ``filled_sum``.
    """
    return matrices.beside_transpose(
        _load_matrix_entries(spark, data_dir), merge=F.max
    ).select(
        "row_id",
        "col_id",
        "transposed",
        (col("value") + col("transposed")).alias("strict_sum"),
        row_sum(["value", "transposed"]).alias("filled_sum"),
    )


def _row_sums(matrix: DataFrame) -> DataFrame:
    return matrix.groupBy("row_id").agg(F.sum("value").alias("value"))


def book_similarity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's weighted degree: the sum of its outgoing and incoming similarity scores."""
    matrix = _load_similarity_matrix(spark, data_dir)
    totals = aligned_add(
        _row_sums(matrix), _row_sums(matrices.transpose(matrix)), "row_id", fill=0.0
    )
    return totals.toDF("book_id", "total")


def book_neighbor_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the popularity of each book's neighbors by multiplying the matrix by its vector of column sums."""
    matrix = materialize(_load_similarity_matrix(spark, data_dir))
    return matrices.matvec(matrix, _row_sums(matrices.transpose(matrix))).toDF(
        "book_id", "popularity"
    )


def gram_matrix(
    spark: SparkSession, data_dir: str, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Compute the entries of the Gram matrix X'X, where the rows of X are the valid embeddings."""
    return matrices.gram_matrix(
        _load_complete_vectors(spark, data_dir, width), "embedding", width
    )


def tall_qr_factor(
    spark: SparkSession, data_dir: str, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Compute the triangular factor R of X = QR, where the rows of X are the valid embeddings."""
    return matrices.tall_qr(
        _load_complete_vectors(spark, data_dir, width), "embedding", width
    )


def vector_row_measures(
    spark: SparkSession, data_dir: str, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Compute each valid embedding's sorted values, mean, cumulative product and position-weighted sum.

    ``extended`` is the embedding concatenated with its sorted values.
    """
    sorted_values = sort_array("embedding")
    return _load_complete_vectors(spark, data_dir, width).select(
        "vec_id",
        sorted_values.alias("sorted_values"),
        vectors.vector_mean("embedding").alias("mean_value"),
        vectors.running_product("embedding").alias("running_product"),
        vectors.dot("embedding", sequence(lit(1), lit(width))).alias("dot_value"),
        concat("embedding", sorted_values).alias("extended"),
    )
