"""Batch inference and evaluation metrics for any image model."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, try_divide, zeroifnull

from tallymill.columns import ColumnNames, as_list
from tallymill.functions.vectors import cross_entropy, vector_argmax, softmax
from tallymill.models.images import (
    N_CLASSES,
    MAX_PIXEL_VALUE,
    N_PIXELS,
    to_byte_matrix,
    to_pixel_matrix,
)
from tallymill.tensors import from_matrix

# A model maps a matrix with one scaled image per row to a score matrix with one column per class.
ImageModel = Callable[[np.ndarray], np.ndarray]


def score_images(
    images: DataFrame, model: ImageModel, batch_size: int = 64
) -> DataFrame:
    """Replace ``image`` with the model's ``scores``, the ``predicted`` class and the class ``probabilities``.

    The model is serialized to the executors and called on at most ``batch_size`` images at a time.
    """

    @arrow_udf("array<double>")
    def score(batch: pa.Array) -> pa.Array:
        scores = [
            model(to_pixel_matrix(batch.slice(start, batch_size)))
            for start in range(0, len(batch), batch_size)
        ]
        return from_matrix(np.vstack(scores).astype(np.float64))

    scored_df = images.withColumn("scores", score("image")).drop("image")
    return scored_df.withColumns(
        {"predicted": vector_argmax("scores"), "probabilities": softmax("scores")}
    )


def compute_classification_metrics(scored_df: DataFrame, by: ColumnNames) -> DataFrame:
    """Compute the image count, error rate (as a percentage) and mean cross-entropy per group."""
    return scored_df.groupBy(*as_list(by)).agg(
        count("*").alias("n_images"),
        (100 * avg((col("predicted") != col("label")).cast("double"))).alias(
            "error_rate"
        ),
        avg(cross_entropy("scores", "label")).alias("mean_loss"),
    )


def fit_nearest_centroid(images: DataFrame) -> ImageModel:
    """Fit a baseline that scores each class as -0.5 times the squared distance to its centroid (mean image).

    Pixel bytes are summed as integers, per partition first, so the model does not depend on row order. A class
    with no images gets an all-zero centroid.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((N_CLASSES, N_PIXELS), np.int64)
        counts = np.zeros(N_CLASSES, np.int64)
        for batch in batches:
            pixels, labels = to_byte_matrix(batch["image"]), batch["label"].to_numpy()
            counts += np.bincount(labels, minlength=N_CLASSES)
            sums += [
                pixels[labels == label].sum(axis=0, dtype=np.int64)
                for label in range(N_CLASSES)
            ]
        yield pa.record_batch(
            {
                "cell": np.arange(sums.size),
                "sum": sums.ravel(),
                "n": counts.repeat(N_PIXELS),
            }
        )

    partial_sums = images.select("label", "image").mapInArrow(
        compute_partial_sums, "cell bigint, sum bigint, n bigint"
    )
    scaled_mean = (
        try_divide(F.sum("sum"), F.sum("n")) - MAX_PIXEL_VALUE / 2
    ) / MAX_PIXEL_VALUE
    pixel_means = (
        partial_sums.groupBy("cell")
        .agg(zeroifnull(scaled_mean).alias("mean"))
        .toArrow()
    )
    centroids = np.zeros((N_CLASSES, N_PIXELS))
    centroids.flat[pixel_means["cell"].to_numpy()] = pixel_means["mean"].to_numpy()

    def predict_scores(pixels: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [-0.5 * np.square(pixels - centroid).sum(axis=1) for centroid in centroids]
        )

    return predict_scores
