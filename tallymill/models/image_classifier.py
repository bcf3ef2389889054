"""An image classifier trained in a single pass over any number of images.

Features come from a seeded random convolution layer with ReLU and average pooling (random filters
perform nearly as well as learned ones; see Saxe et al., "On Random Weights and Unsupervised Feature Learning",
2011). The output layer is a ridge regression on one-hot labels. Fitting it requires only a fixed-size
Gram matrix, whose partial sums are computed independently by each task.
"""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallymill import filesystem
from tallymill.models.images import N_CLASSES, IMAGE_SIZE, to_pixel_matrix
from tallymill.operators.matrices import gram_rows
from tallymill.tensors import from_matrix

KERNEL_SIZE = 5
POOL_SIZE = 6

# Regression target for the true class. With a target of 0 for the other classes, softmax maps it
# to a probability of 0.999.
TARGET_SCORE = 9.0

_CELLS_PER_SIDE = (IMAGE_SIZE - KERNEL_SIZE + 1) // POOL_SIZE
_IMAGES_PER_BATCH = 64


@dataclass(frozen=True, eq=False)
class ImageClassifier:
    """A trained model. Call it on a matrix of scaled images to get one score per class for each image."""

    kernels: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def __call__(self, pixels: np.ndarray) -> np.ndarray:
        return (
            _extract_features(
                pixels.astype(np.float32), self.kernels.astype(np.float32)
            )
            @ self.weights
            + self.biases
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a single small JSON file at a new path."""
        filesystem.write_text_atomically(
            spark,
            path,
            json.dumps({name: param.tolist() for name, param in vars(self).items()}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ImageClassifier":
        return cls(
            **{
                name: np.array(param)
                for name, param in json.loads(filesystem.read_text(spark, path)).items()
            }
        )


def train_classifier(
    images: DataFrame, seed: int, n_filters: int = 16, l2_penalty: float = 0.05
) -> ImageClassifier:
    """Train a classifier on the ``image`` and ``label`` columns.

    ``l2_penalty`` is the regularization strength, relative to the mean feature variance. It limits
    overfitting on small training sets.
    """
    kernels = np.random.default_rng(seed).standard_normal(
        (KERNEL_SIZE**2, n_filters), np.float32
    )
    kernels -= kernels.mean(axis=0)
    n_dims = n_filters * _CELLS_PER_SIDE**2 + N_CLASSES

    @arrow_udf("array<float>")
    def encode_features_and_labels(batch: pa.Array, labels: pa.Array) -> pa.Array:
        features = _extract_features(to_pixel_matrix(batch, np.float32), kernels)
        return from_matrix(
            np.hstack(
                [features, np.eye(N_CLASSES, dtype=np.float32)[labels.to_numpy()]]
            )
        )

    gram_matrix = np.zeros((n_dims, n_dims))
    for i, row in gram_rows(
        images, encode_features_and_labels("image", "label"), n_dims
    ).collect():
        gram_matrix[i] = row
    return ImageClassifier(kernels, *_fit_output_layer(gram_matrix, l2_penalty))


def _extract_features(pixels: np.ndarray, kernels: np.ndarray) -> np.ndarray:
    """Apply convolution, ReLU and average pooling, then take the square root."""
    pooled = []
    for start in range(0, len(pixels), _IMAGES_PER_BATCH):
        batch = pixels[start : start + _IMAGES_PER_BATCH].reshape(
            -1, IMAGE_SIZE, IMAGE_SIZE
        )
        patches = np.lib.stride_tricks.sliding_window_view(
            batch, (KERNEL_SIZE, KERNEL_SIZE), axis=(1, 2)
        )
        activations = np.maximum(patches.reshape(-1, KERNEL_SIZE**2) @ kernels, 0)
        cells = activations.reshape(
            len(batch), _CELLS_PER_SIDE, POOL_SIZE, _CELLS_PER_SIDE, POOL_SIZE, -1
        )
        pooled.append(cells.mean(axis=2).mean(axis=3).reshape(len(batch), -1))
    return np.sqrt(np.vstack(pooled))


def _fit_output_layer(
    gram_matrix: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for the ridge weights and biases from the Gram matrix of features concatenated with one-hot labels."""
    moments = gram_matrix / max(np.trace(gram_matrix[-N_CLASSES:, -N_CLASSES:]), 1)
    feature_moments = moments[:-N_CLASSES, :-N_CLASSES]
    cross_moments = moments[:-N_CLASSES, -N_CLASSES:]
    feature_means = cross_moments.sum(axis=1)
    priors = np.diag(moments)[-N_CLASSES:]
    covariance = feature_moments - np.outer(feature_means, feature_means)
    ridge = max(l2_penalty * np.diag(covariance).mean(), 1e-6) * np.eye(len(covariance))
    weights = np.linalg.solve(
        covariance + ridge, cross_moments - np.outer(feature_means, priors)
    )
    return TARGET_SCORE * weights, TARGET_SCORE * (priors - feature_means @ weights)
