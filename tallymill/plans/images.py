"""Reports on shards of labelled images. Corrupt shards and images without a valid class label are skipped."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.models import images
from tallymill.models.image_classifier import ImageClassifier, train_classifier
from tallymill.models.scoring import (
    ImageModel,
    compute_classification_metrics,
    fit_nearest_centroid,
    score_images,
)
from tallymill.operators.skew import repartition_small_scan
from tallymill.scratch import materialize, scratch_path
from tallymill.sources.tables import load_table, save_table

log = logging.getLogger(__name__)


def _load_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        load_table(spark, data_dir, "image_shards"), "shard_id"
    )


def image_dataset_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load scaled, labelled images with a validation split. Skipped shards are recorded in ``damaged_shards``."""
    decoded = materialize(images.decode_shards(_load_shards(spark, data_dir)))
    save_table(
        images.damaged_shards(decoded),
        output_dir or scratch_path(spark, "output"),
        "damaged_shards",
    )
    dataset = images.with_splits(images.filter_labelled_images(decoded))
    return dataset.select(
        "shard_id",
        "position",
        "split",
        "label",
        images.scale_pixels("image").alias("pixels"),
    )


def image_classifier_training(
    spark: SparkSession, data_dir: str, seed: int = 12345, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier and return its predictions for the validation and test splits.

    The model is saved as ``classifier.json``. Its error metrics are logged and saved as ``classifier_errors``.
    """
    output_dir = output_dir or scratch_path(spark, "output")
    decoded = materialize(images.decode_shards(_load_shards(spark, data_dir)))
    dataset = images.with_splits(images.filter_labelled_images(decoded))
    model = train_classifier(dataset.filter(col("split") == "train"), seed)
    model.save(spark, f"{output_dir}/classifier.json")
    predictions = materialize(
        score_images(dataset.filter(col("split").isin("validation", "test")), model)
    )
    for row in save_table(
        compute_classification_metrics(predictions, "split"),
        output_dir,
        "classifier_errors",
    ).collect():
        log.info(
            "Error on %d %s images: %.2f%%", row.n_images, row.split, row.error_rate
        )
    return predictions.select(
        "shard_id", "position", "split", "label", "predicted", "probabilities"
    )


def _load_and_score_images(
    spark: SparkSession, data_dir: str, model: ImageModel | str | None
) -> DataFrame:
    labelled = images.filter_labelled_images(
        images.decode_shards(_load_shards(spark, data_dir))
    )
    if model is None:
        labelled = materialize(labelled)
        model = fit_nearest_centroid(labelled.filter(col("split_name") == "train"))
    elif isinstance(model, str):
        model = ImageClassifier.load(spark, model)
    return score_images(labelled, model)


def image_batch_scoring(
    spark: SparkSession, data_dir: str, model: ImageModel | str | None = None
) -> DataFrame:
    """Return the class probabilities and predicted class for every image.

    ``model`` is a callable or the path to a saved classifier. If omitted, a nearest-centroid classifier
    is fitted on the training split.
    """
    return _load_and_score_images(spark, data_dir, model).select(
        "shard_id", "position", "label", "predicted", "probabilities"
    )


def image_model_metrics(
    spark: SparkSession, data_dir: str, model: ImageModel | str | None = None
) -> DataFrame:
    """Compute a model's error rate and mean cross-entropy on each split.

    See :func:`image_batch_scoring` for the ``model`` parameter.
    """
    return compute_classification_metrics(
        _load_and_score_images(spark, data_dir, model), "split_name"
    )
