"""Tests for image decoding, scoring and training, using NumPy references and held-out images."""

import gzip
import zlib

import numpy as np
import pytest

from tallymill.models import images
from tallymill.models.image_classifier import train_classifier
from tallymill.models.scoring import score_images
from tallymill.plans import images as reports
from tests.helpers import read_records, rows, table, write_table

SHARD_SCHEMA = "shard_id long, split_name string, image_file binary, label_file binary"


def make_shard_files(labels: list[int]) -> tuple[bytes, bytes]:
    """Build synthetic gzipped image and label files. All pixels are 255 for odd labels and 0 for even labels."""
    pixels = b"".join(bytes([label % 2 * 255]) * images.N_PIXELS for label in labels)
    return gzip.compress(bytes(16) + pixels), gzip.compress(bytes(8) + bytes(labels))


def decode_images_locally(data_dir: str) -> tuple[list[tuple], np.ndarray]:
    """Return (shard, position, split, label) keys and normalized pixels for all valid images, in key order."""
    keys, pixels = [], []
    for shard in sorted(
        read_records(data_dir, "image_shards"), key=lambda shard: shard["shard_id"]
    ):
        try:
            pixel_bytes, labels = (
                gzip.decompress(shard["image_file"])[16:],
                gzip.decompress(shard["label_file"])[8:],
            )
        except (TypeError, OSError, EOFError, zlib.error):
            continue
        if len(pixel_bytes) == 784 * len(labels):
            valid_positions = [
                position for position, label in enumerate(labels) if label < 10
            ]
            keys += [
                (shard["shard_id"], i, shard["split_name"], labels[i])
                for i in valid_positions
            ]
            pixels.append(
                np.frombuffer(pixel_bytes, np.uint8).reshape(-1, 784)[valid_positions]
            )
    return keys, (np.vstack(pixels) - 127.5) / 255


def test_corrupt_shards_are_skipped_and_reported(spark, tmp_path):
    pixels, labels = make_shard_files([1, 255, 2])
    shards = [
        (1, "test", pixels, labels),
        (2, "test", pixels[:-9], labels),
        (3, "test", pixels, None),
        (4, "test", pixels, make_shard_files([1, 2])[1]),
        (5, "test", b"", b""),
        (6, "test", *make_shard_files([])),
    ]
    data_dir = write_table(tmp_path, "image_shards", SHARD_SCHEMA, shards)
    dataset = rows(reports.image_dataset_load(spark, data_dir, output_dir=data_dir))
    assert dataset == [(1, 0, "test", 1, [0.5] * 784), (1, 2, "test", 2, [-0.5] * 784)]
    assert sorted(
        shard["shard_id"] for shard in read_records(data_dir, "damaged_shards")
    ) == [2, 3, 4, 5]


def test_image_and_label_files_are_paired_into_shards(spark, tmp_path):
    pixels, labels = make_shard_files([3, 4])
    for name, content in {
        "train-07-images": pixels,
        "train-07-labels": labels,
        "test-8-images": pixels,
    }.items():
        (tmp_path / f"{name}.gz").write_bytes(content)
    decoded_df = images.decode_shards(images.read_shard_files(spark, str(tmp_path)))
    labelled_rows = rows(
        images.filter_labelled_images(decoded_df), "shard_id", "split_name", "label"
    )
    assert labelled_rows == [(7, "train", 3), (7, "train", 4)]
    assert rows(images.damaged_shards(decoded_df)) == [(8, "a file is missing")]


def test_mnist_files_are_paired_by_directory_and_audited(spark, tmp_path):
    pixels, labels = make_shard_files([3, 255, 3, 0])
    file_pairs = {
        "1/train": (pixels, labels),
        "1/t10k": make_shard_files([255]),
        "2/train": (b"", labels),
        "3/train": (b"", None),
        "old set/4/train": (pixels, make_shard_files([1])[1]),
    }
    for stem, contents in file_pairs.items():
        (tmp_path / stem).parent.mkdir(parents=True, exist_ok=True)
        for suffix, content in zip(("images-idx3", "labels-idx1"), contents):
            if content is not None:
                (tmp_path / f"{stem}-{suffix}-ubyte.gz").write_bytes(content)
    assert rows(images.audit_shards(images.read_shard_files(spark, str(tmp_path)))) == [
        (1, "test", "sound", 0, [0] * 10, None),
        (1, "train", "sound", 3, [1, 0, 0, 2] + [0] * 6, pytest.approx(1 / 6)),
        (2, "train", "unreadable", None, None, None),
        (3, "train", "unpaired", None, None, None),
        (4, "train", "mismatched", None, None, None),
    ]


def test_dataset_holds_out_first_twelfth_of_training_images(spark, odd_data_dir):
    keys, pixels = decode_images_locally(odd_data_dir)
    train_keys = [key for key in keys if key[2] == "train"]
    holdout_keys = set(train_keys[: len(train_keys) // 12])
    dataset = rows(reports.image_dataset_load(spark, odd_data_dir))
    assert [row[:4] for row in dataset] == [
        (*k[:2], "validation" if k in holdout_keys else k[2], k[3]) for k in keys
    ]
    assert np.array_equal([row[4] for row in dataset], pixels.astype(np.float32))


def test_template_scores_and_metrics_match_numpy(spark, odd_data_dir):
    keys, pixels = decode_images_locally(odd_data_dir)
    splits = np.array([key[2] for key in keys])
    labels = np.array([key[3] for key in keys])
    pixels_by_class = [
        pixels[(splits == "train") & (labels == label)] for label in range(10)
    ]
    centroids = np.array(
        [group.sum(axis=0) / max(len(group), 1) for group in pixels_by_class]
    )
    scores = -0.5 * np.square(pixels[:, None] - centroids).sum(axis=2)
    log_probs = scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)

    predictions = rows(reports.image_batch_scoring(spark, odd_data_dir))
    assert [row[:4] for row in predictions] == [
        (*k[:2], k[3], pred) for k, pred in zip(keys, scores.argmax(axis=1))
    ]
    np.testing.assert_allclose(
        [row[4] for row in predictions], np.exp(log_probs), rtol=1e-9
    )

    misclassified = scores.argmax(axis=1) != labels
    losses = -log_probs[np.arange(len(keys)), labels]
    metrics = rows(reports.image_model_metrics(spark, odd_data_dir))
    assert [row[0] for row in metrics] == sorted(set(splits))
    for split, *actual in metrics:
        mask = splits == split
        assert actual == pytest.approx(
            [mask.sum(), 100 * misclassified[mask].mean(), losses[mask].mean()],
            rel=1e-9,
        )


@pytest.mark.parametrize("batch_size", [1, 4, 100])
def test_custom_model_scores_all_images_regardless_of_batch_size(spark, batch_size):
    labels = [0, 1, 1, 0, 1, 0, 0]
    decoded_df = images.decode_shards(
        table(spark, SHARD_SCHEMA, [(1, "test", *make_shard_files(labels))])
    )
    scored_df = score_images(
        decoded_df, lambda pixels: np.outer(pixels.mean(axis=1), [-1, 1]), batch_size
    )
    assert rows(scored_df, "position", "predicted") == list(enumerate(labels))


def test_classifier_is_accurate_on_holdout_without_label_leakage(
    spark, data_dir, tmp_path
):
    predictions = rows(reports.image_classifier_training(spark, data_dir))
    assert {row[2] for row in predictions} == {"validation", "test"}
    assert (
        np.mean([label != predicted for *_, label, predicted, _ in predictions]) < 0.05
    )
    probs = np.array([row[5] for row in predictions])
    assert np.allclose(probs.sum(axis=1), 1) and list(probs.argmax(axis=1)) == [
        row[4] for row in predictions
    ]
    assert np.mean([-np.log(row[5][row[3]]) for row in predictions]) < 0.3

    shards = {
        shard["shard_id"]: shard for shard in read_records(data_dir, "image_shards")
    }
    for shard_id, position, *_ in predictions:
        labels = bytearray(gzip.decompress(shards[shard_id]["label_file"]))
        labels[8 + position] = 0
        shards[shard_id]["label_file"] = gzip.compress(labels)
    relabelled_dir = write_table(
        tmp_path,
        "image_shards",
        SHARD_SCHEMA,
        [tuple(s.values()) for s in shards.values()],
    )
    relabelled_predictions = rows(
        reports.image_classifier_training(spark, relabelled_dir)
    )
    assert [row[4] for row in relabelled_predictions] == [row[4] for row in predictions]


def test_saved_classifier_reproduces_test_metrics(spark, tiny_data_dir, tmp_path):
    reports.image_classifier_training(spark, tiny_data_dir, output_dir=str(tmp_path))
    (expected,) = [
        row
        for row in read_records(str(tmp_path), "classifier_errors")
        if row["split"] == "test"
    ]
    metrics_df = reports.image_model_metrics(
        spark, tiny_data_dir, model=f"{tmp_path}/classifier.json"
    )
    assert metrics_df.filter("split_name = 'test'").first()[1:] == pytest.approx(
        tuple(expected.values())[1:]
    )


def test_empty_training_set_gives_uniform_class_scores(spark):
    model = train_classifier(table(spark, "image binary, label long", []), seed=1)
    assert np.ptp(model(np.zeros((1, images.N_PIXELS)))) == 0
