"""Load labelled images from pairs of gzipped IDX files.

Each image is stored as 784 bytes in the binary ``image`` column until its pixel values are needed.
"""

import gzip
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.columns import ColumnOrName, alias_columns, as_struct
from tallymill.operators.callbacks import flat_map_rows
from tallymill.operators.sampling import holdout_split
from tallymill.tensors import from_matrix

# IDX format: a header, then one unsigned byte per pixel or per label.
IMAGE_HEADER_BYTES = 16
LABEL_HEADER_BYTES = 8
IMAGE_SIZE = 28
N_PIXELS = IMAGE_SIZE * IMAGE_SIZE
MAX_PIXEL_VALUE = 255
N_CLASSES = 10

# The validation set is one twelfth of the training images, capped at this size.
MAX_VALIDATION_IMAGES = 5000

# Error messages for invalid file pairs, keyed by shard status.
SHARD_ERROR_MESSAGES = {
    "unpaired": "a file is missing",
    "unreadable": "a file does not unzip",
    "mismatched": "images and labels do not pair up",
}

_FILE_NAME_PATTERN = (
    r"^(.*/([^/]*))/([^/]+?)(?:-(\d+))?-(images|labels)(?:-idx[13]-ubyte)?\.gz\z"
)
_SHARD_COLUMNS = ("shard_id", "split_name", "image_file", "label_file")
_DECODED_SCHEMA = "shard_id bigint, split_name string, position int, label bigint, image binary, problem string"
_AUDIT_SCHEMA = """shard_id bigint, split string, status string,
                   n_images bigint, class_counts array<bigint>, mean_pixel double"""


def read_shard_files(spark: SparkSession, root_dir: str) -> DataFrame:
    """Recursively read image and label files and pair them into shards, using only their directory and file name.

    Accepts the standard ``<split>-images-idx3-ubyte.gz`` and ``<split>-labels-idx1-ubyte.gz``, where the split
    't10k' means 'test', or ``<split>-<number>-images.gz`` and ``<split>-<number>-labels.gz``. The ``shard_id`` is
    that number, falling back to the directory name if it is numeric, then to a hash of the directory and the split.
    """
    nonempty_df = spark.read.format("binaryFile").load(
        root_dir, pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    # The reader skips empty files, so recover them from its file listing.
    listing_df = spark.createDataFrame(
        pa.table({"path": pa.array(nonempty_df.inputFiles(), pa.string())})
    )
    files_df = nonempty_df.select("_metadata.file_path", "content").union(
        listing_df.withColumn("content", lit(b""))
    )
    dir_path, dir_name, prefix, shard_number, file_type = (
        regexp_extract("file_path", _FILE_NAME_PATTERN, i) for i in range(1, 6)
    )
    group_keys = {
        "place": regexp_replace(dir_path, "/+", "/"),
        "number": coalesce(shard_number.try_cast("long"), dir_name.try_cast("long")),
        "split_name": when(prefix == "t10k", "test").otherwise(prefix),
    }
    contents = {
        f"{name}_file": F.max(when(file_type == f"{name}s", col("content")))
        for name in ("image", "label")
    }
    pairs_df = (
        files_df.where(file_type != "")
        .groupBy(*alias_columns(group_keys))
        .agg(*alias_columns(contents))
    )
    shard_id = coalesce("number", xxhash64("place", "split_name"))
    return pairs_df.withColumn("shard_id", shard_id).select(*_SHARD_COLUMNS)


def decode_shards(shards: DataFrame) -> DataFrame:
    """Decompress and validate each shard, returning one row per image, or one row with a ``problem`` if invalid."""
    schema = to_arrow_schema(as_struct(_DECODED_SCHEMA))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, split_name, *files in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            status, pixels, labels = _decode_file_pair(
                *(file.as_py() for file in files)
            )
            if status in SHARD_ERROR_MESSAGES:
                error_row = {
                    "shard_id": shard_id.as_py(),
                    "split_name": split_name.as_py(),
                    "problem": SHARD_ERROR_MESSAGES[status],
                }
                yield pa.RecordBatch.from_pylist([error_row], schema)
            elif n_images := len(labels):
                images = pa.Array.from_buffers(
                    pa.binary(N_PIXELS), n_images, [None, pa.py_buffer(pixels)]
                )
                shard_metadata = pa.repeat(shard_id, n_images), pa.repeat(
                    split_name, n_images
                )
                yield pa.record_batch(
                    [
                        *shard_metadata,
                        np.arange(n_images),
                        labels,
                        images,
                        pa.nulls(n_images),
                    ],
                    schema=schema,
                )

    return shards.select(*_SHARD_COLUMNS).mapInArrow(decode, _DECODED_SCHEMA)


def audit_shards(shards: DataFrame) -> DataFrame:
    """Report each shard's ``status`` and, if valid, the counts and mean pixel value of its images with valid labels."""

    def audit(shard: dict) -> Iterator[dict]:
        status, pixels, labels = _decode_file_pair(
            shard["image_file"], shard["label_file"]
        )
        report = {
            "shard_id": shard["shard_id"],
            "split": shard["split_name"],
            "status": status,
        }
        if status not in SHARD_ERROR_MESSAGES:
            is_valid = labels < N_CLASSES
            report["n_images"], report["class_counts"] = is_valid.sum(), np.bincount(
                labels[is_valid], minlength=N_CLASSES
            )
            report["mean_pixel"] = (
                pixels[is_valid].mean() / MAX_PIXEL_VALUE - 0.5
                if is_valid.any()
                else None
            )
        yield report

    return flat_map_rows(shards.select(*_SHARD_COLUMNS), audit, _AUDIT_SCHEMA)


def _decode_file_pair(
    image_file: bytes | None, label_file: bytes | None
) -> tuple[str, np.ndarray | None, np.ndarray | None]:
    """Return a file pair's status, image byte matrix and labels. Both arrays are None unless the status is 'sound'."""
    if image_file is None or label_file is None:
        return "unpaired", None, None
    if not image_file or not label_file:
        return "unreadable", None, None
    try:
        images = gzip.decompress(image_file)
        labels = gzip.decompress(label_file)
    except (OSError, EOFError, zlib.error):
        return "unreadable", None, None
    if (
        len(images) - IMAGE_HEADER_BYTES
        != (len(labels) - LABEL_HEADER_BYTES) * N_PIXELS
    ):
        return "mismatched", None, None
    pixels = np.frombuffer(images, np.uint8)[IMAGE_HEADER_BYTES:].reshape(-1, N_PIXELS)
    return "sound", pixels, np.frombuffer(labels, np.uint8)[LABEL_HEADER_BYTES:]


def damaged_shards(decoded_df: DataFrame) -> DataFrame:
    """Return the shards that failed to decode, each with its ``problem``."""
    return decoded_df.where(isnotnull("problem")).select("shard_id", "problem")


def filter_labelled_images(decoded_df: DataFrame) -> DataFrame:
    """Keep images with a valid class label. ``position`` remains the index in the unfiltered shard."""
    return decoded_df.where(col("label") < N_CLASSES).drop("problem")


def with_splits(images: DataFrame) -> DataFrame:
    """Add ``split`` from the shard's split name, holding out the first training images for validation."""
    is_training = col("split_name") == "train"
    validation_size = min(
        MAX_VALIDATION_IMAGES, images.where(is_training).count() // 12
    )
    flagged_df = holdout_split(
        images, ["shard_id", "position"], validation_size, among=is_training
    )
    split = when(col("held_out"), "validation").otherwise(col("split_name"))
    return flagged_df.withColumn("split", split).drop("held_out")


def to_byte_matrix(images: pa.Array) -> np.ndarray:
    """Convert images to a uint8 matrix with one row per image."""
    return np.frombuffer(b"".join(images.to_pylist()), np.uint8).reshape(
        len(images), N_PIXELS
    )


def to_pixel_matrix(images: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Convert images to a matrix with one row per image and pixels scaled to [-0.5, 0.5]."""
    lookup_table = (
        (np.arange(MAX_PIXEL_VALUE + 1) - MAX_PIXEL_VALUE / 2) / MAX_PIXEL_VALUE
    ).astype(dtype)
    return lookup_table[to_byte_matrix(images)]


def scale_pixels(image: ColumnOrName) -> Column:
    """Convert a binary image to an array of floats scaled to [-0.5, 0.5]."""

    @arrow_udf("array<float>")
    def scale(images: pa.Array) -> pa.Array:
        return from_matrix(to_pixel_matrix(images, np.float32))

    return scale(image)
