"""Two separate feature views of a document for co-training: text content, and page metadata and layout."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log2, rint, xxhash64
from pyspark.sql.types import NumericType

from tallymill.columns import quoted
from tallymill.llm.batches import get_text_bytes
from tallymill.llm.words import (
    REPEAT_WINDOW,
    TokenisedTexts,
    count_duplicate_lines,
    mix64,
)

WORD_BUCKETS = 64
PAGE_BUCKETS = 256

# Unlisted punctuation gets the symbol class. All other bytes, including non-ASCII letters, count as lowercase.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
    "!?",
)
_SYMBOL_CLASS = len(_BYTE_CLASSES)
_N_BYTE_CLASSES = _SYMBOL_CLASS + 1

_BYTE_TO_CLASS = np.zeros(256, np.uint8)
_BYTE_TO_CLASS[list(string.punctuation.encode())] = _SYMBOL_CLASS
for _kind, _members in enumerate(_BYTE_CLASSES):
    _BYTE_TO_CLASS[list(_members.encode())] = _kind


def extract_content_features(texts: pa.Array, words: TokenisedTexts) -> np.ndarray:
    """Extract length-normalized features: hashed word frequencies, byte-class bigram frequencies,
    and the fractions of repeated words, phrases and lines."""
    row_indices, hashes = words.ngrams(1)
    flat_indices = row_indices * WORD_BUCKETS + (
        hashes % np.uint64(WORD_BUCKETS)
    ).astype(np.int64)
    word_counts = np.bincount(
        flat_indices, minlength=len(texts) * WORD_BUCKETS
    ).reshape(len(texts), WORD_BUCKETS)

    text_bytes, lengths = get_text_bytes(texts)
    bigram_counts = [
        np.bincount(
            byte_classes[:-1] * _N_BYTE_CLASSES + byte_classes[1:],
            minlength=_N_BYTE_CLASSES**2,
        )
        for byte_classes in np.split(
            _BYTE_TO_CLASS[text_bytes], np.cumsum(lengths)[:-1]
        )
    ]

    repeats_previous = (np.diff(words.code, prepend=-1) == 0) & (
        np.diff(words.row, prepend=-1) == 0
    )
    n_repeated = np.c_[
        words.per_text(repeats_previous),
        words.per_text(words.in_repeated_window(REPEAT_WINDOW)),
    ]
    repeat_ratios = n_repeated / np.maximum(words.per_text(), 1)[:, None]
    dup_line_ratio = count_duplicate_lines(texts) / _count_lines(texts)
    features = np.c_[
        _normalize_rows(word_counts),
        np.sqrt(_normalize_rows(np.array(bigram_counts))),
        repeat_ratios,
        dup_line_ratio,
    ]
    return features.astype(np.float16)


def extract_page_features(
    texts: pa.Array, words: TokenisedTexts, metadata: pa.Array
) -> np.ndarray:
    """Extract hashed indicator features for page metadata and layout (line count, line length and word length)."""
    n_bytes = pc.binary_length(texts).to_numpy()
    n_lines = _count_lines(texts)
    mean_word_length = n_bytes / np.maximum(words.per_text(), 1)
    layout = np.c_[
        np.log2(n_lines),
        np.log2(1 + n_bytes / n_lines),
        6 * np.log2(1 + mean_word_length),
    ].astype(np.uint64)
    layout = mix64(
        layout * np.uint64(layout.shape[1])
        + np.arange(layout.shape[1], dtype=np.uint64)
    )
    metadata_hashes = (
        metadata.flatten().to_numpy().view(np.uint64).reshape(len(texts), -1)
    )
    features = np.zeros((len(texts), PAGE_BUCKETS), np.float16)
    np.put_along_axis(
        features,
        (np.c_[metadata_hashes, layout] % np.uint64(PAGE_BUCKETS)).astype(np.int64),
        1,
        axis=1,
    )
    return features


def hash_metadata(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Return an array with a hash of each column's value, including nulls. Numbers are bucketed on a log2 scale."""

    def hash_column(name: str) -> Column:
        value = col(quoted(name))
        if isinstance(docs.schema[name].dataType, NumericType):
            value = rint(log2(F.abs(value.cast("double")) + 1))
        return xxhash64(lit(name), value)

    return array(*map(hash_column, columns)).cast("array<long>")


def _normalize_rows(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _count_lines(texts: pa.Array) -> np.ndarray:
    return pc.count_substring(texts, "\n").to_numpy() + 1
