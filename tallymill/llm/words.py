"""Tokenise a batch of texts into flat word arrays, for code that runs on executors.

A word is a run of characters other than ASCII whitespace (U+0009 to U+000D and U+0020).
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


class TokenisedTexts:
    """Dictionary-encoded words in text order: ``row`` is each word's text index and ``code`` its vocabulary index."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
        self.n_texts = len(texts)
        self.vocabulary = encoded.dictionary
        self.row = pc.list_parent_indices(tokens).to_numpy()[is_word]
        self.code = codes[is_word]
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        self._hash = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.code]

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-word integer ``values`` for each text, or count its words if ``values`` is omitted."""
        return np.bincount(self.row, values, self.n_texts).astype(np.int64)

    def ngrams(
        self, n: int, *, short_as_one: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and 64-bit hash of every word n-gram, in text order.

        With ``short_as_one``, a text of 1 to ``n - 1`` words is hashed as a single n-gram.
        """
        n_words = len(self.row)
        word_counts = self.per_text()
        words_remaining = np.cumsum(word_counts)[self.row] - np.arange(n_words)
        padded = np.r_[self._hash, np.zeros(n, np.uint64)]
        hashes = np.zeros(n_words, np.uint64)
        for offset in range(n):
            hashes = mix64(
                hashes + padded[offset : offset + n_words] * (words_remaining > offset)
            )
        is_ngram_start = words_remaining >= (
            np.minimum(word_counts, n)[self.row] if short_as_one else n
        )
        return self.row[is_ngram_start], hashes[is_ngram_start]

    def in_repeated_window(self, n: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
        starts = np.flatnonzero(
            self.row[: max(len(self.row) - n + 1, 0)] == self.row[n - 1 :]
        )
        ngram_ids = self.row[starts]
        for offset in range(n):
            ngram_ids, _ = pd.factorize(
                ngram_ids * len(self.vocabulary) + self.code[starts + offset]
            )
        repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        is_covered = np.zeros(len(self.row), bool)
        for offset in range(n):
            is_covered[repeated_starts + offset] = True
        return is_covered


def count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    row_indices = pc.list_parent_indices(lines).to_numpy()
    codes = encoded.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()[codes]
        > 0
    )
    is_duplicate = pd.Index(row_indices * len(encoded.dictionary) + codes).duplicated()
    return np.bincount(row_indices[has_word & is_duplicate], minlength=len(texts))


def compute_surface_counts(
    texts: pa.Array, words: TokenisedTexts
) -> dict[str, np.ndarray]:
    """Return exact per-text counts of words, word code points, symbols, duplicate lines and repeated-phrase words."""
    return {
        "n_words": words.per_text(),
        "word_chars": words.per_text(
            pc.utf8_length(words.vocabulary).to_numpy()[words.code]
        ),
        "n_symbols": words.per_text(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN).to_numpy()[
                words.code
            ]
        ),
        "n_dup_lines": count_duplicate_lines(texts),
        "n_repeat_words": words.per_text(words.in_repeated_window(REPEAT_WINDOW)),
    }
