"""Byte-level BPE encoding and decoding of text columns, using a vocabulary of ranked tokens.

Text is pre-tokenized into pieces with a regex, and each piece is merged using a segment tree
(:mod:`tallymill.llm.merges`). Token ids match tiktoken's for ordinary text; special tokens such as
``<|endoftext|>`` are treated as plain text.
"""

import base64
import os
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallymill.columns import ColumnOrName
from tallymill.llm.batches import to_list_array, map_text_batches, get_text_bytes
from tallymill.llm.merges import BytePairMerger

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex for the default vocabulary and related vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible first bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = (*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3)


class BytePairCodec:
    """BPE column functions for one vocabulary, which is serialized with the tasks. None of them causes a shuffle.

    Null text is encoded as an empty string, which yields no token ids. Text is never truncated.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._merger = BytePairMerger(ranks)

    @classmethod
    def load(cls, path: str | None = None) -> "BytePairCodec":
        """Load a vocabulary file with one Base64 token and its rank per line.

        ``path`` defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.
        """
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = (
            line.split()
            for line in vocab_path.read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, text: ColumnOrName = "text") -> Column:
        """Encode each text as an array of token ids."""
        return self._from_ids(lambda ids: {"ids": ids}, "ids array<int>", text)["ids"]

    def count(self, text: ColumnOrName = "text") -> Column:
        """Count the tokens in each text."""
        return self._from_ids(
            lambda ids: {"count": ids.value_lengths()}, "count long", text
        )["count"]

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode each array of token ids to bytes, or to null if it is null or contains a null or unknown id."""

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return self.decode_batch(id_lists)

        return arrow_udf(decode_ids, "binary")(ids)

    def round_trip(
        self, text: ColumnOrName = "text", *, packed: bool = False
    ) -> Column:
        """Encode and decode each text in a single UDF call, returning a struct of ``token_ids`` and ``decoded`` bytes.

        With ``packed``, the ids are returned as binary: little-endian uint32, the layout data loaders memory-map.
        """

        def build_fields(ids: pa.ListArray) -> dict[str, pa.Array]:
            token_ids = (
                _to_binary_array(
                    ids.values.to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy()
                )
                if packed
                else ids
            )
            return {"token_ids": token_ids, "decoded": self.decode_batch(ids)}

        return self._from_ids(
            build_fields,
            f"token_ids {'binary' if packed else 'array<int>'}, decoded binary",
            text,
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of non-null texts. Each distinct word is split once, and each distinct piece merged once."""
        words, words_per_text = _split_before_words(texts)
        words = words.dictionary_encode()
        matches = list(
            map(
                regex.compile(SPLIT_PATTERN).findall,
                words.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        word_pieces = pa.array(matches, pa.list_(pa.string()))
        pieces = word_pieces.values.dictionary_encode()
        piece_ids = self._merger.merge(pieces.dictionary)
        word_ids = _concat_lists(
            piece_ids.take(pieces.indices), word_pieces.value_lengths().to_numpy()
        )
        return _concat_lists(word_ids.take(words.indices), words_per_text)

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        vocabulary = self._merger.tokens
        tokens = vocabulary.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary)))
        )
        decoded = pc.binary_join(
            to_list_array(tokens, id_lists.value_lengths().fill_null(0).to_numpy()), b""
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)

    def _from_ids(
        self,
        build_fields: Callable[[pa.ListArray], dict],
        schema: str,
        text: ColumnOrName,
    ) -> Column:
        return map_text_batches(
            lambda texts: build_fields(self.encode_batch(texts)), schema, text
        )


def _split_before_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space followed by non-whitespace, returning the segments and their count per text.

    ``SPLIT_PATTERN`` always starts a new piece there, so the segments yield the same pieces as the full text.
    """
    data, lengths = get_text_bytes(texts)
    ends = np.cumsum(lengths)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & np.isin(
        np.arange(256), _WHITESPACE_LEAD_BYTES, invert=True
    )[data[1:]]
    is_boundary[ends - 1] = False
    is_boundary[np.r_[0, ends]] = True
    offsets = np.flatnonzero(is_boundary)
    return _to_binary_array(data, offsets).view(pa.string()), np.diff(
        np.searchsorted(offsets, ends), prepend=0
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _concat_lists(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups of the given sizes, returning one list per group."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(np.r_[0, np.cumsum(group_sizes)]), lists.values
    )
