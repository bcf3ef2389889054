"""Tests for byte-level BPE and token counts, using tiktoken as a reference and checking lossless round trips."""

import base64
import hashlib
import os
import struct
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import reports
from tallymill.llm.bpe import DEFAULT_VOCABULARY, SPLIT_PATTERN, BytePairCodec
from tallymill.llm.frames import expand_struct
from tallymill.llm.merges import merge_piece
from tallymill.llm.token_counts import LengthHistogram
from tests.helpers import in_order, get_physical_plan, read_records, rows, table
from tests.llm.corpora import EDGE_CASE_TEXTS, numbered, with_extra_columns

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}

# Characters that exercise the split pattern's boundaries: whitespace variants, contractions, letters and digits.
EDGE_CASE_TEXT_STRATEGY = st.text(
    "   \n\t\x0b\x1c\x85\u00a0\u1680\u2003\u3000'stredl aé字7½²…🙂\u0301\0", max_size=30
)


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec.load()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "check", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text("abe", max_size=300), min_size=1, max_size=20
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode_batch(pa.array(texts))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert codec.decode_batch(ids).to_pylist() == [text.encode() for text in texts]


def test_leftmost_pair_merges_first_on_rank_ties_at_every_length():
    ranks = BYTE_VOCAB | {b"aa": 256}
    texts = ["a" * length for length in range(1, 140)]
    expected = [[256] * (len(text) // 2) + [97] * (len(text) % 2) for text in texts]
    assert BytePairCodec(ranks).encode_batch(pa.array(texts)).to_pylist() == expected
    assert [merge_piece(text.encode(), ranks, 257) for text in texts] == expected


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})


def test_codec_columns_handle_edge_case_texts(spark, codec, expected_ids):
    texts = [*EDGE_CASE_TEXTS, "one", "<|endoftext|>"]
    docs_df = with_extra_columns(numbered(spark, texts), "ids", "count", "token_ids")
    expected = [
        (i, expected_ids(text), (text or "").encode()) for i, text in enumerate(texts)
    ]
    round_trip_df = docs_df.select("doc_id", expand_struct(codec.round_trip()))
    assert (
        "Exchange" not in get_physical_plan(round_trip_df)
        and rows(round_trip_df) == expected
    )
    encoded_df = docs_df.select("doc_id", codec.encode().alias("ids"))
    assert rows(encoded_df.withColumn("bytes", codec.decode("ids"))) == expected
    assert docs_df.limit(0).select(codec.count()).collect() == []


def test_invalid_token_ids_decode_to_null(spark, codec):
    ids_df = table(
        spark,
        "n int, ids array<int>",
        enumerate([[], [64, 65], None, [64, None], [-1], [10**6]]),
    )
    assert rows(ids_df.select("n", codec.decode("ids"))) == list(
        enumerate([b"", b"ab", None, None, None, None])
    )


def test_token_digests_report_matches_reference(spark, odd_data_dir, expected_ids):
    def build_expected_row(doc: dict) -> tuple:
        ids = expected_ids(doc["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), (doc["text"] or "").encode()
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    report_df = reports.token_digests(spark, odd_data_dir)
    assert get_physical_plan(report_df).count("ArrowEvalPython") == 1
    assert rows(report_df) == in_order(
        map(build_expected_row, read_records(odd_data_dir, "documents"))
    )


def test_token_length_histogram_report_matches_reference(
    spark, odd_data_dir, expected_ids
):
    lengths = np.array(
        [
            len(expected_ids(doc["text"]))
            for doc in read_records(odd_data_dir, "documents")
        ]
    )

    def build_expected_row(length: int, n_docs: int) -> tuple:
        tail_lengths = lengths[lengths >= length]
        stats = (
            len(tail_lengths),
            tail_lengths.sum(),
            np.minimum(lengths, length).sum(),
            (lengths <= length).mean(),
        )
        return length, n_docs, *stats, len(lengths), lengths.sum()

    expected = sorted(build_expected_row(*entry) for entry in Counter(lengths).items())
    assert rows(reports.token_length_histogram(spark, odd_data_dir)) == expected


def test_quantiles_and_truncation_with_ties_and_nulls(spark):
    lengths_df = with_extra_columns(
        table(spark, "n int", [(None,), (3,), (3,), (3,), (10,)]), "n_tokens", "n_docs"
    )
    histogram = LengthHistogram(lengths_df, "n")
    assert histogram.totals() == (5, 19)
    assert histogram.quantiles([0, 0.2, 0.21, 0.8, 0.81, 1]) == [0, 0, 3, 3, 10, 10]
    assert rows(histogram.truncated_to([0, 3, 4, 99])) == [
        (0, 4, 19, 0),
        (3, 1, 7, 12),
        (4, 1, 6, 13),
        (99, 0, 0, 19),
    ]
    empty = LengthHistogram(lengths_df.limit(0), "n")
    assert (empty.totals(), empty.quantiles([0.5]), rows(empty.truncated_to([4]))) == (
        (0, 0),
        [None],
        [],
    )
