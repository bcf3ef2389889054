"""Tests for slicing text batches."""

import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.batches import map_text_batches, get_text_bytes, iter_text_slices
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, numbered


def test_slices_cover_all_texts_and_isolate_oversized_text():
    texts = pa.array(["ab", None, "cd", "long enough", "", "e"])
    assert [texts[span].to_pylist() for span in iter_text_slices(texts, 4)] == [
        ["ab", None, "cd"],
        ["long enough"],
        ["", "e"],
    ]
    assert list(iter_text_slices(texts[:0])) == []


def test_get_text_bytes_respects_slice_bounds():
    data, lengths = get_text_bytes(pa.array(["no", "é", "", "z", "no"])[1:4])
    assert (data.tobytes(), lengths.tolist()) == ("éz".encode(), [2, 0, 1])


def test_map_text_batches_preserves_row_alignment_across_slices(spark):
    lengths = map_text_batches(
        lambda texts: {"n": pc.utf8_length(texts)}, "n long", "text", slice_bytes=8
    )
    lengths_df = (
        numbered(spark, EDGE_CASE_TEXTS).coalesce(1).select("doc_id", lengths["n"])
    )
    assert rows(lengths_df) == [
        (i, len(text or "")) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
