"""Tests for language identification, using a byte-by-byte reference coder and held-out accuracy."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tallymill.llm import language, reports
from tallymill.llm.frames import expand_struct
from tallymill.llm.language import LanguageModels
from tests.helpers import read_records, rows, table, write_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    junk,
    numbered,
    prose,
    with_extra_columns,
)

SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    (lang, prose(seed, 60, lang)) for lang in SYLLABLES for seed in range(12)
]
# Synthetic text whose letter sequences appear in no other test text.
RARE_TEXT = "qxjv zfqp wvxq jjzd bqgx"


@pytest.fixture(scope="module")
def models(spark) -> LanguageModels:
    ignored_rows = [(None, "qqq"), ("ka", None), ("empty", ""), ("digits", "1 2")]
    return LanguageModels.fit(
        with_extra_columns(
            table(spark, SCHEMA, TRAINING_ROWS + ignored_rows), "language", "gram"
        ),
        order=3,
    )


def get_context_byte_pairs(text: str, order: int):
    normalized = re.sub(
        rb"[^a-z\x80-\xff]+", b" ", text.lower().encode() + b" "
    ).lstrip(b" ")
    padded = b" " * order + normalized
    return [(padded[pos : pos + order], byte) for pos, byte in enumerate(normalized)]


def compute_expected_bits(training_texts: list[str], text: str, order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair
        for sample in training_texts
        for pair in get_context_byte_pairs(sample, order)
    ):
        for backoff in range(order + 1):
            counts_by_context[context[backoff:]][byte] += 1
    bits = 0.0
    for context, byte in get_context_byte_pairs(text, order):
        excluded = set()
        for byte_counts in filter(
            None,
            (counts_by_context.get(context[backoff:]) for backoff in range(order + 1)),
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits += math.log2(total / (byte_counts[byte] or len(byte_counts)))
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_coder_across_block_boundaries(
    models, monkeypatch
):
    monkeypatch.setattr(language, "SLICE_BYTES", 50)
    texts = [
        prose(99, 30, "zé"),
        "",
        "!?",
        "  KA ri, unseen 字",
        prose(98, 20, "wel"),
        "k",
    ]
    bits, _ = language.code_lengths(pa.array(texts), list(models.trees.values()), 3)
    samples = {
        name: [text for lang, text in TRAINING_ROWS if lang == name]
        for name in models.trees
    }
    assert list(samples) == sorted(SYLLABLES)
    expected = [
        [compute_expected_bits(sample, text, 3) for sample in samples.values()]
        for text in texts
    ]
    np.testing.assert_allclose(bits, expected)


def test_tree_contains_all_ngrams_and_probabilities_sum_to_one(spark):
    training_rows = [*TRAINING_ROWS, ("ka", prose(1) * 1_000), ("ka", RARE_TEXT)]
    tree = LanguageModels.fit(table(spark, SCHEMA, training_rows)).trees["ka"]
    observed_pairs = {
        pair
        for lang, text in training_rows
        if lang == "ka"
        for pair in get_context_byte_pairs(text, 4)
    }
    assert set(tree.levels[4].grams) == {
        int.from_bytes(context, "big") * 256 + byte for context, byte in observed_pairs
    }
    for context in (b"    ", b"kari", b"a ka", b"zzzz"):
        ngrams = int.from_bytes(context, "big") * 256 + np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


@pytest.mark.usefixtures("at_any_size")
def test_trees_too_large_to_broadcast_give_the_same_predictions(
    spark, models, monkeypatch
):
    texts = [
        *EDGE_CASE_TEXTS,
        RARE_TEXT,
        RARE_TEXT,
        "未知的语言文字",
        *(prose(70, 30, lang) for lang in SYLLABLES),
    ]
    docs_df = with_extra_columns(numbered(spark, texts), "_digest", "_found", "gram")
    expected = rows(docs_df.select("doc_id", expand_struct(models.predict())))
    expected_accepted = rows(docs_df.filter(models.accepts()))
    monkeypatch.setattr(language, "BROADCAST_NODES", 60)
    large_models = LanguageModels(models.nodes, models.order)
    actual = rows(
        large_models.with_prediction(docs_df).select("doc_id", "prediction.*")
    )
    assert actual == [pytest.approx(row) for row in expected]
    assert rows(large_models.keep_accepted(docs_df)) == expected_accepted
    assert large_models.keep_accepted(docs_df.limit(0)).collect() == []
    assert "trees" not in vars(large_models)


def test_identifies_language_of_unseen_clean_and_noisy_texts(spark, models):
    texts = [
        (lang, generate(seed, 12, lang))
        for lang in SYLLABLES
        for generate in (prose, junk)
        for seed in range(50, 56)
    ]
    texts.append(("wel", prose(1, 40, "ka") + " " + prose(2, 160_000, "wel")))
    predictions_df = table(spark, SCHEMA, texts).select(
        "lang", expand_struct(models.predict())
    )
    assert predictions_df.filter("lang != lang_pred OR score < 0.99").collect() == []


def test_rejects_texts_without_letters_or_in_unknown_languages(spark, models):
    docs_df = numbered(
        spark, [*EDGE_CASE_TEXTS[:3], "12 34 !! 🙂", "未知的语言文字", prose(70)]
    )
    predictions = rows(docs_df.select("doc_id", expand_struct(models.predict())))
    assert predictions[:4] == [(i, "und", 0.0, None) for i in range(4)]
    assert predictions[4][1] in SYLLABLES
    assert rows(docs_df.filter(models.accepts()), "doc_id") == [(5,)]


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(spark):
    tied_df = table(spark, SCHEMA, [("b", "same"), ("a", "same")])
    assert (
        rows(
            tied_df.select(expand_struct(LanguageModels.fit(tied_df).predict())),
            "lang_pred",
            "score",
        )
        == [("a", 0.5)] * 2
    )
    untrained = LanguageModels.fit(tied_df.limit(0))
    assert (
        rows(tied_df.select(expand_struct(untrained.predict())))
        == [("und", 0.0, None)] * 2
    )
    assert tied_df.limit(0).select(untrained.predict()).collect() == []
    assert tied_df.filter(untrained.accepts()).count() == 2


def test_report_is_accurate_on_held_out_documents(spark, odd_data_dir):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_records(odd_data_dir, "documents")
        if doc["text"]
    }
    predictions = reports.language_predictions(spark, odd_data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id]
        for row in predictions
        if row.held_out and labels.get(row.doc_id)
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_report_excludes_held_out_documents_from_training(spark, tmp_path):
    docs = [
        (i, "secret" if zlib.crc32(b"%d" % i) % 3 == 1 else "ka", prose(i))
        for i in range(12)
    ]
    data_dir = write_table(
        tmp_path, "documents", f"doc_id long, {SCHEMA}", [*docs, (None, None, "ka")]
    )
    assert (
        rows(reports.language_predictions(spark, data_dir), "lang_pred")
        == [("ka",)] * 13
    )
