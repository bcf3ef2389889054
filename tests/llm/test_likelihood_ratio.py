"""Tests for the quality filtering rules, checked against a pure Python reference implementation."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from tallymill.llm import reports
from tallymill.llm.frames import expand_struct
from tallymill.llm.likelihood_ratio import LikelihoodRatio
from tests.helpers import in_order, read_records, rows, table
from tests.llm.corpora import EDGE_CASE_TEXTS, junk, numbered, prose, with_extra_columns

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_surface_counts_for_edge_cases_and_threshold_boundaries(spark):
    words = [f"w{i}" for i in range(60)]
    boundary_cases = [
        words[:49],
        words[:50],
        words[:45] + words[:15],
        words[:44] + words[:15],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        "a b",
        "c a b",
        "c a b c",
    ]
    docs_df = with_extra_columns(
        numbered(spark, texts), "kept", "trusted", "bucket"
    ).coalesce(1)
    scored_df = docs_df.select(
        "doc_id", expand_struct(LikelihoodRatio.fit(docs_df, lit(None)).verdict())
    )
    assert rows(scored_df, "doc_id", *COUNT_COLUMNS) == [
        (i, *compute_expected_counts(text)) for i, text in enumerate(texts)
    ]
    assert rows(
        scored_df.select("log_ratio", col("kept") != col("base_failed")).distinct()
    ) == [(0.0, True)]


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    corpus = (
        [("a b a", True)] * 20
        + [("a c c c", False)] * 30
        + [("b d", None), (None, True)]
    )
    docs_df = table(spark, "text string, good boolean", corpus)

    def get_ngrams(text):
        return split_words(text) + list(zip(split_words(text), split_words(text)[1:]))

    raw_counts = Counter(ngram for text, _ in corpus for ngram in get_ngrams(text))
    target_counts = Counter(
        ngram for text, is_trusted in corpus if is_trusted for ngram in get_ngrams(text)
    )

    def compute_log_ratio(ngram):
        expected = raw_counts[ngram] * target_counts.total() / raw_counts.total()
        is_noise = abs(target_counts[ngram] - expected) <= 2 * math.sqrt(
            expected * (1 - target_counts.total() / raw_counts.total())
        )
        return (
            0 if is_noise else math.log((target_counts[ngram] + 0.1) / (expected + 0.1))
        )

    scored_df = docs_df.select(
        "text", LikelihoodRatio.fit(docs_df, "good").verdict()["log_ratio"]
    ).distinct()
    expected = {
        text: sum(map(compute_log_ratio, get_ngrams(text)))
        / max(len(get_ngrams(text)), 1)
        for text, _ in corpus
    }
    assert dict(scored_df.collect()) == pytest.approx(expected)


def test_keeps_untrusted_prose_and_rejects_low_quality_text(spark):
    docs_df = numbered(
        spark,
        [prose(seed) for seed in range(300)] + [junk(seed) for seed in range(300, 360)],
    )
    model = LikelihoodRatio.fit(docs_df, col("doc_id") < 120)
    assert rows(docs_df.filter(model.verdict()["kept"]), "doc_id") == [
        (i,) for i in range(300)
    ]
    assert (
        LikelihoodRatio.fit(docs_df.repartition(3), col("doc_id") < 120).log_ratios
        == model.log_ratios
    ).all()


def test_rejects_low_quality_text_when_trusted_fraction_is_small(spark):
    texts = [prose(seed) for seed in range(20)] + [junk(seed) for seed in range(20, 23)]
    docs_df = numbered(spark, texts)
    copy_ids = sequence(lit(1), when(col("doc_id") < 20, 5_000).otherwise(6_000))
    model = LikelihoodRatio.fit(
        docs_df.withColumn("copy", explode(copy_ids)), expr("doc_id < 20 AND copy <= 6")
    )
    assert rows(docs_df.filter(model.verdict()["kept"]), "doc_id") == [
        (i,) for i in range(20)
    ]


def test_empty_table(spark):
    docs_df = numbered(spark, [])
    assert (
        docs_df.select(LikelihoodRatio.fit(docs_df, lit(True)).verdict()).collect()
        == []
    )


def test_report_matches_reference_counts_and_quality_labels(spark, odd_data_dir):
    scored_rows = reports.likelihood_quality(spark, odd_data_dir).toArrow().to_pylist()
    expected = [
        (doc["doc_id"], *compute_expected_counts(doc["text"]))
        for doc in read_records(odd_data_dir, "documents")
    ]
    assert in_order(
        tuple(row[name] for name in ["doc_id", *COUNT_COLUMNS]) for row in scored_rows
    ) == in_order(expected)
    labels = {
        label["doc_id"]: label["quality"]
        for label in read_records(odd_data_dir, "labels")
    }
    eval_rows = [
        row
        for row in scored_rows
        if not row["base_failed"] and labels.get(row["doc_id"]) is not None
    ]
    assert sum(row["kept"] == labels[row["doc_id"]] for row in eval_rows) >= 0.98 * len(
        eval_rows
    )
