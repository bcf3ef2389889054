"""Tests for the held-out accuracy and calibration of the co-trained quality classifier."""

import numpy as np
from pyspark.sql.functions import avg, col

from tallymill.llm.cotraining import CoTrainedClassifier
from tallymill.llm.frames import expand_struct
from tallymill.llm.logistic import CalibratedClassifier, sigmoid
from tallymill.sources.tables import load_table
from tests.helpers import rows, table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    junk,
    prose,
    with_extra_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_calibrated_probabilities_match_ground_truth():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(4_000, 3))
    true_probs = sigmoid(features @ [1.5, -1.0, 0.0] + 1)
    model, _ = CalibratedClassifier.fit(
        features, rng.random(4_000) < true_probs, np.ones(4_000), 4_000, ridge=2_000
    )
    assert np.abs(sigmoid(model.log_odds(features)) - true_probs).mean() < 0.03


def test_predicts_held_out_labels(spark, odd_data_dir):
    docs_df, labels_df = (
        load_table(spark, odd_data_dir, name) for name in ("documents", "labels")
    )
    model = CoTrainedClassifier.fit(docs_df, labels_df.filter("doc_id % 2 = 0"))
    test_df = docs_df.dropna(subset="text").join(
        labels_df.filter("doc_id % 2 = 1").dropna(subset="quality"), "doc_id"
    )
    is_correct = (model.accepts() == (col("quality") == 1)).cast("int")
    assert all(
        accuracy >= 0.9
        for _, accuracy in test_df.groupBy("quality").agg(avg(is_correct)).collect()
    )


def test_page_view_pseudo_labels_train_content_view_to_reject_mildly_noisy_text(spark):
    texts = [prose(seed) for seed in range(200)] + [
        junk(3 * seed) for seed in range(100)
    ]
    texts += [f"{junk(3 * seed, 12)} {prose(seed, 68)}" for seed in range(300, 360)]
    pages = [
        (i, text, "library" if i < 200 else "spam farm") for i, text in enumerate(texts)
    ]
    metadata_columns = ["site", "publisher", "template", "network"]
    docs_df = table(spark, "doc_id long, text string, site string", pages)
    docs_df = docs_df.withColumns(dict.fromkeys(metadata_columns, col("site")))
    labels_df = table(spark, LABEL_SCHEMA, [(i, int(i < 200)) for i in range(100, 300)])

    def compute_mean_content_score(rounds: int) -> float:
        model = CoTrainedClassifier.fit(
            docs_df, labels_df, metadata=metadata_columns, rounds=rounds, confidence=0.9
        )
        assert len(model.exchanged) == rounds and all(
            min(counts.values()) > 0 for counts in model.exchanged
        )
        return (
            docs_df.filter("doc_id >= 300")
            .agg(avg(model.scores()["content_score"]))
            .first()[0]
        )

    assert compute_mean_content_score(0) > 0.5 > compute_mean_content_score(2)


def test_edge_case_scores_are_independent_of_partitioning(spark):
    texts = (
        [prose(seed) for seed in range(40)]
        + [junk(seed) for seed in range(40, 60)]
        + EDGE_CASE_TEXTS
    )
    edge_cases = [
        (None, None, None, None, None),
        (0, texts[0], "ka", "site0", len(texts[0])),
        (99, "a", "", "", -5),
    ]
    docs_df = with_extra_columns(
        table(spark, DOCUMENT_SCHEMA, make_document_rows(texts) + edge_cases),
        "label",
        "quality",
        "page",
        "id",
    )
    labels = [(i, int(i < 40)) for i in range(10, 55)] + [
        (10, 1),
        (11, 0),
        (1, None),
        (None, 0),
        (500, 1),
    ]

    def fit_and_score(df) -> list[tuple]:
        model = CoTrainedClassifier.fit(
            df, table(spark, LABEL_SCHEMA, labels), rounds=1, max_labelled=40
        )
        return rows(df.select("doc_id", expand_struct(model.scores())))

    actual = fit_and_score(docs_df)
    assert len(actual) == docs_df.count() and all(
        0 < score < 1 for row in actual for score in row[1:]
    )
    assert actual[1] == actual[2] and actual == fit_and_score(docs_df.repartition(3))


def test_handles_empty_inputs_and_single_class_labels(spark):
    docs_df = table(
        spark, DOCUMENT_SCHEMA, make_document_rows([prose(1), junk(2), None])
    )
    untrained = CoTrainedClassifier.fit(
        docs_df.limit(0), table(spark, LABEL_SCHEMA, [])
    )
    assert (
        rows(docs_df.select(untrained.scores()["score"], untrained.accepts()))
        == [(0.5, True)] * 3
    )
    assert docs_df.limit(0).filter(untrained.accepts()).count() == 0
    single_class_model = CoTrainedClassifier.fit(
        docs_df, table(spark, LABEL_SCHEMA, [(0, 1)]), metadata=[], rounds=1
    )
    assert docs_df.filter(single_class_model.accepts()).count() == 3
