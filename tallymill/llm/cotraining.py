"""A semi-supervised quality classifier, co-trained on labelled and unlabelled documents.

One classifier uses a document's text content and the other its page metadata (:mod:`tallymill.llm.views`). In each
round both score all unlabelled documents, and each is retrained with the *other's* high-confidence pseudo-labels (Blum
and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training", 1998). The final score uses a sum of their
calibrated log odds, each weighted by how well it predicts held-out labels.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, pmod, when, xxhash64

from tallymill.columns import quoted
from tallymill.llm.batches import map_text_batches, get_text_bytes
from tallymill.llm.frames import expand_struct, aggregate_by_key
from tallymill.llm.logistic import CalibratedClassifier, calibrate, sigmoid
from tallymill.llm.views import (
    extract_content_features,
    hash_metadata,
    extract_page_features,
)
from tallymill.llm.words import TokenisedTexts
from tallymill.operators.ordering import top_n
from tallymill.operators.sets import dedupe_by_key
from tallymill.scratch import materialize

# Ridge penalty per view. Content features are small proportions, whereas page features are binary indicators.
RIDGE_PENALTIES = {"content": 0.01, "page": 3.0}
PSEUDO_LABEL_WEIGHT = 0.5


@dataclass(frozen=True)
class CoTrainedClassifier:
    """A fitted model: one classifier per view, their ensemble weights, and each view's pseudo-label count per round."""

    views: dict[str, CalibratedClassifier]
    weights: dict[str, float]
    offset: float
    exchanged: list[dict[str, int]]
    inputs: tuple[Column, Column]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        *,
        id_column: str = "doc_id",
        text: str = "text",
        metadata: Sequence[str] = ("source", "lang", "n_chars"),
        rounds: int = 3,
        confidence: float = 0.95,
        max_labelled: int = 10_000,
        max_pseudo_labels: int = 1_000,
    ) -> "CoTrainedClassifier":
        """Train on the ``label`` column (0 or 1) of ``labels``, joined to ``docs`` on ``id_column``.

        The texts are scanned once to materialize a feature table. The classifiers are fitted on a hash-based sample
        of at most ``max_labelled`` labelled documents. Every round rescores all unlabelled documents and reselects
        at most ``max_pseudo_labels`` per view and class, so early mistakes do not persist.

        A document with a null id, or with null or conflicting labels, is treated as unlabelled. If there are no
        labels, every document scores 0.5. Null metadata is treated as a regular value.
        """
        inputs = col(quoted(text)), hash_metadata(docs, metadata)
        raw_labels = labels.select(
            col(quoted(id_column)).alias("id"),
            col(quoted(label)).cast("boolean").alias("label"),
        )
        resolved_labels = aggregate_by_key(
            raw_labels,
            "id",
            when(F.min("label") == F.max("label"), F.min("label")).alias("label"),
        )
        features = docs.select(
            col(quoted(id_column)).alias("id"),
            expand_struct(
                map_text_batches(
                    _extract_packed_views, "content binary, page binary", *inputs
                )
            ),
        )
        dataset = materialize(
            features.join(resolved_labels.hint("merge"), "id", "left")
        )
        sample = (
            top_n(dataset.filter(isnotnull("label")), _random_sort_key(0), max_labelled)
            .toArrow()
            .sort_by("rank")
        )
        if not len(sample):
            return cls({}, {}, 0.0, [], inputs)

        classifiers, held_out_log_odds = _train_view_classifiers(
            sample, dict.fromkeys(RIDGE_PENALTIES, sample[:0])
        )
        pseudo_label_counts = []
        for round_num in range(1, rounds + 1):
            candidates = _select_pseudo_label_candidates(
                dataset.filter(isnull("label")), classifiers, confidence
            )
            # Hash candidates into a fixed number of buckets, so each task shuffles at most one candidate per bucket.
            bucketed = candidates.withColumn(
                "seat", pmod(_random_sort_key(round_num), max_pseudo_labels)
            )
            selected = dedupe_by_key(
                bucketed, ["student", "label", "seat"], _random_sort_key(round_num)
            ).toArrow()
            selected = selected.sort_by([("label", "ascending"), ("seat", "ascending")])
            pseudo_labels = {
                view: selected.filter(pc.field("student") == view)
                for view in classifiers
            }
            classifiers, held_out_log_odds = _train_view_classifiers(
                sample, pseudo_labels
            )
            pseudo_label_counts.append(
                {view: len(rows) for view, rows in pseudo_labels.items()}
            )
        weights, offset = calibrate(held_out_log_odds, sample["label"].to_numpy())
        return cls(
            classifiers,
            dict(zip(classifiers, weights)),
            offset,
            pseudo_label_counts,
            inputs,
        )

    def scores(self) -> Column:
        """Return a struct of positive-class probabilities: ``score`` (combined), ``content_score`` and ``page_score``.

        Uses the same text and metadata columns as training. Null text is scored as an empty string.
        """
        classifiers = self.views
        weights = self.weights
        offset = self.offset

        def score(texts: pa.Array, metadata: pa.Array) -> dict[str, np.ndarray]:
            log_odds = {
                view: (
                    classifiers[view].log_odds(features)
                    if classifiers
                    else np.zeros(len(texts))
                )
                for view, features in _extract_views(texts, metadata).items()
            }
            combined = sigmoid(
                offset
                + sum(
                    weights.get(view, 0.0) * values for view, values in log_odds.items()
                )
            )
            return {"score": combined} | {
                f"{view}_score": sigmoid(values) for view, values in log_odds.items()
            }

        return map_text_batches(
            score, "score double, content_score double, page_score double", *self.inputs
        )

    def accepts(self, min_score: float = 0.5) -> Column:
        """Return whether each document's score is at least ``min_score``."""
        return self.scores()["score"] >= min_score


def _random_sort_key(seed: int) -> Column:
    """Return a deterministic pseudo-random sort key for rows of the feature table."""
    return xxhash64(lit(seed), "id", "content", "page")


def _extract_views(texts: pa.Array, metadata: pa.Array) -> dict[str, np.ndarray]:
    words = TokenisedTexts(texts)
    return {
        "content": extract_content_features(texts, words),
        "page": extract_page_features(texts, words, metadata),
    }


def _extract_packed_views(
    texts: pa.Array, metadata: pa.Array
) -> dict[str, list[bytes]]:
    return {
        view: [row.tobytes() for row in features]
        for view, features in _extract_views(texts, metadata).items()
    }


def _unpack_features(packed: pa.Array) -> np.ndarray:
    return (
        get_text_bytes(packed)[0]
        .view(np.float16)
        .reshape(len(packed), -1)
        .astype(np.float64)
    )


def _train_view_classifiers(
    sample: pa.Table, pseudo_labels: dict[str, pa.Table]
) -> tuple[dict[str, CalibratedClassifier], np.ndarray]:
    """Fit each view's classifier on the labelled sample and that view's pseudo-labels.

    Return the classifiers and their held-out log odds, one column per view. The total weight of the pseudo-labels
    is capped at a fraction of the true labels' weight, so they cannot dominate the fit.
    """
    classifiers, held_out_log_odds = {}, []
    for view, pseudo_rows in pseudo_labels.items():
        train_rows = pa.concat_tables(
            [table.select([view, "label"]) for table in (sample, pseudo_rows)]
        )
        pseudo_weight = (
            PSEUDO_LABEL_WEIGHT * len(sample) / max(len(pseudo_rows), len(sample))
        )
        weights = np.r_[np.ones(len(sample)), np.full(len(pseudo_rows), pseudo_weight)]
        features = _unpack_features(train_rows[view].combine_chunks())
        labels = train_rows["label"].to_numpy()
        classifiers[view], log_odds = CalibratedClassifier.fit(
            features, labels, weights, len(sample), RIDGE_PENALTIES[view]
        )
        held_out_log_odds.append(log_odds)
    return classifiers, np.column_stack(held_out_log_odds)


def _select_pseudo_label_candidates(
    unlabelled: DataFrame,
    classifiers: dict[str, CalibratedClassifier],
    confidence: float,
) -> DataFrame:
    """Return the documents that one view can confidently pseudo-label for the other, its ``student``.

    A document is excluded if the student confidently predicts the opposite label.
    """
    threshold = np.log(confidence / (1 - confidence))

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_odds = {
                view: model.log_odds(_unpack_features(batch[view]))
                for view, model in classifiers.items()
            }
            for teacher, student in (("content", "page"), ("page", "content")):
                is_candidate = (np.abs(log_odds[teacher]) >= threshold) & (
                    np.sign(log_odds[teacher]) * log_odds[student] > -threshold
                )
                labelled = batch.append_column("label", pa.array(log_odds[teacher] > 0))
                yield labelled.append_column(
                    "student", pa.repeat(student, len(batch))
                ).filter(is_candidate)

    features = unlabelled.drop("label")
    template = features.withColumns(
        {"label": lit(None).cast("boolean"), "student": lit(None).cast("string")}
    )
    return features.mapInArrow(select_candidates, template.schema)
