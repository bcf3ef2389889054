"""Quality filtering by a text's likelihood ratio between a trusted-text model and a raw-corpus model.

Both models are multinomials over hashed word n-grams (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). A fixed threshold replaces resampling, so results are deterministic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from tallymill.columns import ColumnOrName, as_column
from tallymill.llm.batches import map_text_batches, iter_text_slices
from tallymill.llm.words import TokenisedTexts, compute_surface_counts

VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, log_ratio double"
)

# Significance threshold, in standard deviations of the trusted count. At 1, a third of buckets would pass by chance.
NOISE_DEVIATIONS = 2


@dataclass(frozen=True)
class LikelihoodRatio:
    """Quality model holding the natural log of the trusted-to-raw probability ratio for each hash bucket."""

    log_ratios: np.ndarray
    longest_ngram: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: ColumnOrName,
        text: ColumnOrName = "text",
        *,
        buckets: int = 2**17,
        longest_ngram: int = 2,
        smoothing: float = 0.1,
    ) -> "LikelihoodRatio":
        """Fit the model in one pass by counting n-grams over all rows and over rows where ``trusted`` is true.

        Each task emits at most ``buckets`` sums, and the driver collects at most that many. Null texts are ignored,
        a null ``trusted`` is treated as false, and duplicate rows are counted each time. If there are no trusted
        words, all log ratios are 0.

        ``smoothing`` is added to the trusted counts, and to the raw counts in proportion to their total. A bucket
        whose two counts differ by no more than sampling noise gets a log ratio of 0; otherwise a text's own rare
        n-grams would leak its ``trusted`` label into its score. The noise is modelled as a binomial draw from the
        raw count, so it shrinks with the trusted fraction of the corpus.
        """

        def count_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            raw, target = np.zeros((2, buckets), np.int64)
            for batch in batches:
                for row_slice in iter_text_slices(batch["text"]):
                    row_ids, bucket_ids = _hash_ngram_features(
                        TokenisedTexts(batch["text"][row_slice]), longest_ngram, buckets
                    )
                    is_trusted = batch["trusted"][row_slice].to_numpy(
                        zero_copy_only=False
                    )
                    raw += np.bincount(bucket_ids, minlength=buckets)
                    target += np.bincount(
                        bucket_ids[is_trusted[row_ids]], minlength=buckets
                    )
            nonempty = np.flatnonzero(raw)
            yield pa.record_batch(
                {"bucket": nonempty, "raw": raw[nonempty], "target": target[nonempty]}
            )

        totals = (
            docs.select(
                as_column(text).alias("text"),
                as_column(trusted).eqNullSafe(True).alias("trusted"),
            )
            .filter(isnotnull("text"))
            .mapInArrow(count_buckets, "bucket long, raw long, target long")
            .groupBy("bucket")
            .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
            .toArrow()
        )
        raw = totals["raw"].to_numpy()
        target = totals["target"].to_numpy()
        trusted_fraction = target.sum() / max(raw.sum(), 1)
        expected = raw * trusted_fraction
        is_significant = np.abs(target - expected) > NOISE_DEVIATIONS * np.sqrt(
            expected * (1 - trusted_fraction)
        )
        log_ratios = np.zeros(buckets)
        log_ratios[totals["bucket"].to_numpy()] = is_significant * np.log(
            (target + smoothing) / (expected + smoothing)
        )
        return cls(log_ratios, longest_ngram)

    def verdict(
        self,
        text: ColumnOrName = "text",
        *,
        threshold: float = -0.15,
        min_words: int = 50,
        max_repeat_percent: int = 50,
    ) -> Column:
        """Return a ``VERDICT_SCHEMA`` struct column, computed over each full text.

        ``base_failed`` flags texts that are too short or have too many words in repeated trigrams. Other texts are
        ``kept`` if ``log_ratio``, the mean per n-gram, is at least ``threshold``. The default threshold is negative
        because the two models agree on a clean corpus, where all texts score about 0.

        A null or empty text has zero counts and a log ratio of 0, so it fails the length check. Identical texts get
        identical results.
        """

        def evaluate_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            words = TokenisedTexts(texts)
            counts = compute_surface_counts(texts, words)
            row_ids, bucket_ids = _hash_ngram_features(
                words, self.longest_ngram, len(self.log_ratios)
            )
            n_features = np.bincount(row_ids, minlength=len(texts))
            log_ratio = np.bincount(
                row_ids, self.log_ratios[bucket_ids], len(texts)
            ) / np.maximum(n_features, 1)
            is_repetitive = (
                100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
            )
            failed = (counts["n_words"] < min_words) | is_repetitive
            return counts | {
                "base_failed": failed,
                "kept": ~failed & (log_ratio >= threshold),
                "log_ratio": log_ratio,
            }

        return map_text_batches(evaluate_batch, VERDICT_SCHEMA, text)


def _hash_ngram_features(
    words: TokenisedTexts, longest_ngram: int, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every n-gram of 1 to ``longest_ngram`` words."""
    row_ids, hashes = zip(*(words.ngrams(n) for n in range(1, longest_ngram + 1)))
    return np.concatenate(row_ids), (
        np.concatenate(hashes) % np.uint64(buckets)
    ).astype(np.int64)
