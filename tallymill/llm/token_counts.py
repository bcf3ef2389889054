"""Corpus token statistics computed from an exact histogram of document lengths.

The texts are tokenised once. A corpus of ``T`` tokens has fewer than ``sqrt(2 * T) + 1`` distinct lengths, so all
subsequent queries run against a small table and can cover every context limit at once.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)

from tallymill.columns import ColumnOrName, as_column
from tallymill.operators.ordering import add_cumulative_columns
from tallymill.scratch import materialize


class LengthHistogram:
    """Histogram of documents by ``length``, such as :meth:`tallymill.llm.bpe.BytePairCodec.count` of their text.

    ``table`` has one row per distinct ``n_tokens``:

    ========================================  =========================================================
    ``n_docs``                                number of documents of exactly this length
    ``docs_at_least``, ``tokens_at_least``    suffix sums: documents at least this long, and their tokens
    ``truncated_tokens``                      corpus token count if every document is truncated to this length
    ``share_within``                          fraction of documents no longer than this length
    ``total_docs``, ``total_tokens``          corpus totals
    ========================================  =========================================================

    Null lengths are treated as 0 and rows are not deduplicated. An empty corpus produces an empty table. No other
    column of the corpus is read.
    """

    def __init__(self, docs: DataFrame, length: ColumnOrName):
        lengths = docs.select(
            zeroifnull(as_column(length)).cast("long").alias("n_tokens")
        )
        histogram = materialize(
            lengths.groupBy("n_tokens").agg(count("*").alias("n_docs"))
        )
        sums = {
            "docs_at_least": ("sum", "n_docs"),
            "tokens_at_least": ("sum", col("n_tokens") * col("n_docs")),
        }
        totals = {"total_docs": "docs_at_least", "total_tokens": "tokens_at_least"}
        self.table = add_cumulative_columns(
            histogram, [], desc("n_tokens"), sums, totals
        ).select(
            "n_tokens",
            "n_docs",
            *sums,
            expr("total_tokens - tokens_at_least + n_tokens * docs_at_least").alias(
                "truncated_tokens"
            ),
            expr("(total_docs - docs_at_least + n_docs) / total_docs").alias(
                "share_within"
            ),
            *totals,
        )

    def totals(self) -> tuple[int, int]:
        """Return the total document and token counts."""
        return tuple(self.table.select("total_docs", "total_tokens").first() or (0, 0))

    def quantiles(self, probabilities: Sequence[float]) -> list[int | None]:
        """Return the minimum length covering at least each given fraction of documents, or None if there are none."""
        n_docs, _ = self.totals()
        cumulative_docs = n_docs - col("docs_at_least") + col("n_docs")
        target_ranks = [
            ceil(Fraction(str(probability)) * n_docs) for probability in probabilities
        ]
        quantile_exprs = [
            F.min(when(cumulative_docs >= rank, col("n_tokens")))
            for rank in target_ranks
        ]
        return self.table.agg(array(*quantile_exprs)).first()[0]

    def truncated_to(self, limits: Sequence[int]) -> DataFrame:
        """Return the truncation counts ``docs_cut``, ``tokens_cut`` and ``tokens_kept`` for each ``context_limit``."""

        def sum_above_limit(suffix_sum_col: str):
            return zeroifnull(
                F.max(when(col("n_tokens") > col("context_limit"), col(suffix_sum_col)))
            )

        docs_cut = sum_above_limit("docs_at_least")
        tokens_cut = sum_above_limit("tokens_at_least") - docs_cut * col(
            "context_limit"
        )
        tokens_kept = F.max("total_tokens") - tokens_cut
        return (
            self.table.withColumn(
                "context_limit", explode(lit(list(limits)).cast("array<long>"))
            )
            .groupBy("context_limit")
            .agg(
                docs_cut.alias("docs_cut"),
                tokens_cut.alias("tokens_cut"),
                tokens_kept.alias("tokens_kept"),
            )
        )
