"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits.

Each model is a byte-level context tree for prediction by partial matching (PPM), with escape method C and exclusion
(Moffat, "Implementing the PPM Data Compression Scheme", 1990). Counts are frozen after training, so texts are scored
independently. Texts are normalized by lowercasing and collapsing each run of ASCII non-letters into one space, since
case, digits and punctuation reflect a page's style more than its language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    desc,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallymill.columns import (
    ColumnOrName,
    as_column,
    quoted,
    with_column_evaluated_once,
)
from tallymill.llm.batches import (
    SLICE_BYTES,
    map_text_batches,
    get_text_bytes,
    iter_text_slices,
)
from tallymill.llm.frames import text_digest, unique_column_name
from tallymill.operators.joins import lookup_join
from tallymill.scratch import materialize
from tallymill.session import get_shuffle_partitions

UNDETERMINED = "und"
MAX_ORDER = 6

# Trees with up to this many nodes in total are broadcast to every task. Larger ones use a join, with the same results.
BROADCAST_NODES = 2_000_000

# Contexts ending in the same two bytes form a branch. Scoring its n-grams needs only that branch and shorter contexts.
_BRANCH_ORDER = 2

_SPACE = ord(" ")
_FOLDED = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


class ContextLevel:
    """Statistics for all contexts of one order. Each n-gram packs a context and its next byte into one integer."""

    def __init__(
        self,
        order: int,
        ngrams: np.ndarray,
        counts: np.ndarray,
        lower_level: "ContextLevel | None",
    ):
        self.mask = _ngram_mask(order)
        self.grams, self.counts = ngrams, counts
        self.contexts, starts, self.escapes = np.unique(
            ngrams >> 8, return_index=True, return_counts=True
        )
        self.totals = np.add.reduceat(counts, starts) + self.escapes
        # An escape rules out the bytes seen in this context, so the next lower order excludes their counts.
        self.excluded = (
            np.add.reduceat(lower_level.counts_of(ngrams), starts)
            if lower_level
            else self.escapes
        )

    def counts_of(self, higher_order_ngrams: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.grams, higher_order_ngrams & self.mask)]


class ContextTree:
    """A static PPM model for one language, built from rows of ``order``, ``gram`` and ``count``."""

    def __init__(self, nodes: pd.DataFrame):
        self.levels: list[ContextLevel] = []
        for order, level in nodes.sort_values("gram").groupby("order"):
            lower_level = self.levels[-1] if self.levels else None
            self.levels.append(
                ContextLevel(
                    order,
                    level["gram"].to_numpy(),
                    level["count"].to_numpy(),
                    lower_level,
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, backing off to lower orders until one matches."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = np.zeros(len(ngrams), np.int64)
        for level in reversed(self.levels):
            suffixes = ngrams[pending] & level.mask
            context_idx, has_context = _search_sorted(level.contexts, suffixes >> 8)
            ngram_idx, has_ngram = _search_sorted(level.grams, suffixes)
            weight = np.where(
                has_ngram, level.counts[ngram_idx], level.escapes[context_idx]
            )
            bits[pending[has_context]] += np.log2(
                (level.totals[context_idx] - excluded)[has_context]
                / weight[has_context]
            )
            pending = pending[~has_ngram]
            excluded = (level.excluded[context_idx] * has_context)[~has_ngram]
        bits[pending] += np.log2(256 - excluded)
        return bits


@dataclass(frozen=True)
class LanguageModels:
    """Per-language context trees, stored as a scratch table of ``language``, ``order``, ``gram`` and ``count``."""

    nodes: DataFrame
    order: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        language: ColumnOrName = "lang",
        text: ColumnOrName = "text",
        *,
        order: int = 4,
    ) -> "LanguageModels":
        """Train the models by counting byte n-grams with contexts of up to ``order`` bytes, without pruning rare ones.

        Rows with a null language or a null or empty text are ignored; duplicate rows are counted each time.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 0 to {MAX_ORDER}, not {order}")
        labelled = docs.select(
            as_column(language).cast("string").alias("language"),
            as_column(text).alias("text"),
        )
        partial_counts = labelled.dropna().mapInArrow(
            lambda batches: _count_ngrams(batches, order),
            "language string, gram long, count long",
        )
        max_order_counts = partial_counts.groupBy("language", "gram").agg(
            F.sum("count").alias("count")
        )
        suffixes = array(
            *[
                col("gram").bitwiseAND(_ngram_mask(length))
                for length in range(order + 1)
            ]
        )
        nodes = (
            max_order_counts.select(
                "language", "count", posexplode(suffixes).alias("order", "gram")
            )
            .groupBy("language", "order", "gram")
            .agg(F.sum("count").alias("count"))
        )
        return cls(materialize(nodes), order)

    @cached_property
    def trees(self) -> dict[str, ContextTree]:
        """All context trees, collected to the driver and keyed by language in alphabetical order."""
        return _build_context_trees(self.nodes.toArrow())

    def with_prediction(
        self, docs: DataFrame, name: str = "prediction", text: ColumnOrName = "text"
    ) -> DataFrame:
        """Add the :meth:`predict` struct to ``docs`` as column ``name``. Supports models of any size."""
        if self.nodes.count() <= BROADCAST_NODES:
            return with_column_evaluated_once(docs, name, self.predict(text))
        digest_col = unique_column_name(docs, "_digest")
        prediction_col = unique_column_name(docs, f"_{name.lower()}")
        texts = docs.select(
            text_digest(text).alias("digest"),
            coalesce(as_column(text), lit("")).alias("text"),
        )
        predictions = self._joined_predictions(texts).toDF(digest_col, prediction_col)
        joined = lookup_join(
            docs.withColumn(digest_col, text_digest(text)),
            predictions,
            digest_col,
            one_pass=True,
        )
        return joined.withColumn(name, joined[quoted(prediction_col)]).drop(
            digest_col, prediction_col
        )

    def keep_accepted(
        self,
        docs: DataFrame,
        text: ColumnOrName = "text",
        *,
        min_score: float = 0.5,
        max_bits_per_byte: float = 8.0,
    ) -> DataFrame:
        """Return the rows of ``docs`` that satisfy :meth:`accepts`, unchanged. Supports models of any size."""
        if self.nodes.isEmpty():
            return docs
        prediction_col = unique_column_name(docs, "_found")
        is_confident = _is_confident_prediction(
            col(prediction_col), min_score, max_bits_per_byte
        )
        return (
            self.with_prediction(docs, prediction_col, text)
            .where(is_confident)
            .drop(prediction_col)
        )

    def predict(self, text: ColumnOrName = "text") -> Column:
        """Return a struct column of ``lang_pred``, ``score`` and ``bits_per_byte``, computed over each full text.

        The score is the predicted language's posterior probability under a uniform prior; ties are broken
        alphabetically. A text that is null or has no letters gets ``und``, with score 0 and null bits per byte,
        as does every text if the model has no trained languages.

        This expression ships the full trees to every task. Use :meth:`with_prediction` if they may not fit in memory.
        """
        trees, order = self.trees, self.order

        def predict_batch(texts: pa.Array) -> dict:
            if not trees:
                size = len(texts)
                return {
                    "lang_pred": [UNDETERMINED] * size,
                    "score": np.zeros(size),
                    "bits_per_byte": [None] * size,
                }
            bits, n_bytes = code_lengths(texts, list(trees.values()), order)
            min_bits = bits.min(axis=1)
            best_language = np.array(list(trees), object)[bits.argmin(axis=1)]
            has_letter = _has_letter(texts)
            return {
                "lang_pred": np.where(has_letter, best_language, UNDETERMINED),
                "score": has_letter / np.exp2(min_bits[:, None] - bits).sum(axis=1),
                "bits_per_byte": pa.array(
                    min_bits / np.maximum(n_bytes, 1), mask=~has_letter
                ),
            }

        return map_text_batches(
            predict_batch, "lang_pred string, score double, bits_per_byte double", text
        )

    def accepts(
        self,
        text: ColumnOrName = "text",
        *,
        min_score: float = 0.5,
        max_bits_per_byte: float = 8.0,
    ) -> Column:
        """Return whether each text is in a trained language, based on the score and bits-per-byte thresholds.

        If the model has no trained languages, there is nothing to score against and every text is accepted.
        """
        if not self.trees:
            return lit(True)
        return _is_confident_prediction(
            self.predict(text), min_score, max_bits_per_byte
        )

    def _joined_predictions(self, texts: DataFrame) -> DataFrame:
        """Return each ``digest`` with the prediction for its ``text``, without loading the full trees in one process.

        Code lengths for the most frequent n-grams are broadcast to every task; the rest are looked up with a join.
        """
        order = self.order
        low_order_nodes = self.nodes.where(col("order") < _BRANCH_ORDER).toArrow()
        columns = {
            language: f"bits_{index}"
            for index, language in enumerate(_build_context_trees(low_order_nodes))
        }
        names = list(columns.values())
        deduped = materialize(texts.dropDuplicates(["digest"]))
        costs = materialize(self._gram_costs(deduped, low_order_nodes, columns))
        common_costs = (
            costs.orderBy(desc("count"), "gram")
            .limit(BROADCAST_NODES // len(names) + 1)
            .toArrow()
        )
        common_costs = common_costs.sort_by("gram").combine_chunks()
        schema = "digest binary, gram long, count long, has_letter boolean" + "".join(
            f", {n} double" for n in names
        )
        partials = materialize(
            deduped.mapInArrow(
                lambda batches: _score_common_ngrams(
                    batches, common_costs, names, order
                ),
                schema,
            )
        )
        rare_costs = lookup_join(
            partials.where(isnotnull("gram")).drop(*names), costs.drop("count"), "gram"
        )
        rare_costs = rare_costs.withColumns(
            {name: col(name) * col("count") for name in names}
        )
        aggs = [F.sum(name).alias(name) for name in ["count", *names]] + [
            F.max("has_letter").alias("has_letter")
        ]
        totals = (
            partials.where(isnull("gram"))
            .unionByName(rare_costs)
            .groupBy("digest")
            .agg(*aggs)
        )
        bits = array(*names)
        min_bits = array_min(bits)
        best_language = get(
            lit(list(columns)), array_position(bits, min_bits).cast("int") - 1
        )
        normalizer = aggregate(
            bits, lit(0.0), lambda acc, x: acc + F.pow(2.0, min_bits - x)
        )
        prediction = struct(
            when(col("has_letter"), best_language)
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            when(col("has_letter"), 1 / normalizer).otherwise(0.0).alias("score"),
            when(col("has_letter"), min_bits / col("count")).alias("bits_per_byte"),
        )
        return totals.select("digest", prediction)

    def _gram_costs(
        self, texts: DataFrame, low_order_nodes: pa.Table, columns: dict[str, str]
    ) -> DataFrame:
        """Return each distinct ``gram`` in ``texts`` with its ``count`` and one code length column per language.

        Each task holds ``low_order_nodes``, whose size is bounded by the alphabet, and its hash bucket of branches.
        """
        order = self.order
        n_buckets = max(
            get_shuffle_partitions(texts.sparkSession), self.nodes.count() // 2**18
        )

        def group_by_bucket(df: DataFrame) -> GroupedData:
            branch_key = shiftright("gram", 8).bitwiseAND(256**_BRANCH_ORDER - 1)
            return df.withColumn(
                "share", pmod(xxhash64(branch_key), lit(n_buckets))
            ).groupBy("share")

        def score_bucket(ngrams: pa.Table, branches: pa.Table) -> pa.Table:
            trees = _build_context_trees(
                pa.concat_tables(
                    [
                        low_order_nodes,
                        branches.select(low_order_nodes.column_names).cast(
                            low_order_nodes.schema
                        ),
                    ]
                )
            )
            bits = {
                columns[language]: tree.code_lengths(ngrams["gram"].to_numpy())
                for language, tree in trees.items()
            }
            return pa.table({"gram": ngrams["gram"], "count": ngrams["count"]} | bits)

        partial_counts = texts.select(lit("").alias("language"), "text").mapInArrow(
            lambda batches: _count_ngrams(batches, order),
            "language string, gram long, count long",
        )
        ngram_counts = partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
        schema = "gram long, count long" + "".join(
            f", {name} double" for name in columns.values()
        )
        return (
            group_by_bucket(ngram_counts)
            .cogroup(group_by_bucket(self.nodes.where(col("order") >= _BRANCH_ORDER)))
            .applyInArrow(score_bucket, schema)
        )


def code_lengths(
    texts: pa.Array, trees: list[ContextTree], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code length in bits of each text (row) under each tree (column), and the bytes encoded per text."""
    bits = np.zeros((len(texts), len(trees)))
    n_bytes = np.zeros(len(texts), np.int64)
    for row_ids, ngrams in _iter_ngram_blocks(texts, order):
        inverse, unique_ngrams = pd.factorize(ngrams, sort=True)
        starts = np.flatnonzero(np.diff(row_ids, prepend=-1))
        n_bytes[row_ids[starts]] += np.diff(starts, append=len(row_ids))
        for tree_idx, tree in enumerate(trees):
            bits[row_ids[starts], tree_idx] += np.add.reduceat(
                tree.code_lengths(unique_ngrams)[inverse], starts
            )
    return bits, n_bytes


def _score_common_ngrams(
    batches: Iterator[pa.RecordBatch],
    common_costs: pa.Table,
    names: list[str],
    order: int,
) -> Iterator[pa.RecordBatch]:
    """For each text, yield a subtotal row (null ``gram``) for n-grams in ``common_costs`` and counts for the rest."""
    keys = common_costs["gram"].to_numpy()
    for texts in (
        batch[text_slice]
        for batch in batches
        for text_slice in iter_text_slices(batch["text"])
    ):
        size, has_letter = len(texts), _has_letter(texts["text"])
        bits = {name: np.zeros(size) for name in names}
        n_bytes = np.zeros(size, np.int64)
        for row_ids, ngrams in _iter_ngram_blocks(texts["text"], order):
            inverse, unique_ngrams = pd.factorize(ngrams, sort=True)
            index, is_common = (
                result[inverse] for result in _search_sorted(keys, unique_ngrams)
            )
            n_bytes += np.bincount(row_ids[is_common], minlength=size)
            for name in names:
                bits[name] += np.bincount(
                    row_ids, common_costs[name].to_numpy()[index] * is_common, size
                )
            rare_counts = (
                pd.DataFrame({"row": row_ids[~is_common], "gram": ngrams[~is_common]})
                .value_counts()
                .reset_index()
            )
            rare_row_ids, rare_ngrams, counts = (
                rare_counts[name].to_numpy(np.int64)
                for name in ("row", "gram", "count")
            )
            fields = {
                "digest": texts["digest"].take(rare_row_ids),
                "gram": rare_ngrams,
                "count": counts,
            }
            null_bits = dict.fromkeys(names, pa.nulls(len(rare_counts), pa.float64()))
            yield pa.record_batch(
                fields | {"has_letter": has_letter[rare_row_ids]} | null_bits
            )
        fields = {
            "digest": texts["digest"],
            "gram": pa.nulls(size, pa.int64()),
            "count": n_bytes,
        }
        yield pa.record_batch(fields | {"has_letter": has_letter} | bits)


def _build_context_trees(nodes: pa.Table) -> dict[str, ContextTree]:
    stats = nodes.drop_columns("language")
    languages = sorted(nodes["language"].unique().to_pylist())
    return {
        lang: ContextTree(stats.filter(pc.equal(nodes["language"], lang)).to_pandas())
        for lang in languages
    }


def _is_confident_prediction(
    prediction: Column, min_score: float, max_bits_per_byte: float
) -> Column:
    return (
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    ).eqNullSafe(True)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _ngram_mask(order: int) -> int:
    return 256 ** (int(order) + 1) - 1


def _search_sorted(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an in-bounds index into sorted ``keys`` for each value, and a mask of the values that were found."""
    index = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return index, keys[index] == values


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each normalized byte's row index and n-gram, in blocks. Texts are left-padded with spaces and end in one."""
    data, lengths = get_text_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    data = _FOLDED[data]
    keep_mask = (data != _SPACE) | np.r_[False, data[:-1] != _SPACE]
    lengths = np.add.reduceat(keep_mask, np.cumsum(lengths) - lengths, dtype=np.int64)
    padded = np.insert(
        data[keep_mask], np.repeat(np.cumsum(lengths) - lengths, 7), _SPACE
    )
    windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,))
    all_row_ids = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    for start in range(0, len(all_row_ids), SLICE_BYTES):
        row_ids = all_row_ids[start : start + SLICE_BYTES]
        yield row_ids, windows[start + np.arange(len(row_ids)) + 7 * row_ids].astype(
            np.int64
        ) & _ngram_mask(order)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield counts of the highest-order n-grams for each language in each batch."""
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            counts = pd.Series(index=np.empty(0, np.int64), dtype=np.int64)
            for text_slice in iter_text_slices(texts):
                for _, ngrams in _iter_ngram_blocks(texts[text_slice], order):
                    counts = counts.add(
                        pd.Series(ngrams).value_counts(sort=False).sort_index(),
                        fill_value=0,
                    )
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(counts)),
                    "gram": counts.index.to_numpy(np.int64),
                    "count": counts.to_numpy(np.int64),
                }
            )
