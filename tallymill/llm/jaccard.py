"""Exact Jaccard similarity self-join of texts on their word shingles.

1. Deduplicate identical texts into one node, so each group of exact duplicates costs one row.
2. Prune texts that have too many corpus-unique shingles to match any other text.
3. Index the remaining texts by the token-combination prefixes of :mod:`tallymill.llm.prefixes`.
4. Verify candidate pairs (texts that share a signature) on their shingle sets.

Shingles are compared by 64-bit hashes. Every step is linear in the corpus size except verifying texts that share a
signature but are not connected. In that step, a text is first checked against the union of a large near-duplicate
cluster's shingles, and is compared with the individual members only if that check allows a match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from tallymill.columns import quoted
from tallymill.llm.batches import to_list_array, map_text_batches
from tallymill.llm.components import connected_components
from tallymill.llm.frames import (
    expand_struct,
    aggregate_by_key,
    text_digest,
    unique_column_name,
)
from tallymill.llm.prefixes import PrefixScheme
from tallymill.llm.words import TokenisedTexts
from tallymill.operators.joins import join, lookup_join
from tallymill.scratch import materialize
from tallymill.session import session_setting

# Every step materializes its result, so its shuffle files can be deleted as soon as that is written.
_FREE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A signature's postings in one component form a *large cluster* if there are at least this many both inside and outside
# the component. With fewer on either side, pairwise comparison is linear work. The value does not affect results.
CROWD_SIZE = 64

_SET_SCHEMA = "node long, size long, shared array<long>, signatures array<struct<signature: long, reach: long>>"
_SETS_PER_BATCH = 500
_POSTING = ("signature", "node", "size", "reach")


class JaccardJoin:
    """Jaccard similarity self-join over the texts of ``docs``. The index is built once and reused by all methods.

    Each text is represented by its set of distinct ``shingle_words``-word shingles, after ASCII lower-casing. A
    shorter text becomes a single shingle. A text that is null or has no words has an empty set and never matches.
    The similarity threshold is inclusive.

    Rows are keyed by text, so ids may be duplicated or null; null ids sort last when choosing the smallest id.
    Columns other than the id and text columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text: str = "text",
        *,
        shingle_words: int = 5,
        scheme: PrefixScheme = PrefixScheme(),
    ):
        self.docs = docs
        self.id_column = id_column
        self.text = text
        self.shingle_words = shingle_words
        self.scheme = scheme
        source = docs.select(
            quoted(id_column), quoted(text), text_digest(quoted(text))
        ).toDF("id", "text", "digest")
        with session_setting(docs.sparkSession, _FREE_SHUFFLES_SETTING, "true"):
            sketches = source.select("id", "digest", expand_struct(self._outline()))
            self._rows = materialize(
                sketches.withColumn("node", monotonically_increasing_id())
            )
            self._texts = materialize(self._distinct_texts())
            self._sets = materialize(self._indexed_sets(source))
            self._postings = materialize(self._useful_postings())

    def components(self) -> DataFrame:
        """Return each row's id, ``n_shingles`` and ``component_id`` (the smallest id in its connected component)."""
        labelled = self._rows.join(self._groups(), "digest", "left")
        component = coalesce("component_id", "id").alias("component_id")
        return labelled.select(
            col("id").alias(self.id_column), col("size").alias("n_shingles"), component
        )

    def deduplicated(self) -> DataFrame:
        """Deduplicate ``docs`` to the smallest id per component, keeping a single row even if that id is repeated."""
        digest_col = unique_column_name(self.docs, "_digest")
        group_col = unique_column_name(self.docs, "_group")
        groups = self._groups().select(
            col("digest").alias(digest_col),
            struct("component_id", "leads").alias(group_col),
        )
        joined = lookup_join(
            self.docs.withColumn(digest_col, text_digest(quoted(self.text))),
            groups,
            digest_col,
            one_pass=True,
        )
        is_canonical = col(group_col)["leads"] & col(group_col)[
            "component_id"
        ].eqNullSafe(col(quoted(self.id_column)))
        canonical_rows = joined.filter(is_canonical).dropDuplicates([digest_col])
        return (
            joined.filter(isnull(group_col))
            .union(canonical_rows)
            .drop(digest_col, group_col)
        )

    def pairs(self) -> DataFrame:
        """Return every matching pair of distinct texts as ``left_id``, ``right_id`` and ``jaccard``.

        Each text is identified by its representative id; see :meth:`representatives`. Unlike :meth:`components`,
        the output is quadratic in the size of a near-duplicate cluster.
        """
        postings = self._postings.select(*_POSTING)
        candidate_pairs = self._meetings(postings, postings).filter("node_hub < node")
        ids = self._texts.select("node", "id")
        matches = (
            self._verified(candidate_pairs)
            .join(ids, "node")
            .join(ids.toDF("node_hub", "id_hub"), "node_hub")
        )
        id_cols = least("id", "id_hub").alias("left_id"), greatest(
            "id", "id_hub"
        ).alias("right_id")
        return matches.select(*id_cols, "jaccard")

    def representatives(self) -> DataFrame:
        """Return each row's id and ``representative_id`` (the smallest id with the same text, if it has words)."""
        min_ids = self._texts.select("digest", col("id").alias("first_id"))
        representative = coalesce("first_id", "id").alias("representative_id")
        return self._rows.join(min_ids, "digest", "left").select(
            col("id").alias(self.id_column), representative
        )

    def _outline(self) -> Column:
        """Sketch each text as its set ``size`` and ``probes``: truncated hashes from a fixed part of the hash space.

        Sampling is consistent across texts, so a probe that occurs once is guaranteed to be unique to its text.
        At an 80 percent threshold, the sample rate is high enough to prune a typical text that is 60 percent unique.
        """
        shingle_words = self.shingle_words
        sample_rate = max(100 - self.scheme.percent, 3) / 60

        def compute_sketches(texts: pa.Array) -> dict:
            row_ids, shingles = _hash_shingles(texts, shingle_words)
            is_probe = (shingles & 0xFFFF) < sample_rate * 2**16
            probes = to_list_array(
                shingles[is_probe] >> 16,
                np.bincount(row_ids[is_probe], minlength=len(texts)),
            )
            return {
                "size": np.bincount(row_ids, minlength=len(texts)),
                "probes": probes,
            }

        return map_text_batches(
            compute_sketches, "size long, probes array<long>", "text"
        )

    def _distinct_texts(self) -> DataFrame:
        """Return one row per distinct text with words; ``private`` is a lower bound on its corpus-unique shingles."""
        unique_counts = (
            self._rows.select("node", explode("probes").alias("probe"))
            .groupBy("probe")
            .agg(F.min("node").alias("node"), count("*").alias("holders"))
            .filter("holders = 1")
            .groupBy("node")
            .agg(count("*").alias("private"))
        )
        min_aggs = [F.min(name).alias(name) for name in ("node", "id", "size")]
        texts = (
            self._rows.filter("size > 0")
            .groupBy("digest")
            .agg(*min_aggs, count("*").alias("copies"))
        )
        return texts.join(unique_counts.hint("merge"), "node", "left").fillna(
            0, ["private"]
        )

    def _indexed_sets(self, source: DataFrame) -> DataFrame:
        """Return the shared shingles and signatures of each text that shares enough shingles to have a match."""
        shingle_words = self.shingle_words
        scheme = self.scheme

        def compute_shingles(texts: pa.Array) -> dict:
            row_ids, shingles = _hash_shingles(texts, shingle_words)
            return {
                "shingles": to_list_array(
                    shingles, np.bincount(row_ids, minlength=len(texts))
                )
            }

        def meets_min_overlap(n_shared: Column) -> Column:
            return 100 * n_shared.cast("long") >= scheme.percent * col("size")

        candidates = self._texts.filter(
            meets_min_overlap(col("size") - col("private"))
        ).select("digest", "node")
        candidate_rows = lookup_join(
            source, candidates, "digest", "inner", one_pass=True
        )
        texts = candidate_rows.groupBy("node").agg(first("text").alias("text"))
        sets = materialize(
            texts.select(
                "node",
                expand_struct(
                    map_text_batches(compute_shingles, "shingles array<long>", "text")
                ),
            )
        )
        node_shingles = sets.select("node", explode("shingles").alias("shingle"))
        frequencies = aggregate_by_key(
            node_shingles, "shingle", count("*").alias("frequency")
        ).filter("frequency > 1")
        return (
            node_shingles.join(frequencies.hint("merge"), "shingle")
            .groupBy("node")
            .agg(collect_list(struct("shingle", "frequency")).alias("shared"))
            .join(self._texts.select("node", "size").hint("merge"), "node")
            .filter(meets_min_overlap(size("shared")))
            .mapInArrow(
                lambda batches: _compute_signatures(batches, scheme), _SET_SCHEMA
            )
        )

    def _useful_postings(self) -> DataFrame:
        """Return each shared signature's postings that could match its smallest set, along with its *hub*.

        The hub is the posting with the fewest rarer shingles. In a near-duplicate cluster, this is the original text.
        """
        postings = self._sets.select("node", "size", inline("signatures"))
        hub = F.min(
            struct(
                (col("size") - col("reach")).alias("misses"), "node", "size", "reach"
            )
        ).alias("hub")
        stats = aggregate_by_key(
            postings,
            "signature",
            hub,
            F.min("size").alias("smallest"),
            count("*").alias("holders"),
        )
        return (
            postings.join(stats.filter("holders > 1").hint("merge"), "signature")
            .filter(self._is_similar(col("reach"), col("size") + col("smallest")))
            .select(
                *_POSTING,
                *[col("hub")[name].alias(f"{name}_hub") for name in _POSTING[1:]],
            )
        )

    def _is_similar(self, overlap: Column, total_size: Column) -> Column:
        return (100 + self.scheme.percent) * overlap >= self.scheme.percent * total_size

    def _meetings(self, hubs: DataFrame, postings: DataFrame) -> DataFrame:
        """Generate candidate pairs by joining postings on signature, splitting large posting lists across tasks.

        The smaller set in a matching pair could also match a set of its own size. Pairs in which neither posting
        could are never generated, so pages that fill the same template with different text cost linear work.
        """
        can_match_same_size = self._is_similar(col("reach"), 2 * col("size"))
        join_flags = explode(array_distinct(array(lit(True), ~can_match_same_size)))
        sides = hubs.withColumn("central", join_flags), postings.withColumn(
            "central", can_match_same_size
        )
        return join(*sides, ["signature", "central"], suffixes=("_hub", ""))

    def _verified(self, candidate_pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold. Columns of the possibly skewed side end in ``_hub``."""
        total_size = col("size") + col("size_hub")
        can_match = self._is_similar(least("reach", "reach_hub"), total_size)
        node_pairs = (
            candidate_pairs.filter(can_match).select("node", "node_hub").distinct()
        )
        sets = self._sets.select("node", "size", "shared")
        hubs = sets.toDF("node_hub", "size_hub", "shared_hub")
        # Join the hubs last: rows are wide by then, so AQE can detect and split skewed hubs by their size in bytes.
        joined = node_pairs.join(sets.hint("merge"), "node").join(
            hubs.hint("merge"), "node_hub"
        )
        overlap = size(array_intersect("shared", "shared_hub")).cast("long")
        matches = joined.filter(self._is_similar(overlap, total_size))
        return matches.select(
            "node", "node_hub", (overlap / (total_size - overlap)).alias("jaccard")
        )

    def _roots(self) -> DataFrame:
        """Compute the connected components of all matches without comparing texts that are already connected.

        The first pass compares each text with the hubs of its signatures, which connects a near-duplicate cluster
        in linear work. Where a signature's postings still span several components, the second pass compares those
        outside the largest component with the postings they could match in every other component.
        """
        candidate_pairs = self._postings.filter("node != node_hub")
        roots = connected_components(self._verified(candidate_pairs).drop("jaccard"))

        with_roots = self._postings.select(*_POSTING).join(roots, "node", "left")
        postings = with_roots.withColumn("root", coalesce("root", "node"))
        cluster_sizes = postings.groupBy("signature", "root").count()
        largest_root = max_by("root", struct("count", "root")).alias("largest")
        count_aggs = F.sum("count").alias("holders"), count("*").alias("parts")
        split_signatures = aggregate_by_key(
            cluster_sizes, "signature", largest_root, *count_aggs
        ).filter("parts > 1")
        unresolved = materialize(
            postings.join(split_signatures.drop("parts").hint("merge"), "signature")
        )
        queries, targets = self._apart_from_crowds(unresolved)
        candidate_pairs = self._meetings(
            queries.select(*_POSTING, "root"), targets
        ).filter("root = largest OR root > root_hub")
        return connected_components(
            roots.union(self._verified(candidate_pairs).drop("jaccard"))
        )

    def _apart_from_crowds(self, postings: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the query and target postings to join, with each large cluster re-keyed to its own signature.

        Postings from smaller clusters also get that signature if they pass the overlap filter in :meth:`_admitted`.
        """
        aggs = count("*").alias("members"), F.min("size").alias("smallest")
        clusters = postings.groupBy("signature", "root", "holders").agg(*aggs)
        large_clusters = materialize(
            clusters.filter(
                expr("least(members, holders - members)") >= CROWD_SIZE
            ).drop("holders")
        )
        if large_clusters.isEmpty():
            return postings.filter("root != largest"), postings
        tagged = lookup_join(
            postings,
            large_clusters.drop("smallest"),
            ["signature", "root"],
            one_pass=True,
        ).fillna(0, ["members"])
        targets = large_clusters.toDF("signature", "host", "host_members", "smallest")
        candidates = lookup_join(tagged, targets, "signature", "inner").filter(
            "array(members, root) < array(host_members, host)"
        )
        regular = tagged.filter("members = 0")
        clustered = tagged.filter("members > 0").withColumn("host", col("root"))
        rekey_cols = {
            "signature": xxhash64("signature", "host"),
            "largest": col("host"),
        }
        queries, members = (
            side.withColumns(rekey_cols).select(regular.columns)
            for side in (self._admitted(candidates, clustered), clustered)
        )
        return regular.filter("root != largest").union(
            materialize(queries)
        ), regular.union(members)

    def _admitted(self, candidates: DataFrame, clustered: DataFrame) -> DataFrame:
        """Filter candidates by their overlap with all shingles of the large clusters in their ``host`` component.

        Overlap with the union is an upper bound on overlap with any single member, so this filter loses no matches.
        """

        def explode_shingles(postings: DataFrame) -> DataFrame:
            nodes = postings.select("node", "host").distinct()
            sets = lookup_join(
                self._sets.select("node", "shared"),
                nodes,
                "node",
                "inner",
                one_pass=True,
            )
            return sets.select("node", "host", explode("shared").alias("shingle"))

        can_match = self._is_similar(col("reach"), col("size") + col("smallest"))
        candidates = candidates.filter(can_match)
        shingle_union = explode_shingles(clustered).drop("node").distinct()
        shared = lookup_join(
            explode_shingles(candidates),
            shingle_union,
            ["host", "shingle"],
            "inner",
            one_pass=True,
        )
        overlaps = shared.groupBy("node", "host").count().hint("merge")
        return (
            candidates.join(overlaps, ["node", "host"])
            .withColumn("reach", least("reach", "count"))
            .filter(can_match)
        )

    def _groups(self) -> DataFrame:
        """Return the ``component_id`` of each text in a multi-row component; ``leads`` flags the canonical text."""
        with session_setting(self.docs.sparkSession, _FREE_SHUFFLES_SETTING, "true"):
            texts = self._texts.join(self._roots(), "node", "left").withColumn(
                "root", coalesce("root", "node")
            )
            canonical = F.min(
                struct(isnull("id").alias("nameless"), "id", "digest")
            ).alias("leader")
            components = aggregate_by_key(
                texts, "root", canonical, F.sum("copies").alias("n_rows")
            ).filter("n_rows > 1")
            is_canonical = (col("digest") == col("leader.digest")).alias("leads")
            groups = texts.join(components, "root").select(
                "digest", col("leader.id").alias("component_id"), is_canonical
            )
            return materialize(groups)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every shingle, deduplicated within each text."""
    row_ids, hashes = TokenisedTexts(pc.ascii_lower(texts)).ngrams(
        shingle_words, short_as_one=True
    )
    for text_hashes in np.split(hashes, np.flatnonzero(np.diff(row_ids)) + 1):
        text_hashes.sort()
    is_first = np.ones(len(row_ids), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (row_ids[1:] != row_ids[:-1])
    return row_ids[is_first], hashes[is_first].view(np.int64)


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], scheme: PrefixScheme
) -> Iterator[pa.RecordBatch]:
    """Compute signatures from each set's ``shared`` shingles and their frequencies, yielding ``_SET_SCHEMA`` rows."""
    for batch in batches:
        for start in range(0, len(batch), _SETS_PER_BATCH):
            sets = batch.slice(start, _SETS_PER_BATCH)
            lengths = pc.list_value_length(sets["shared"]).to_numpy()
            shingles, frequencies = (
                field.to_numpy() for field in sets["shared"].flatten().flatten()
            )
            offsets = np.cumsum(lengths)[:-1]
            signatures_by_set = [
                np.fromiter(scheme.signatures(*args), (np.int64, 2))
                for args in zip(
                    sets["size"].to_pylist(),
                    np.split(shingles, offsets),
                    np.split(frequencies, offsets),
                )
            ]
            signatures = pa.StructArray.from_arrays(
                list(np.concatenate(signatures_by_set).T), ["signature", "reach"]
            )
            yield pa.record_batch(
                {
                    "node": sets["node"],
                    "size": sets["size"],
                    "shared": to_list_array(shingles, lengths),
                    "signatures": to_list_array(
                        signatures, np.array([len(sigs) for sigs in signatures_by_set])
                    ),
                }
            )
