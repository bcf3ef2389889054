"""Reports that apply each corpus operator to a full table in a data directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, octet_length, sha2

from tallymill.llm.bpe import BytePairCodec
from tallymill.llm.cotraining import CoTrainedClassifier
from tallymill.llm.decontamination import BenchmarkIndex
from tallymill.llm.frames import expand_struct
from tallymill.llm.jaccard import JaccardJoin
from tallymill.llm.language import LanguageModels
from tallymill.llm.likelihood_ratio import LikelihoodRatio
from tallymill.llm.main_text import LineBlockExtractor
from tallymill.llm.sharding import ShardTree, record_size
from tallymill.llm.token_counts import LengthHistogram
from tallymill.operators.joins import flag_key_membership
from tallymill.operators.skew import repartition_small_scan
from tallymill.scratch import materialize
from tallymill.sources.tables import load_table


def _load_repartitioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    return repartition_small_scan(load_table(spark, data_dir, name))


def likelihood_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's surface feature counts and quality verdict. Documents labelled good form the trusted set."""
    docs = _load_repartitioned_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    positive_labels = load_table(spark, data_dir, "labels").filter(col("quality") == 1)
    model = LikelihoodRatio.fit(
        flag_key_membership(docs, positive_labels, "doc_id", "trusted"), "trusted"
    )
    return docs.select("doc_id", expand_struct(model.verdict()))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training to measure accuracy."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = _load_repartitioned_table(spark, data_dir, "documents")
    models = LanguageModels.fit(docs.filter(~held_out))
    return models.with_prediction(docs).select(
        "doc_id", held_out.alias("held_out"), "prediction.*"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document overlaps a benchmark item, and count the matching items and windows."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        BenchmarkIndex(load_table(spark, data_dir, "benchmark")).flag(docs).drop("text")
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those whose five-word shingles have a Jaccard similarity >= 0.8."""
    return JaccardJoin(load_table(spark, data_dir, "documents")).components()


def cotrained_quality(
    spark: SparkSession, data_dir: str, min_score: float = 0.5
) -> DataFrame:
    """Return each document's combined and per-view quality probabilities, and ``kept`` if it reaches ``min_score``."""
    docs = _load_repartitioned_table(spark, data_dir, "documents")
    model = CoTrainedClassifier.fit(docs, load_table(spark, data_dir, "labels"))
    return docs.select("doc_id", expand_struct(model.scores())).withColumn(
        "kept", col("score") >= min_score
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = _load_repartitioned_table(spark, data_dir, "pages")
    articles = pages.select(
        "page_id", "url", LineBlockExtractor().main_text().alias("text")
    )
    return articles.withColumn("n_chars", length("text").cast("long"))


def token_length_histogram(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return a histogram of document token counts, with totals, shares and truncated totals per context limit."""
    return LengthHistogram(
        _load_repartitioned_table(spark, data_dir, "documents"),
        BytePairCodec.load(vocabulary).count(),
    ).table


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 checksums of its token ids and decoded bytes."""
    round_trip = BytePairCodec.load(vocabulary).round_trip(packed=True)
    encoded = _load_repartitioned_table(spark, data_dir, "documents").select(
        "doc_id", expand_struct(round_trip)
    )
    return encoded.select(
        "doc_id",
        (octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_manifest(spark: SparkSession, data_dir: str, n_shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, partitioning by language, source and size into byte-balanced shards.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard requires refitting the tree.
    """
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    docs = load_table(spark, data_dir, "documents")
    records = materialize(
        docs.select("doc_id", "lang", "source", record_size().alias("size"), checksum)
    )
    id_cols = ["doc_id", "text_crc32"]
    tree = ShardTree.fit(
        records, ["lang", "source", "size"], "size", id_cols, n_shards=n_shards
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return tree.manifest(records, id_cols).select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )
