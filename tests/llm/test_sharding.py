"""Tests for k-d tree sharding: exact medians, balance under ties, locality and output files."""

import random
import re
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import collect_list, count, count_distinct, lit, sort_array

from tallymill.llm import reports
from tallymill.llm.sharding import ShardTree, record_size
from tests.helpers import (
    INF,
    NAN,
    in_order,
    get_physical_plan,
    read_records,
    rows,
    table,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, numbered, with_extra_columns


def test_splits_at_exact_weighted_median(spark):
    rng = random.Random(2)
    weights = [rng.choice((1, 10, 500)) for _ in range(9_000)]
    docs = table(spark, "doc_id long, bytes long", enumerate(weights))
    shard = ShardTree.fit(docs, ["doc_id"], "bytes", n_shards=2).shard()
    imbalances = [
        abs(2 * cumulative_weight - sum(weights))
        for cumulative_weight in accumulate(weights)
    ]
    assert rows(docs.where(shard == 0), "doc_id") == [
        (i,) for i in range(imbalances.index(min(imbalances)) + 1)
    ]


def test_splitting_on_widest_dimension_partitions_grid_into_squares(spark):
    grid = spark.range(256).selectExpr(
        "id AS doc_id", "id % 16 AS x", "date_from_unix_date(int(id / 16)) AS day"
    )
    tree = ShardTree.fit(grid, ["x", "day"], lit(10), target_bytes=640)
    shard_stats = grid.groupBy(tree.shard()).agg(
        count("*"), count_distinct("x"), count_distinct("day")
    )
    assert rows(shard_stats) == [(shard, 64, 8, 8) for shard in range(4)]


def test_hot_key_is_distributed_evenly_across_shards(spark):
    docs = spark.range(3_000).selectExpr(
        "id AS doc_id", "IF(id % 10 = 0, NULL, 'hot') AS source"
    )
    shard = ShardTree.fit(docs, ["source"], lit(7), n_shards=5).shard()
    assert rows(docs.groupBy(shard).count()) == [
        (shard_id, 600) for shard_id in range(5)
    ]


def test_edge_case_rows_are_all_sharded_and_written(spark, tmp_path):
    scores = [None, NAN, INF, -1e308, 1e308, 0.0, 1.0, 2.0, 3.0]
    records = [*zip(range(9), EDGE_CASE_TEXTS, scores), *[(None, "twin", 1.0)] * 2]
    extras = ["cell", "key", "bytes", "tie", "value_0", "_slice"]
    docs = with_extra_columns(
        table(spark, "doc_id long, text string, score double", records),
        *extras,
        "shard",
        "slot",
    )
    tree = ShardTree.fit(docs, ["score", "text"], record_size(), n_shards=4)
    manifest = tree.manifest(docs)
    assert rows(manifest, "doc_id", "text", *extras) == in_order(
        (*record[:2], *extras) for record in records
    )
    slots_by_shard = manifest.groupBy("shard").agg(sort_array(collect_list("slot")))
    assert all(
        0 <= shard < 4 and slots == list(range(len(slots)))
        for shard, slots in slots_by_shard.collect()
    )
    tree.write(docs, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written, "shard", "doc_id", "text") == rows(
        manifest, "shard", "doc_id", "text"
    )
    assert len(written.inputFiles()) == slots_by_shard.count()


def test_fit_accepts_empty_input_and_rejects_invalid_sizing_options(spark):
    docs = numbered(spark, [])
    assert (
        rows(ShardTree.fit(docs, ["doc_id"], record_size(), n_shards=3).manifest(docs))
        == []
    )
    for options in ({}, {"n_shards": 0}, {"n_shards": 2, "target_bytes": 9}):
        with pytest.raises(ValueError, match="either"):
            ShardTree.fit(docs, ["doc_id"], record_size(), **options)


def test_manifest_report_assigns_all_documents_to_balanced_shards(spark, odd_data_dir):
    report = reports.shard_manifest(spark, odd_data_dir)
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", get_physical_plan(report))
    texts = {
        doc["doc_id"]: (doc["text"] or "").encode()
        for doc in read_records(odd_data_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert rows(
        report, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == in_order(expected)
    sizes_by_shard = defaultdict(list)
    for shard, slot, size in rows(report, "shard", "slot", "size"):
        assert slot == len(sizes_by_shard[shard])
        sizes_by_shard[shard].append(size)
    sizes = [row[1] for row in expected]
    assert list(sizes_by_shard) == list(range(24))
    assert all(
        abs(sum(sizes_in_shard) - sum(sizes) / 24) <= max(sizes)
        for sizes_in_shard in sizes_by_shard.values()
    )
