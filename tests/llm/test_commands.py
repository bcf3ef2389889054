"""CLI tests for the corpus jobs and reports. All URLs are synthetic."""

from tallymill.cli import main
from tallymill.llm.commands import JOBS, REPORTS
from tests.helpers import rows, write_table
from tests.llm.corpora import DOCUMENT_SCHEMA, make_document_rows, prose


def run_cli(command: str, *names: str, **options) -> int:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([command, *names, *flags], REPORTS, JOBS)


def test_pages_are_filtered_and_extracted(spark, tmp_path):
    pages = [
        (1, "http://a.example/x?utm_source=feed", "<p>bad"),
        (2, "http://a.example/y", "<p>good"),
    ]
    write_table(tmp_path, "raw", "page_id long, url string, html string", pages)
    (tmp_path / "listed.txt").write_bytes(b"https://a.example/x\r\n")
    inputs = {"pages": tmp_path / "raw.parquet", "blocklist": tmp_path / "listed.txt"}
    assert run_cli("filter-urls", **inputs, output=tmp_path / "pages.parquet") == 0
    assert (
        run_cli(
            "report", "page_main_text", data_dir=tmp_path, output=tmp_path / "texts"
        )
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "texts")), "page_id", "text") == [
        (2, "good")
    ]


def test_documents_are_deduplicated_decontaminated_and_sharded(spark, tmp_path):
    texts = [prose(seed)[:300] for seed in (0, 1, 2, 0)]
    write_table(tmp_path, "documents", DOCUMENT_SCHEMA, make_document_rows(texts))
    write_table(tmp_path, "benchmark", "item_id long, text string", [(0, texts[2])])
    dedup_dir, clean_dir, shards_dir = (
        tmp_path / name for name in ("unique", "clean", "shards")
    )
    assert (
        run_cli(
            "deduplicate", documents=tmp_path / "documents.parquet", output=dedup_dir
        )
        == 0
    )
    assert (
        run_cli(
            "decontaminate",
            documents=dedup_dir,
            benchmark=tmp_path / "benchmark.parquet",
            output=clean_dir,
        )
        == 0
    )
    assert (
        run_cli(
            "write-shards", documents=clean_dir, output=shards_dir, target_bytes=400
        )
        == 0
    )
    output_df = spark.read.parquet(str(shards_dir))
    assert rows(output_df, "doc_id") == rows(output_df, "shard") == [(0,), (1,)]
