"""Tests for the advertising warehouse. All log lines, including the malformed ones, are synthetic."""

import pytest
from pyspark.sql.functions import col, concat, lit, sha2, when

from tallymill.cli import main
from tallymill.jobs.ad_warehouse import AdWarehouse, slot
from tallymill.session import session_setting
from tallymill.sources.catalog import create_scratch_database
from tests.helpers import make_ad_log_line, rows, table

DAY = "2017-03-14"


@pytest.fixture
def database(spark) -> str:
    return create_scratch_database(spark)


@pytest.fixture
def ingest(database, tmp_path):
    """Return a function that splits log lines across two files and runs the five-minute ingestion job."""

    def run(minute: str, lines: list[str], mapping: str = "ideas.tsv") -> int:
        (tmp_path / "ideas.tsv").write_text("7\told\n7\tgame\n")
        for file_index in (0, 1):
            (tmp_path / f"{file_index}.log").write_text(
                "".join(line + "\n" for line in lines[file_index::2])
            )
        args = [
            "--paths",
            f"{tmp_path}/0.log,{tmp_path}/1.log",
            "--mapping",
            str(tmp_path / mapping),
        ]
        return main(
            [
                "ingest-slot",
                *args,
                "--database",
                database,
                "--date",
                DAY,
                "--hour",
                "05",
                "--minute",
                minute,
            ]
        )

    return run


def test_ingest_routes_and_audits_every_line(spark, database, ingest):
    invalid_lines = [
        make_ad_log_line() + "\tglued",
        make_ad_log_line()[:25],
        make_ad_log_line(time="2017-02-30 05:00:00"),
        "",
        " \t",
    ]
    assert (
        ingest(
            "00",
            [
                make_ad_log_line(),
                make_ad_log_line(),
                make_ad_log_line("click", "", idea="8"),
                make_ad_log_line("WIN"),
                *invalid_lines,
            ],
        )
        == 0
    )
    warehouse = AdWarehouse(spark, database)
    assert (
        rows(spark.table(warehouse.event_tables["win"]), "hh", "mi", "target")
        == [("05", "00", "game")] * 2
    )
    assert rows(spark.table(warehouse.event_tables["click"]), "id", "target") == [
        ("", None)
    ]
    assert rows(spark.table(warehouse.audit_table), "route", "type", "n_lines") == [
        ("blank", "", 2),
        ("click", "click", 1),
        ("malformed", "", 3),
        ("unknown", "WIN", 1),
        ("win", "win", 2),
    ]


def test_rerun_overwrites_only_its_own_slot_in_every_table(spark, database, ingest):
    assert [
        ingest("00", [make_ad_log_line("land")]),
        ingest("05", [make_ad_log_line("land")]),
        ingest("05", [make_ad_log_line()]),
    ] == [0] * 3
    assert rows(AdWarehouse(spark, database).events(), "mi", "type") == [
        ("00", "land"),
        ("05", "win"),
    ]


def test_rejects_missing_mapping_and_blank_arguments(spark, ingest):
    assert ingest("00", [make_ad_log_line()], mapping="absent.tsv") == 1
    with pytest.raises(ValueError, match="needs a date"):
        slot(DAY, " ", "00")
    with pytest.raises(ValueError, match="blank"):
        AdWarehouse(spark, "")


def test_wide_table_keeps_latest_event_and_breaks_ties_by_funnel_stage(
    spark, database, ingest
):
    later = f"{DAY} 05:01:01"
    lines = [
        make_ad_log_line("land", "a"),
        make_ad_log_line("win", "a", later),
        make_ad_log_line("click", "b"),
        make_ad_log_line("win", "b"),
    ]
    ingest(
        "00",
        [
            *lines,
            make_ad_log_line("win", ""),
            make_ad_log_line("win", "B", idea="8"),
            make_ad_log_line("win", "B", idea="10"),
        ],
    )
    for _ in range(2):
        assert (
            main(
                [
                    "behavior-slot",
                    "--database",
                    database,
                    "--date",
                    DAY,
                    "--hour",
                    "05",
                    "--minute",
                    "00",
                ]
            )
            == 0
        )
    wide_df = spark.table(AdWarehouse(spark, database).behavior_table)
    expected = [
        ("B", "win", "8", "wifi"),
        ("a", "win", "7", "wifi"),
        ("b", "click", "7", "wifi"),
    ]
    assert rows(wide_df, "id", "event_type", "idea_id", "type") == expected


def test_wide_table_without_deduplication_keeps_all_events_with_an_id(
    spark, database, ingest
):
    ingest(
        "00",
        [
            make_ad_log_line("win", "a"),
            make_ad_log_line("click", "a"),
            make_ad_log_line("win", ""),
        ],
    )
    warehouse = AdWarehouse(spark, database)
    warehouse.build_behavior([slot(DAY, "05", "00")], dedupe=False)
    assert rows(spark.table(warehouse.behavior_table), "event_type") == [
        ("click",),
        ("win",),
    ]


def test_events_are_stored_once_and_not_rewritten_by_wide_table_build(
    spark, database, ingest
):
    ingest("00", [make_ad_log_line("win") + "\r", make_ad_log_line("click")])
    warehouse = AdWarehouse(spark, database)
    files = set(warehouse.events().inputFiles())
    assert files == set(spark.table(warehouse.lines.name).inputFiles())
    warehouse.build_behavior([slot(DAY, "05", "00")])
    assert set(warehouse.events().inputFiles()) == files
    assert rows(warehouse.events(), "agent", "target") == [('App/1 "beta', "game")] * 2


def test_restart_reprocesses_only_incomplete_slots(spark, database):
    lines = [
        ("00", make_ad_log_line()),
        ("05", make_ad_log_line()),
        ("05", make_ad_log_line("click")),
        ("10", "junk"),
    ]
    log = table(
        spark,
        "ds string, hh string, mi string, line_text string",
        [(DAY, "05", *line) for line in lines],
    )
    warehouse = AdWarehouse(spark, database)

    def inject_failure(step, slots):
        if (step, slots[0]["mi"]) == ("events", "05"):
            raise InterruptedError

    with pytest.raises(InterruptedError):
        warehouse.process_pending(log, None, slots_per_pass=1, on_step=inject_failure)
    columns = ["mi", "event_rows", "wide_rows", "complete"]
    assert rows(warehouse.slot_status(), *columns) == [
        ("00", 1, 1, True),
        ("05", 2, 0, False),
    ]
    completed_files = {
        path for path in warehouse.events().inputFiles() if "mi=00" in path
    }
    AdWarehouse(spark, database).process_pending(log, None)
    assert rows(warehouse.slot_status(), *columns) == [
        ("00", 1, 1, True),
        ("05", 2, 1, True),
        ("10", 0, 0, True),
    ]
    assert completed_files and completed_files <= set(warehouse.events().inputFiles())


def test_discovers_pending_slots_from_partition_directories(spark, database, tmp_path):
    partition_dir = tmp_path / "logs" / f"ds={DAY}" / "hh=05" / "mi=00"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.log").write_text(make_ad_log_line())
    (tmp_path / "empty.tsv").touch()
    args = ["--root", str(tmp_path / "logs"), "--mapping", str(tmp_path / "empty.tsv")]
    assert main(["process-slots", *args, "--database", database]) == 0
    assert rows(AdWarehouse(spark, database).slot_status()) == [
        (DAY, "05", "00", 1, 1, True)
    ]


def test_writes_balanced_files_for_skewed_event_type_and_one_file_for_rare_type(
    spark, database
):
    prefix = when(col("id") % 400 == 0, make_ad_log_line("click")).otherwise(
        make_ad_log_line("win")
    )
    line = concat(prefix, sha2(col("id").cast("string"), 256)).alias("line_text")
    partition = slot(DAY, "05", "00")
    log = spark.range(40_000, numPartitions=20).select(
        line, *[lit(v).alias(k) for k, v in partition.items()]
    )
    warehouse = AdWarehouse(spark, database)
    with session_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m"
    ):
        warehouse.ingest(log, None, [partition])
    row_counts = [
        n
        for _, n in rows(
            spark.table(warehouse.event_tables["win"])
            .groupBy("_metadata.file_path")
            .count()
        )
    ]
    assert 2 <= len(row_counts) <= 6 and max(row_counts) <= 20_000
    assert len(spark.table(warehouse.event_tables["click"]).inputFiles()) == 1
