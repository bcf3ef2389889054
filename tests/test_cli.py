"""Tests for listing and running reports and streams from the command line."""

import pytest

from tallymill.cli import main
from tallymill.plans.registry import REPORTS
from tallymill.sources.catalog import create_scratch_database
from tallymill.streaming.ad_events import read_ingested_events
from tests.helpers import rows


def test_list_prints_every_report_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(REPORTS)
    assert all(len(line.split()) > 5 for line in lines)


def test_report_accepts_arguments_and_does_not_overwrite_output(
    spark, tiny_data_dir, tmp_path
):
    output = str(tmp_path / "top")
    command = [
        "report",
        "top_urls",
        "--data-dir",
        tiny_data_dir,
        "--output",
        output,
        "--set",
        "n=3",
    ]
    assert [main(command), main(command)] == [0, 1]
    assert spark.read.parquet(output).count() == 3


@pytest.mark.usefixtures("spark")
def test_rejects_unknown_report_argument(tiny_data_dir):
    assert (
        main(["report", "top_urls", "--data-dir", tiny_data_dir, "--set", "size=3"])
        == 1
    )


@pytest.mark.parametrize("hour", [[], ["--hour", " "]], ids=["missing", "blank"])
def test_rejects_missing_or_blank_option(hour):
    with pytest.raises(SystemExit) as exc_info:
        main(
            [
                "behavior-slot",
                "--database",
                "ads",
                "--date",
                "2017-03-14",
                "--minute",
                "05",
                *hour,
            ]
        )
    assert exc_info.value.code == 2


def test_load_csv_infers_schema_and_fails_if_table_exists(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text("day,n\n2015-01-02,7\n")
    name = f"{create_scratch_database(spark)}.loaded"
    command = [
        "load-csv",
        f"--paths={tmp_path}",
        f"--table={name}",
        "--date-columns=day",
    ]
    assert [main(command), main(command)] == [0, 1]
    assert (
        spark.table(name).dtypes == [("day", "date"), ("n", "bigint")]
        and "n_distinct" in capsys.readouterr().out
    )


def make_stream_options(base_dir, name: str) -> list[str]:
    return [
        f"--inbox={base_dir}/inbox",
        f"--output={base_dir}/{name}",
        f"--checkpoint={base_dir}/{name}-checkpoint",
    ]
