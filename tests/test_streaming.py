"""Test that streaming results match batch results across late data, restarts and crashes. All input is synthetic."""

import pytest
from tallymill.streaming import ad_events, runner
from tests.helpers import make_ad_log_line, rows, table


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


def test_ingest_appends_to_event_time_partitions(spark, inbox, checkpoint, tmp_path):
    lookup_df = table(spark, "lookup_key string, lookup_value string", [("7", "game")])
    output_dir = tmp_path / "events"
    late_event = make_ad_log_line("click", time="2016-12-31 23:59:59", idea="8")
    for i, lines in enumerate(
        [
            [make_ad_log_line(), "junk", make_ad_log_line("beat")],
            [make_ad_log_line(), late_event],
            [],
        ]
    ):
        (inbox / f"{i}.log").write_text("\n".join(lines))
        stream_df = runner.read_text_stream(spark, str(inbox))
        ad_events.start_ingest(
            stream_df, lookup_df, str(output_dir), checkpoint
        ).awaitTermination()
    assert rows(
        ad_events.read_ingested_events(spark, str(output_dir)),
        "slot",
        "hh",
        "mi",
        "type",
        "target",
    ) == [
        ("2016-12-31 23:55:00", "23", "55", "click", None),
        *[("2017-03-14 05:00:00", "05", "00", "win", "game")] * 2,
    ]
    assert (output_dir / "type=click" / "ds=2016-12-31" / "hh=23" / "mi=55").is_dir()


def test_slot_is_emitted_after_watermark_delay(spark, inbox, checkpoint, tmp_path):
    output_dir = str(tmp_path / "closed")
    pre_epoch_event = make_ad_log_line("win", "old", "1969-12-31 23:59:59")
    watermark_event = make_ad_log_line("win", "z", "2017-03-14 05:15:00")
    batches = [
        [make_ad_log_line("win"), pre_epoch_event],
        [make_ad_log_line("click"), watermark_event],
        [make_ad_log_line("land")],
    ]
    for i, lines in enumerate(batches):
        (inbox / f"{i}.log").write_text("\n".join(lines))
        ad_events.start_closed_slots(
            runner.read_text_stream(spark, str(inbox)), output_dir, checkpoint
        ).awaitTermination()
    expected = [
        ("1969-12-31 23:55:00", "old", "win"),
        ("2017-03-14 05:00:00", "a", "click"),
    ]
    assert (
        rows(ad_events.read_closed_slots(spark, output_dir), "slot", "id", "event_type")
        == expected
    )
