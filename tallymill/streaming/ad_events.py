"""Streaming jobs for the ad event log. Events are assigned to slots by event time, however late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_add, window
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.dates import (
    SLOT_MINUTES,
    parse_wall_time,
    time_slot_columns,
    from_utc_wall_time,
)
from tallymill.jobs import ad_events
from tallymill.jobs.ad_events import EVENT_FIELDS, SLOT_KEYS
from tallymill.jobs.ad_warehouse import BEHAVIOR_SCHEMA
from tallymill.operators.cleaning import conform_to_schema
from tallymill.operators.joins import LookupTable
from tallymill.sources.catalog import rebalance_for_write
from tallymill.sources.snapshots import Progress, SnapshotTable
from tallymill.streaming import runner

_STORED_COLUMNS = (*SLOT_KEYS, "slot", *EVENT_FIELDS, "target")
_PARTITION_KEYS = ("type", *SLOT_KEYS)
_LAST_EVENT_SCHEMA = f"slot string, {BEHAVIOR_SCHEMA}"
_SLOT_NUMBER = "CAST(translate(slot, '- :', '') AS bigint)"

# Spark's watermark starts at 1970 and would drop earlier events, so event times are shifted forward by this many days.
_WATERMARK_LEAD_DAYS = 719_162


def start_ingest(
    lines: DataFrame,
    mapping: DataFrame,
    output_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stateless query that appends events and their targets to Parquet, partitioned by type and slot."""
    events = ad_events.with_targets(ad_events.parse_events(lines), mapping).withColumns(
        time_slot_columns("log_time")
    )
    writer = (
        rebalance_for_write(events, _PARTITION_KEYS)
        .writeStream.format("parquet")
        .option("path", output_path)
    )
    return runner.start(writer.partitionBy(*_PARTITION_KEYS), checkpoint, interval)


def read_ingested_events(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the events from the micro-batches committed by :func:`start_ingest`."""
    schema = ", ".join(f"{name} string" for name in _STORED_COLUMNS)
    return spark.read.schema(schema).parquet(output_path).select(*_STORED_COLUMNS)


def start_last_events(
    lines: DataFrame, table: SnapshotTable, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the latest event per slot and id into ``table``.

    Lateness is unbounded, so a watermark could never evict state. The table itself serves as the state
    instead. Each micro-batch scans only the affected slots, and shuffles and writes only the affected ids.
    """
    table.create_empty(_LAST_EVENT_SCHEMA, part_by=_SLOT_NUMBER)

    def merge_batch(batch_df: DataFrame, progress: Progress) -> None:
        updates = LookupTable(
            ad_events.get_latest_events(batch_df, ["slot"]), ["slot", "id"]
        )
        existing_df = table.read(table.parts_of(updates.rows), updates.matching)
        table.patch(
            ad_events.get_latest_events(
                existing_df.unionByName(updates.rows), ["slot"]
            ),
            updates.keys,
            progress,
        )

    return runner.start_merge_query(
        _parse_behavior_events(lines), merge_batch, [table], checkpoint, interval
    )


def closed_slot_events(lines: DataFrame, delay: str) -> DataFrame:
    """Return a stream that emits the latest event per slot and id once, when the ``delay`` watermark closes the slot.

    This is the cheaper option for append-only consumers that can tolerate losing late events: state is kept
    only for open slots, and an event is dropped if and only if its slot closed before its micro-batch.
    """
    shifted_time = timestamp_add(
        "DAY", lit(_WATERMARK_LEAD_DAYS), parse_wall_time("log_time")
    )
    events = _parse_behavior_events(lines).withColumn(
        "event_time", from_utc_wall_time(shifted_time)
    )
    windowed_df = events.withWatermark("event_time", delay).withColumn(
        "window", window("event_time", f"{SLOT_MINUTES} minutes")
    )
    return ad_events.get_latest_events(windowed_df.drop("event_time"), ["window"]).drop(
        "window"
    )


def start_closed_slots(
    lines: DataFrame,
    output_path: str,
    checkpoint: str,
    delay: str = "10 minutes",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends :func:`closed_slot_events` to a Parquet directory. Written rows are never updated."""
    writer = (
        closed_slot_events(lines, delay)
        .writeStream.format("parquet")
        .option("path", output_path)
    )
    return runner.start(writer, checkpoint, interval)


def read_closed_slots(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the rows committed by :func:`start_closed_slots`."""
    return spark.read.schema(_LAST_EVENT_SCHEMA).parquet(output_path)


def _parse_behavior_events(lines: DataFrame) -> DataFrame:
    column_mapping = {
        "slot": time_slot_columns("log_time")["slot"],
        "event_type": col("type"),
    }
    return conform_to_schema(
        ad_events.parse_events(lines),
        _LAST_EVENT_SCHEMA,
        column_mapping,
        required=["id"],
    )
