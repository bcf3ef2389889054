"""CLI job entry points. Each parameter after ``spark`` is exposed as a string-valued command-line option."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from tallymill.jobs import carts, shop, traffic
from tallymill.jobs.ad_events import SLOT_KEYS
from tallymill.jobs.ad_warehouse import AdWarehouse, slot
from tallymill.sources.catalog import create_database
from tallymill.sources.inferred import load_inferred_csv
from tallymill.sources.snapshots import SnapshotTable
from tallymill.sources.text import read_mapping, scan_text
from tallymill.streaming import runner
from tallymill.streaming.ad_events import (
    start_closed_slots,
    start_ingest,
    start_last_events,
)
from tallymill.streaming.carts import start_cart_state
from tallymill.streaming.traffic import REQUEST_SCHEMA, start_host_traffic


def host_traffic(
    spark: SparkSession,
    dt: str,
    input_table: str = "access_log",
    database: str = "default",
) -> None:
    """Write one day's page views and distinct city counts per host to both traffic tables."""
    create_database(spark, database)
    traffic.write_host_traffic(
        spark,
        input_table,
        dt,
        [f"{database}.{name}" for name in traffic.TRAFFIC_TABLES],
    )


def ingest_slot(
    spark: SparkSession,
    paths: str,
    mapping: str,
    database: str,
    date: str,
    hour: str,
    minute: str,
) -> None:
    """Ingest one time slot's ad logs from comma-separated paths into the event tables."""
    AdWarehouse(spark, database).ingest_files(paths, mapping, date, hour, minute)


def behavior_slot(
    spark: SparkSession, database: str, date: str, hour: str, minute: str
) -> None:
    """Merge one time slot of the event tables into the wide behaviour table."""
    AdWarehouse(spark, database).build_behavior([slot(date, hour, minute)])


def process_slots(spark: SparkSession, root: str, mapping: str, database: str) -> None:
    """Ingest and merge all pending time slots under a root directory partitioned by ds=/hh=/mi=."""
    lines_df = scan_text(spark, [root], keep_blank=True, folder_keys=SLOT_KEYS)
    AdWarehouse(spark, database).process_pending(lines_df, read_mapping(spark, mapping))


def merge_carts(
    spark: SparkSession, snapshots: str, saved: str, requests: str, payloads: str
) -> None:
    """Merge a request log into the cart snapshots, using the saved cart lines as the initial state."""
    carts.merge_requests(
        SnapshotTable(spark, snapshots),
        *map(spark.read.parquet, (saved, requests, payloads)),
    )


def load_csv(
    spark: SparkSession, paths: str, table: str, date_columns: str | None = None
) -> None:
    """Load CSV files with an unknown schema into a new table and show the inferred column names and types."""
    report_df = load_inferred_csv(
        spark, paths, table, date_columns.split(",") if date_columns else ()
    )
    report_df.show(len(spark.table(table).columns), truncate=False)


def stream_events(
    spark: SparkSession,
    inbox: str,
    mapping: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Stream ad logs to output partitioned by event type and five-minute slot."""
    lines_df = runner.read_text_stream(spark, inbox)
    start_ingest(
        lines_df, read_mapping(spark, mapping), output, checkpoint, interval
    ).awaitTermination()


def stream_last_events(
    spark: SparkSession,
    inbox: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Maintain the latest event per ad and time slot from a stream of ad logs."""
    lines_df = runner.read_text_stream(spark, inbox)
    start_last_events(
        lines_df, SnapshotTable(spark, output), checkpoint, interval
    ).awaitTermination()


def stream_closed_slots(
    spark: SparkSession,
    inbox: str,
    output: str,
    checkpoint: str,
    delay: str = "10 minutes",
    interval: str | None = None,
) -> None:
    """Append the latest event per ad once the watermark (max event time minus the delay) passes its slot."""
    start_closed_slots(
        runner.read_text_stream(spark, inbox), output, checkpoint, delay, interval
    ).awaitTermination()


def stream_traffic(
    spark: SparkSession,
    inbox: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Maintain daily page views and distinct city counts per host from a stream of web requests."""
    requests_df = runner.read_parquet_stream(spark, inbox, REQUEST_SCHEMA)
    start_host_traffic(
        requests_df, SnapshotTable(spark, output), checkpoint, interval
    ).awaitTermination()


def stream_carts(
    spark: SparkSession,
    inbox: str,
    saved: str,
    logins: str,
    payloads: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Maintain each user's cart state from a stream of shop requests; logins and items are read at startup."""
    requests_df = runner.read_parquet_stream(spark, inbox, shop.REQUEST_SCHEMA)
    tokens_df = shop.build_token_lookup(spark.read.parquet(logins))
    items_df = shop.build_item_lookup(shop.decode_catalog(spark.read.parquet(payloads)))
    table = SnapshotTable(spark, output)
    start_cart_state(
        requests_df,
        spark.read.parquet(saved),
        tokens_df,
        items_df,
        table,
        checkpoint,
        interval,
    ).awaitTermination()


JOBS: dict[str, Callable[..., None]] = {
    "host-counts": traffic.write_host_counts,
    "host-traffic": host_traffic,
    "backfill-traffic": traffic.backfill_host_traffic,
    "ingest-slot": ingest_slot,
    "behavior-slot": behavior_slot,
    "process-slots": process_slots,
    "merge-carts": merge_carts,
    "load-csv": load_csv,
    "stream-events": stream_events,
    "stream-last-events": stream_last_events,
    "stream-closed-slots": stream_closed_slots,
    "stream-traffic": stream_traffic,
    "stream-carts": stream_carts,
}
