"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymill.scratch import short_lived_scratch
from tallymill.sources.snapshots import Progress, SnapshotTable

BATCH_BYTES = 64 * 2**30


def read_text_stream(
    spark: SparkSession,
    input_dir: str,
    batch_bytes: int = BATCH_BYTES,
    line_end: str | None = None,
) -> DataFrame:
    """Stream lines from the text files in a directory, processing any backlog ``batch_bytes`` at a time."""
    reader = spark.readStream.schema("line_text string").option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.text(input_dir, lineSep=line_end)


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream rows from the Parquet files in a directory, using an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(input_dir)
    )


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, if none is given, processes all available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_merge_query(
    stream_df: DataFrame,
    merge_batch: Callable[[DataFrame, Progress], None],
    tables: Sequence[SnapshotTable],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``merge_batch`` with each micro-batch and the progress to record in ``tables``.

    Spark retries interrupted batches, and tables that have already committed a batch skip it. After each batch,
    data written by this run that has long been superseded is expired.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with short_lived_scratch(batch_df.sparkSession):
            merge_batch(batch_df, {f"stream {query_id or checkpoint}": batch_id})
        for table in tables:
            table.expire()

    return start(
        stream_df.writeStream.foreachBatch(process_batch), checkpoint, interval
    )
