"""Incrementally aggregate daily traffic per host from a stream of web requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.dates import to_utc_wall_time
from tallymill.jobs.traffic import TRAFFIC_SCHEMA, city_views, aggregate_city_views
from tallymill.operators.joins import LookupTable
from tallymill.sources.snapshots import Progress, SnapshotTable
from tallymill.streaming import runner

REQUEST_SCHEMA = "host string, city int, ts timestamp"

_DAY_NUMBER_EXPR = "unix_date(day)"
_HOST_KEYS = ("day", "name")


def start_host_traffic(
    requests: DataFrame,
    table: SnapshotTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain page views and exact distinct city counts per UTC day and host in ``table``, including all late data.

    Per-city view counts are appended to a state table in the checkpoint directory, so a city seen in several
    micro-batches is counted once. Each micro-batch shuffles and writes only the metrics of the affected hosts and days.
    """
    table.create_empty(f"day date, {TRAFFIC_SCHEMA}", part_by=_DAY_NUMBER_EXPR)
    views = SnapshotTable(requests.sparkSession, f"{checkpoint}/city_views")
    views.create_empty(
        "day date, name string, city int, pv bigint", part_by=_DAY_NUMBER_EXPR
    )

    def sum_page_views(df: DataFrame) -> DataFrame:
        return df.groupBy(*_HOST_KEYS, "city").agg(F.sum("pv").alias("pv"))

    def merge_batch(batch_df: DataFrame, progress: Progress) -> None:
        updates = LookupTable(
            city_views(batch_df, to_utc_wall_time("ts").cast("date").alias("day")),
            [*_HOST_KEYS, "city"],
        )
        views.append(updates.rows, progress, sum_page_views)
        affected_df = updates.matching(
            views.read(views.parts_of(updates.rows)), _HOST_KEYS
        )
        table.patch(
            aggregate_city_views(sum_page_views(affected_df), ["day"]),
            _HOST_KEYS,
            progress,
        )

    return runner.start_merge_query(
        requests.filter(isnotnull("ts")),
        merge_batch,
        [views, table],
        checkpoint,
        interval,
    )
