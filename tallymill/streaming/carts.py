"""Incrementally update users' saved carts from a stream of shop requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallymill.jobs import carts
from tallymill.jobs.carts import USER_LINE_KEYS
from tallymill.operators.joins import LookupTable
from tallymill.scratch import materialize
from tallymill.sources.snapshots import Progress, SnapshotTable
from tallymill.streaming import runner

# The bucket count is fixed on the first run, based on the number of saved cart lines.
LINES_PER_BUCKET = 1_000_000
MIN_BUCKETS = 4

_CHANGE_SCHEMA = "user_id bigint, item_id bigint, ts timestamp, request_id bigint, op string, num int"


def start_cart_state(
    requests: DataFrame,
    saved_carts: DataFrame,
    tokens: LookupTable,
    items: LookupTable,
    table: SnapshotTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains ``table`` as ``saved_carts`` with all requests applied in event-time order.

    Cart operations are not commutative, and requests may arrive out of order. The query therefore stores
    the initial cart lines and the request history in its checkpoint directory, and each micro-batch replays only
    the affected lines. Only their buckets are scanned, and only those lines are shuffled and written.
    """
    spark = requests.sparkSession
    initial_state = SnapshotTable(spark, f"{checkpoint}/opening_lines")
    if not initial_state.exists():
        n_buckets = max(MIN_BUCKETS, saved_carts.count() // LINES_PER_BUCKET)
        initial_state.create(
            carts.opening_lines(saved_carts),
            f"pmod(xxhash64(user_id, item_id), {n_buckets})",
        )
    history = SnapshotTable(spark, f"{checkpoint}/requests")
    history.create_empty(_CHANGE_SCHEMA, initial_state.part_by)
    if (
        table.create(initial_state.read(), initial_state.part_by).part_by
        != initial_state.part_by
    ):
        raise ValueError(f"{table.path} was not started by the stream at {checkpoint}")

    def merge_batch(batch_df: DataFrame, progress: Progress) -> None:
        changes = materialize(carts.cart_changes(batch_df, tokens, "user"))
        history.append(changes, progress)
        buckets = table.parts_of(changes)
        affected_keys = LookupTable(
            changes.select(*USER_LINE_KEYS).distinct(), USER_LINE_KEYS
        )
        lines, is_deleted = carts.replay_touched(
            initial_state.read(buckets), history.read(buckets), affected_keys, items
        )
        table.patch(lines, USER_LINE_KEYS, progress, is_deleted)

    return runner.start_merge_query(
        requests, merge_batch, [history, table], checkpoint, interval
    )
