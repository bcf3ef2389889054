"""Ad warehouse: event tables and a wide behaviour table, partitioned by five-minute time slot."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymill.columns import as_struct
from tallymill.jobs import ad_events
from tallymill.jobs.ad_events import EVENT_FIELDS, EVENT_TYPES, SLOT_KEYS
from tallymill.operators.cleaning import conform_to_schema
from tallymill.operators.joins import cogroup_metrics
from tallymill.operators.sets import union_all
from tallymill.scratch import materialize
from tallymill.sources import catalog
from tallymill.sources.axes import from_records
from tallymill.sources.catalog import Partition
from tallymill.sources.text import Paths, read_mapping, scan_text

log = logging.getLogger(__name__)

SLOT_SCHEMA = "ds string, hh string, mi string"
EVENT_SCHEMA = ", ".join(f"{name} string" for name in (*EVENT_FIELDS, "target"))
AUDIT_SCHEMA = "route string, type string, n_lines bigint"
BEHAVIOR_SCHEMA = "id string, event_type string, log_time string, ip string, idea_id string, agent string"

# Traffic channel of this log. The behaviour table has one partition per channel.
CHANNEL = "wifi"

SLOTS_PER_DAY = 288


def slot(date: str, hour: str, minute: str) -> Partition:
    """Return the partition spec for a five-minute slot. Raise ``ValueError`` if any value is blank."""
    if not all(part and part.strip() for part in (date, hour, minute)):
        raise ValueError(
            f"a slot needs a date, an hour and a minute, not {(date, hour, minute)}"
        )
    return dict(zip(SLOT_KEYS, (date, hour, minute)))


def list_slot_partitions(df: DataFrame) -> list[Partition]:
    """Collect the distinct slot partitions, oldest first. There are at most 288 per day, regardless of data volume."""
    return [row.asDict() for row in sorted(df.select(*SLOT_KEYS).distinct().collect())]


def _log_step(step: str, slots: Sequence[Partition]) -> None:
    log.info("Step '%s' is done for %d slot(s) up to %s", step, len(slots), slots[-1])


class AdWarehouse:
    """The slot-partitioned tables of one database and the jobs that load them.

    Jobs are idempotent: each overwrites only the slot partitions it is given. Any number of slots
    can be processed in a single pass over the input.
    """

    def __init__(self, spark: SparkSession, database: str):
        if not database or not database.strip():
            raise ValueError("the database must not be blank")
        self.spark = spark
        self.event_tables = {
            event_type: f"{database}.report_{event_type}" for event_type in EVENT_TYPES
        }
        self.audit_table = f"{database}.route_audit"
        self.behavior_table = f"{database}.behavior"
        self.finished_table = f"{database}.finished_slots"
        catalog.create_database(spark, database)
        self.lines = catalog.RoutedTables(
            spark,
            f"{database}.routed_lines",
            EVENT_SCHEMA,
            "route",
            SLOT_KEYS,
            self.event_tables,
        )
        catalog.create_table(spark, self.audit_table, AUDIT_SCHEMA, SLOT_KEYS)
        catalog.create_table(
            spark, self.behavior_table, BEHAVIOR_SCHEMA, [*SLOT_KEYS, "type"]
        )
        catalog.create_table(spark, self.finished_table, SLOT_SCHEMA)

    def ingest_files(
        self,
        paths: Paths,
        mapping_path: str,
        date: str,
        hour: str,
        minute: str,
        line_sep: str | None = None,
    ) -> None:
        """Ingest the log files for a single slot."""
        partition = slot(date, hour, minute)
        lines = scan_text(self.spark, paths, keep_blank=True, line_end=line_sep)
        slot_lines = lines.withColumns(
            {key: lit(value) for key, value in partition.items()}
        )
        self.ingest(
            slot_lines, read_mapping(self.spark, mapping_path, line_sep), [partition]
        )

    def ingest(
        self, lines: DataFrame, mapping: DataFrame | None, slots: Sequence[Partition]
    ) -> None:
        """Parse the lines of the given slots, add targets, route events by type, and audit every line.

        The lines are parsed, shuffled and written once. The audit then reads a single column of the output.
        """
        slot_lines = lines.filter(catalog.build_partition_filter(slots)).select(
            *SLOT_KEYS, "line_text"
        )
        classified = ad_events.with_targets(
            ad_events.classify_lines(slot_lines), mapping
        )
        self.lines.replace(classified, slots)
        routed_lines = self.spark.table(self.lines.name).filter(
            catalog.build_partition_filter(slots)
        )
        catalog.replace_partitions(
            ad_events.count_lines_by_route(routed_lines), self.audit_table, slots
        )

    def audit(self, lines: DataFrame) -> None:
        """Write line counts per slot and route to the audit table without ingesting ``lines``."""
        counts = materialize(
            ad_events.count_lines_by_route(ad_events.classify_lines(lines))
        )
        catalog.replace_partitions(
            counts, self.audit_table, list_slot_partitions(counts)
        )

    def build_behavior(
        self, slots: Sequence[Partition], *, dedupe: bool = True
    ) -> None:
        """Rebuild the given slots of the behaviour table from the union of the event tables.

        If ``dedupe`` is true, keep only the latest event per id and slot. The event tables are not modified.
        """

        def to_behavior_schema(events: DataFrame) -> DataFrame:
            schema = f"{SLOT_SCHEMA}, {BEHAVIOR_SCHEMA}"
            return conform_to_schema(
                events, schema, {"event_type": col("type")}, required=["id"]
            )

        partition_filter = catalog.build_partition_filter(slots)
        events = catalog.union_tables(
            self.spark,
            [
                (t, partition_filter, to_behavior_schema)
                for t in self.event_tables.values()
            ],
        )
        behavior = (
            ad_events.get_latest_events(events, SLOT_KEYS) if dedupe else events
        ).withColumn("type", lit(CHANNEL))
        catalog.replace_partitions(
            behavior,
            self.behavior_table,
            [{**partition, "type": CHANNEL} for partition in slots],
        )

    def process_pending(
        self,
        lines: DataFrame,
        mapping: DataFrame | None,
        slots_per_pass: int = SLOTS_PER_DAY,
        on_step: Callable[[str, Sequence[Partition]], None] = _log_step,
    ) -> None:
        """Incrementally load the pending slots of ``lines`` into the event and behaviour tables, oldest first.

        Spark has no multi-table transactions, so slots are marked finished only after all their writes
        succeed. After a failure, the next run reprocesses only the unmarked slots.
        Finished slots are never reprocessed, so pass only slots whose files have all arrived.
        ``on_step`` is called after each completed step: 'events', 'behavior' or 'finished'.
        """
        pending = list_slot_partitions(
            lines.select(*SLOT_KEYS)
            .distinct()
            .subtract(self.spark.table(self.finished_table))
        )
        for batch_start in range(0, len(pending), slots_per_pass):
            slots = pending[batch_start : batch_start + slots_per_pass]
            self.ingest(lines, mapping, slots)
            on_step("events", slots)
            self.build_behavior(slots)
            on_step("behavior", slots)
            catalog.write_table(
                from_records(self.spark, slots, SLOT_SCHEMA).coalesce(1),
                self.finished_table,
            )
            on_step("finished", slots)

    def events(self) -> DataFrame:
        """Return the union of all event tables."""
        all_events = union_all(
            self.spark.table(table) for table in self.event_tables.values()
        )
        return all_events.select(*SLOT_KEYS, *EVENT_FIELDS, "target")

    def behavior(self) -> DataFrame:
        """Read the behaviour table."""
        return self.spark.table(self.behavior_table).select(
            *SLOT_KEYS, "type", *as_struct(BEHAVIOR_SCHEMA).names
        )

    def slot_status(self) -> DataFrame:
        """Return the ``event_rows`` and ``wide_rows`` counts and the ``complete`` flag for each slot."""
        inputs = [
            (self.events(), {"event_rows": lit(1)}),
            (self.spark.table(self.behavior_table), {"wide_rows": lit(1)}),
            (self.spark.table(self.finished_table), {"complete": lit(1)}),
        ]
        return cogroup_metrics(inputs, SLOT_KEYS).withColumn(
            "complete", col("complete") > 0
        )
