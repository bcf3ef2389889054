"""Transformations from raw ad log lines to events, shared by batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    split,
    substring_index,
    try_divide,
    when,
)

from tallymill.columns import alias_columns
from tallymill.functions.dates import parse_wall_time
from tallymill.functions.text import is_blank
from tallymill.operators.joins import lookup_join
from tallymill.operators.parsing import expand_fields
from tallymill.operators.reshape import crosstab
from tallymill.operators.sets import dedupe_by_key

# The tab-separated fields of a log line.
EVENT_FIELDS = ("log_time", "ip", "type", "id", "idea_id", "agent")

# The funnel stages of an ad impression, in order.
EVENT_TYPES = ("win", "inview", "click", "land", "start_dl", "fin_dl", "fin_install")

SLOT_KEYS = ("ds", "hh", "mi")


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the parsed event fields and a ``route`` column, keeping every row.

    A valid event has exactly six fields and a valid timestamp. Its route is its type, or 'unknown' if the
    type is not in ``EVENT_TYPES``. Other lines have null fields and the route 'blank' or 'malformed'.
    """
    has_timestamp = parse_wall_time(substring_index("line_text", "\t", 1)).isNotNull()
    parsed_df = expand_fields(
        lines_df,
        when(has_timestamp, split("line_text", "\t")),
        EVENT_FIELDS,
        keep_all=True,
    )
    route = (
        when(col("type").isin(*EVENT_TYPES), col("type"))
        .when(isnotnull("type"), "unknown")
        .when(is_blank("line_text"), "blank")
        .otherwise("malformed")
    )
    return parsed_df.withColumn("route", route).drop("line_text")


def parse_events(lines_df: DataFrame) -> DataFrame:
    """Parse log lines, keeping only valid events of known types."""
    return classify_lines(lines_df).filter(col("type").isin(*EVENT_TYPES)).drop("route")


def count_lines_by_route(classified_df: DataFrame) -> DataFrame:
    """Count lines by time slot, route and raw event type; the counts sum to the input row count."""
    raw_type = coalesce("type", lit("")).alias("type")
    return classified_df.groupBy(*SLOT_KEYS, "route", raw_type).agg(
        count("*").alias("n_lines")
    )


def with_targets(events_df: DataFrame, mapping_df: DataFrame | None) -> DataFrame:
    """Look up each event's campaign ``target`` by ``idea_id``; null if unmatched or no mapping is given."""
    if mapping_df is None:
        return events_df.withColumn("target", lit(None).cast("string"))
    return lookup_join(
        events_df, _select_targets(mapping_df), "idea_id", one_pass=True
    ).select(*events_df.columns, "target")


def mapping_coverage(events_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Return the ``target``, event count and distinct agent count for every ``idea_id`` in either input.

    Unmapped IDs have a null target, and mapped IDs without events have zero counts.
    """
    count_exprs = {"n_events": count("*"), "n_agents": count_distinct("agent")}
    usage_df = events_df.groupBy("idea_id").agg(*alias_columns(count_exprs))
    return (
        _select_targets(mapping_df)
        .join(usage_df, "idea_id", "full")
        .fillna(0, list(count_exprs))
    )


def _select_targets(mapping_df: DataFrame) -> DataFrame:
    return mapping_df.select(
        col("lookup_key").alias("idea_id"), col("lookup_value").alias("target")
    )


def get_latest_events(behavior_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the latest event per ``id`` in each group, breaking ties by highest funnel stage, then field values.

    The ordering covers every field, so the result can be merged with additional events in any order.
    """
    funnel_stage = array_position(lit(list(EVENT_TYPES)), col("event_type"))
    return dedupe_by_key(
        behavior_df,
        [*group_cols, "id"],
        ["log_time", funnel_stage, "ip", "idea_id", "agent"],
    )


def compute_funnel(events_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Compute distinct impressions at each funnel stage and the click rate (clicks per win) for each target."""
    enriched_df = with_targets(
        events_df.filter(col("id") != "").select("type", "id", "idea_id"), mapping_df
    )
    deduped_df = (
        enriched_df.fillna("", ["target"]).select("target", "type", "id").distinct()
    )
    stage_counts_df = crosstab(
        deduped_df, "target", "type", {stage: stage for stage in EVENT_TYPES}
    )
    return stage_counts_df.withColumn("click_rate", try_divide("n_click", "n_win"))
