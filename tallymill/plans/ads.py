"""Reports on the raw lines of the advertising log."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import ad_events
from tallymill.jobs.ad_events import SLOT_KEYS
from tallymill.jobs.ad_warehouse import AdWarehouse
from tallymill.plans.inputs import load_feed_mapping
from tallymill.sources.catalog import create_scratch_database
from tallymill.sources.tables import load_table


def _load_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "report_lines")


def report_route_audit(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Build the audit table that counts every line in each time slot as routed, unknown, malformed or blank."""
    warehouse = AdWarehouse(spark, database or create_scratch_database(spark))
    warehouse.audit(_load_report_lines(spark, data_dir))
    return spark.table(warehouse.audit_table).select(
        *SLOT_KEYS, "route", "type", "n_lines"
    )


def target_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the impressions that reached each funnel step, from win to install, per campaign target."""
    events = ad_events.parse_events(_load_report_lines(spark, data_dir))
    return ad_events.compute_funnel(events, load_feed_mapping(spark, data_dir, "ideas"))
