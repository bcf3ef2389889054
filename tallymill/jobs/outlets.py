"""Daily sales and electricity reports for catering outlets."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from tallymill.functions.numbers import (
    finite_or_null,
    null_if_out_of_range,
    positive_or_null,
)
from tallymill.operators.interpolation import interpolate_lagrange
from tallymill.operators.joins import reindex
from tallymill.operators.series import DailySeries
from tallymill.operators.sets import dedupe_by_key
from tallymill.sources.axes import with_calendar
from tallymill.sources.snapshots import SnapshotTable

DAY_KEYS = ("outlet_id", "report_date")
MEASURES = ("sold", "energy_in", "energy_out")

# Daily sales outside this range are treated as data entry errors.
VALID_SALES_RANGE = (400, 5000)

# Sentinel values that meters report instead of a reading, mapped to the values they represent.
METER_SENTINELS = {-999.0: None, -1000.0: 0.0}

BY_OUTLET = DailySeries(by=["outlet_id"], order=["report_date"])


def clean_measures(reports: DataFrame) -> DataFrame:
    """Replace out-of-range sales, meter sentinels and non-finite values with null."""
    readings = {
        name: when(~col(name).isin(*METER_SENTINELS), finite_or_null(name))
        for name in ("energy_in", "energy_out")
    }
    return reports.withColumns(
        readings | {"sold": null_if_out_of_range("sold", *VALID_SALES_RANGE)}
    )


def get_latest_sales(reports: DataFrame) -> DataFrame:
    """Return ``sold`` from the latest report for each outlet and day."""
    return dedupe_by_key(reports, DAY_KEYS, "report_id").select(*DAY_KEYS, "sold")


def clean_sales(
    reports: DataFrame, valid_range: tuple[float, float] = VALID_SALES_RANGE
) -> DataFrame:
    """Impute missing and out-of-range daily sales by Lagrange interpolation from neighbouring reported days."""
    sales = get_latest_sales(reports).withColumn(
        "sold", null_if_out_of_range("sold", *valid_range)
    )
    return interpolate_lagrange(sales, BY_OUTLET, "sold")


def build_sales_calendar(
    reports: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Reindex each outlet's sales to every day in the inclusive date range; ``reported`` is false for missing days."""
    date_spine = with_calendar(
        reports.select("outlet_id").distinct(),
        start_date,
        end_date,
        "report_date",
        "day_no",
    )
    in_range = reports.filter(col("report_date").between(start_date, end_date))
    reindexed = reindex(
        get_latest_sales(in_range).withColumn("reported", lit(True)),
        date_spine,
        DAY_KEYS,
    )
    return reindexed.select(
        *DAY_KEYS,
        "day_no",
        isnotnull("reported").alias("reported"),
        finite_or_null("sold").alias("sold")
    )


def with_loss_rate(reports: DataFrame) -> DataFrame:
    """Add ``loss_rate``, the fraction of supplied electricity that was lost; null unless both readings are valid."""
    supplied = positive_or_null("energy_in")
    delivered = finite_or_null("energy_out")
    return reports.withColumn(
        "loss_rate", when(delivered >= 0, (supplied - delivered) / supplied)
    )


def backfill_loss_rate(table: SnapshotTable) -> None:
    """Backfill ``loss_rate`` on stored reports. The rewrite is idempotent and loses no data if interrupted."""
    table.replace(with_loss_rate(table.read()))
