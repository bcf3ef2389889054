"""Reports on daily outlet sales and electricity. Corrections count as separate rows unless a report merges them."""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, isnull, least, lit, trunc

from tallymill.columns import alias_columns
from tallymill.functions import numbers
from tallymill.functions.aggregates import arg_max, arg_min
from tallymill.functions.numbers import finite_or_null, is_finite
from tallymill.functions.recode import replace_values
from tallymill.jobs import outlets
from tallymill.jobs.outlets import DAY_KEYS, MEASURES
from tallymill.operators.binning import compute_bin_stats, compute_equal_width_edges
from tallymill.operators.callbacks import apply_groups
from tallymill.operators.cleaning import fill_mean, fit_scalers
from tallymill.operators.joins import combine_first, reindex
from tallymill.operators.sets import dedupe_by_key, get_latest_non_null
from tallymill.operators.statistics import aggregate_numeric, correlate_with
from tallymill.scratch import scratch_path
from tallymill.sources.axes import grid
from tallymill.sources.tables import load_table, save_table


def _load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "outlet_days")


def _load_finite_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_reports(spark, data_dir).withColumns(
        {name: finite_or_null(name) for name in MEASURES}
    )


def _load_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlets.clean_measures(_load_reports(spark, data_dir))


def sales_gap_interpolation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interpolate missing and out-of-range daily sales and save the result as the ``clean_sales`` table."""
    cleaned = outlets.clean_sales(_load_reports(spark, data_dir))
    return save_table(
        cleaned, output_dir or scratch_path(spark, "output"), "clean_sales"
    )


def outlet_calendar(
    spark: SparkSession,
    data_dir: str,
    first: str = "2015-01-01",
    last: str = "2015-04-10",
) -> DataFrame:
    """Join each outlet's sales to a date spine so that days without a report are included."""
    return outlets.build_sales_calendar(
        _load_reports(spark, data_dir),
        date.fromisoformat(first),
        date.fromisoformat(last),
    )


def outlet_report_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections into one report per outlet and day, keeping the latest non-null value of each column."""
    reports = _load_reports(spark, data_dir).withColumns(
        {name: numbers.nan_to_null(name) for name in MEASURES}
    )
    return get_latest_non_null(reports, DAY_KEYS, "report_id", count="n_reports")


def outlet_first_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first report per outlet and day, filling only its missing values from the latest correction."""
    reports = _load_finite_reports(spark, data_dir)
    first_reports, last_reports = (
        dedupe_by_key(reports, DAY_KEYS, "report_id", keep)
        for keep in ("first", "last")
    )
    return combine_first(first_reports, last_reports, DAY_KEYS)


def outlet_extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates of each outlet's highest and lowest valid sales, breaking ties by earliest date."""
    sales = outlets.get_latest_sales(_load_reports(spark, data_dir))
    return (
        sales.where(col("sold").between(*outlets.VALID_SALES_RANGE))
        .groupBy("outlet_id")
        .agg(
            arg_max("report_date", "sold", "report_date").alias("best_date"),
            F.max("sold").alias("best_sold"),
            arg_min("report_date", "sold", "report_date").alias("worst_date"),
            F.min("sold").alias("worst_sold"),
        )
    )


def district_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, sample variance and population standard deviation of each measure per district.

    Meter sentinel values and out-of-range sales are not valid measurements, so they are excluded here
    and in the next three reports.
    """
    reports = _load_clean_reports(spark, data_dir).drop("report_id", "outlet_id")
    return aggregate_numeric(reports, "district", ["mean", "var", "std_pop"])


def district_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each electricity measure and sales, per district and month."""
    group_keys = ["district", trunc("report_date", "month").alias("month")]
    return correlate_with(
        _load_clean_reports(spark, data_dir),
        group_keys,
        ["energy_in", "energy_out"],
        "sold",
    )


def sales_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features per report: math transforms of sales in thousands, and the mean meter reading."""
    features = numbers.math_columns(col("sold") / 1000)
    return _load_clean_reports(spark, data_dir).select(
        "report_id",
        *[column.alias(f"sold_{name}") for name, column in features.items()],
        numbers.row_mean(["energy_in", "energy_out"]).alias("energy_mean"),
    )


def sales_energy_grid(
    spark: SparkSession, data_dir: str, step: int = 250, points: int = 21
) -> DataFrame:
    """Build a 2D histogram of sales and supplied electricity, snapping reports to the nearest uniform grid point."""
    axes = ["sold", "energy_in"]
    axis_max = step * (points - 1)
    grid_coords = {
        name: greatest(least(F.round(col(name) / step) * step, lit(axis_max)), lit(0))
        for name in axes
    }
    reports = _load_clean_reports(spark, data_dir).dropna(subset=axes)
    counts = reports.groupBy(*alias_columns(grid_coords)).agg(
        count("*").alias("n_reports")
    )
    return reindex(
        counts, grid(spark, dict.fromkeys(axes, (0, axis_max, points))), axes
    ).fillna(0)


def reading_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace meter sentinel values, then impute missing readings separately with the district and overall means."""
    reading = replace_values(finite_or_null("energy_in"), outlets.METER_SENTINELS)
    readings = _load_reports(spark, data_dir).select(
        "report_id", "district", reading.alias("reading")
    )
    imputed = fill_mean(readings, "reading", name="filled_overall")
    imputed = fill_mean(imputed, "reading", by="district", name="filled_by_district")
    is_missing = isnull("reading").alias("is_missing")
    return imputed.select(
        "report_id", "reading", is_missing, "filled_by_district", "filled_overall"
    )


def column_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply min-max, z-score and decimal scaling to each measure."""
    reports = _load_reports(spark, data_dir)
    scaled = {}
    for scaler in fit_scalers(reports, MEASURES):
        scaled[f"{scaler.column}_minmax"] = scaler.minmax()
        scaled[f"{scaler.column}_zscore"] = scaler.zscore()
        scaled[f"{scaler.column}_decimal"] = scaler.decimal()
    return reports.select("report_id", *alias_columns(scaled))


def outlier_capping(
    spark: SparkSession, data_dir: str, limit: float = 3.0
) -> DataFrame:
    """Flag reports where any measure's absolute z-score exceeds ``limit``, and clip the z-scores to that limit."""
    reports = _load_reports(spark, data_dir)
    z_scores = {
        f"{scaler.column}_score": scaler.zscore()
        for scaler in fit_scalers(reports, MEASURES)
    }
    capped = {
        name: numbers.clip_values(score, limit) for name, score in z_scores.items()
    }
    is_outlier = numbers.any_abs_exceeds(list(z_scores.values()), limit).alias(
        "is_outlier"
    )
    return reports.select("report_id", is_outlier, *alias_columns(capped))


def equal_width_bucket_stats(
    spark: SparkSession, data_dir: str, bins: int = 4
) -> DataFrame:
    """Compute electricity usage statistics per equal-width sales bin, including empty bins."""
    reports = _load_reports(spark, data_dir)
    energy = finite_or_null("energy_in")
    aggregates = {
        "energy_count": count(energy),
        "energy_min": F.min(energy),
        "energy_max": F.max(energy),
        "energy_mean": avg(energy),
    }
    stats = compute_bin_stats(
        reports, "sold", compute_equal_width_edges(reports, "sold", bins), aggregates
    )
    return stats.fillna(0, ["energy_count"])


def custom_group_callbacks(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Compute each outlet's top ``n`` sales days, sales range and energy-weighted mean sales with pandas callbacks."""
    reports = (
        _load_reports(spark, data_dir)
        .where(is_finite("sold"))
        .select("outlet_id", "report_id", "sold", "energy_in")
    )
    schema = "outlet_id long, rank int, report_id long, sold double"
    summaries = {
        "sold_range": (_sales_range, "double"),
        "weighted_sold": (_weighted_mean_sales, "double"),
    }
    return apply_groups(
        reports, "outlet_id", _top_sales_days, schema, n=n, summaries=summaries
    )


def _argsort_sales_desc(days: pd.DataFrame) -> np.ndarray:
    return np.lexsort((days["report_id"].to_numpy(), -days["sold"].to_numpy()))


def _top_sales_days(days: pd.DataFrame, n: int) -> pd.DataFrame:
    top_indices = _argsort_sales_desc(days)[:n]
    columns = {
        name: days[name].to_numpy()[top_indices]
        for name in ("outlet_id", "report_id", "sold")
    }
    return pd.DataFrame(columns | {"rank": np.arange(1, len(top_indices) + 1)})


def _sales_range(days: pd.DataFrame) -> float:
    return np.ptp(days["sold"].to_numpy())


def _weighted_mean_sales(days: pd.DataFrame) -> float | None:
    energy = days["energy_in"].to_numpy()
    valid_mask = np.isfinite(energy) & (energy > 0)
    return (
        np.average(days["sold"].to_numpy()[valid_mask], weights=energy[valid_mask])
        if valid_mask.any()
        else None
    )
