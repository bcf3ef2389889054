"""Reports on imported text files, whose lines are stored in the ``import_lines`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from tallymill.jobs import feeds
from tallymill.operators.reshape import pivot_table
from tallymill.operators.statistics import aggregate_many
from tallymill.plans.inputs import load_feed_lines
from tallymill.sources.text import parse_mapping


def lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the idea-to-target and candidate-to-party lookups, keeping the last line for each key."""
    return parse_mapping(
        load_feed_lines(spark, data_dir, "ideas", "parties"), "line_id", by="feed"
    )


def _load_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.with_tip_rate(
        feeds.TIPS_LAYOUT.parse(load_feed_lines(spark, data_dir, "tips"))
    )


def tip_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for tip rate, bill, tip and party size by sex and smoker status."""
    stats_by_column = {
        "rate": ["count", "mean", "std", "range"],
        "bill": ["mean"],
        "tip": ["max"],
        "size": ["sum"],
    }
    tips = (
        _load_tips(spark, data_dir)
        .dropna(subset=["sex", "smoker"])
        .withColumnRenamed("total_bill", "bill")
    )
    return aggregate_many(tips, ["sex", "smoker"], stats_by_column, size="n_rows")


def tip_pivot_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean tip rate and party size by sex and day, pivoted on smoker status with row and column margins."""
    labels = {"No": "no", "Yes": "yes"}
    tips = _load_tips(spark, data_dir).dropna(subset=["sex", "day", "size", "rate"])
    measures = {"rate": (avg, "rate"), "size": (avg, "size")}
    valid_tips = tips.filter(col("smoker").isin(*labels))
    return pivot_table(
        valid_tips, ["sex", "day"], "smoker", labels, measures, margins=True
    )
