"""Reports on food records, using only the latest document for each food."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, size, struct

from tallymill.functions.aggregates import arg_max
from tallymill.functions.text import slice_text
from tallymill.jobs import foods
from tallymill.operators.quantiles import quantiles
from tallymill.operators.reshape import unstack
from tallymill.operators.skew import repartition_small_scan
from tallymill.scratch import materialize, scratch_path
from tallymill.sources.tables import load_table, save_table

log = logging.getLogger(__name__)

KEY_NUTRIENTS = {"Protein": "protein", "Fat": "fat", "Water": "water", "Zinc": "zinc"}


def _load_food_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return foods.decode_docs(
        repartition_small_scan(load_table(spark, data_dir, "food_docs"), "doc_no")
    )


def _load_nutrient_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return foods.extract_nutrient_entries(_load_food_docs(spark, data_dir))


def food_nutrient_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct nutrient entries with their food details, logging the rejected and duplicate counts."""
    decoded_docs = materialize(_load_food_docs(spark, data_dir))
    entries = materialize(foods.extract_nutrient_entries(decoded_docs))
    log.info(
        "Loaded food records: %s",
        foods.build_load_audit(decoded_docs, entries).first().asDict(),
    )
    return entries.drop("doc_no", "copies")


def food_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input documents, rejected documents and dropped duplicate entries."""
    decoded_docs = materialize(_load_food_docs(spark, data_dir))
    return foods.build_load_audit(
        decoded_docs, foods.extract_nutrient_entries(decoded_docs)
    )


def nutrient_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median amount of each nutrient per food group, ignoring units."""
    keys = ["nutrient", "fgroup"]
    valid_entries = _load_nutrient_entries(spark, data_dir).dropna(subset=keys)
    return quantiles(
        valid_entries, keys, "value", {"median_value": 0.5}, count="n_values"
    )


def richest_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the food with the highest amount of each nutrient, breaking ties by earliest document."""
    keys = ["nutgroup", "nutrient"]
    food = struct("value", "id", slice_text("food", 0, 50).alias("food"))
    valid_entries = _load_nutrient_entries(spark, data_dir).dropna(
        subset=[*keys, "value"]
    )
    return (
        valid_entries.groupBy(*keys)
        .agg(arg_max(food, "value", "doc_no").alias("best"))
        .select(*keys, "best.*")
    )


def nutrient_wide_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot to one row per food with a column for each of ``KEY_NUTRIENTS``.

    Foods with conflicting entries for any of these nutrients are excluded. The conflicting (id, nutrient)
    pairs are written to the ``nutrient_conflicts`` table for manual correction.
    """
    wide_df = materialize(
        unstack(
            _load_nutrient_entries(spark, data_dir),
            "id",
            "nutrient",
            KEY_NUTRIENTS,
            "value",
            "clashes",
        )
    )
    conflicts = wide_df.select("id", explode("clashes").alias("nutrient"))
    save_table(
        conflicts, output_dir or scratch_path(spark, "output"), "nutrient_conflicts"
    )
    return wide_df.filter(size("clashes") == 0).drop("clashes")
