"""Food records: nested JSON documents, each with an array of nutrient entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    nullifzero,
    transform,
    try_variant_get,
    zeroifnull,
)

from tallymill.columns import bind, with_column_evaluated_once
from tallymill.functions.json import json_number, parse_json
from tallymill.operators.joins import attach_group_stats, cogroup_metrics
from tallymill.operators.reshape import flatten_records
from tallymill.operators.sets import dedupe_by_key
from tallymill.scratch import materialize

_FOOD_TYPE = "struct<id bigint, description string, manufacturer string, group string, nutrients {}>"
_ENTRIES_TYPE = (
    "array<struct<value {}, units string, description string, group string>>"
)

FOOD_COLUMNS = ("doc_no", "id", "food", "fgroup", "manufacturer")


def decode_docs(docs: DataFrame) -> DataFrame:
    """Parse each document into one row; ``id`` is null unless the document is a JSON object with an integer id.

    Nearly all documents match the nested schema. Only the rest use the slower variant-based fallback,
    which recovers the valid parts of a malformed nutrient array.
    """
    typed = parse_json("doc", _FOOD_TYPE.format(_ENTRIES_TYPE.format("double")))
    fallback = bind(
        parse_json("doc", _FOOD_TYPE.format("variant")), _coerce_nutrient_entries
    )
    return with_column_evaluated_once(docs, "record", coalesce(typed, fallback)).select(
        "doc_no",
        "record.id",
        col("record.description").alias("food"),
        col("record.group").alias("fgroup"),
        "record.manufacturer",
        "record.nutrients",
    )


def _coerce_nutrient_entries(record: Column) -> Column:
    """Cast ``nutrients`` to a typed array, or null if it is not an array. Non-numeric values become null."""
    entries = try_variant_get(record["nutrients"], "$", _ENTRIES_TYPE.format("variant"))
    typed_entries = transform(
        entries, lambda entry: entry.withField("value", json_number(entry["value"]))
    )
    return record.withField("nutrients", typed_entries)


def extract_nutrient_entries(decoded: DataFrame) -> DataFrame:
    """Return the distinct nutrient entries of each food's latest document, with their counts in ``copies``.

    A food without entries yields one row with null nutrient fields. Documents are deduplicated before
    flattening, and both steps share a single shuffle on food id.
    """
    foods = dedupe_by_key(decoded.filter(isnotnull("id")), "id", "doc_no")
    return (
        flatten_records(foods, "nutrients", FOOD_COLUMNS, outer=True)
        .withColumnsRenamed({"description": "nutrient", "group": "nutgroup"})
        .groupBy(*FOOD_COLUMNS, "nutrient", "nutgroup", "units", "value")
        .agg(count("*").alias("copies"))
    )


def build_load_audit(decoded: DataFrame, entries: DataFrame) -> DataFrame:
    """Return a single row with counts of documents, rejected documents and dropped duplicate entries."""
    doc_metrics = {"n_docs": lit(1), "n_rejected_docs": isnull("id").cast("int")}
    entry_metrics = {"n_duplicate_entries": col("copies") - 1}
    return cogroup_metrics([(decoded, doc_metrics), (entries, entry_metrics)], [])


def build_catalog_entries(records: DataFrame) -> DataFrame:
    """Build one catalogue row per schema-inferred record, with its array lengths and food group size.

    Fields missing from the schema are null. Array fields that are missing or are not arrays have length 0.
    """
    dtypes = dict(records.dtypes)

    def column_or_null(name: str, data_type: str = "string") -> Column:
        return (col(name) if name in dtypes else lit(None)).try_cast(data_type)

    def array_length(name: str) -> Column:
        is_array = dtypes.get(name, "").startswith("array")
        return zeroifnull(
            array_size(name) if is_array else json_array_length(column_or_null(name))
        )

    entries = records.select(
        column_or_null("id", "bigint").alias("id"),
        column_or_null("description").alias("food"),
        column_or_null("group").alias("fgroup"),
        column_or_null("manufacturer").alias("manufacturer"),
        array_length("portions").alias("n_portions"),
        array_length("nutrients").alias("n_nutrients"),
    )
    return attach_group_stats(
        materialize(entries), "fgroup", {"group_size": nullifzero(count("fgroup"))}
    )
