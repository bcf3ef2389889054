"""Tests for the food reports, using synthetic records with a range of data quality issues."""

import json

import pytest

from tallymill.plans import foods
from tests.helpers import read_records, rows, write_table


def entry(name: str, value, units: str = "g") -> dict:
    return {"description": name, "group": "Bulk", "units": units, "value": value}


RECORDS = [
    {"id": 1, "description": "superseded", "nutrients": [entry("Fat", 99)]},
    {
        "id": 2,
        "description": "é" * 60,
        "group": "G",
        "nutrients": [entry("Fat", 4), entry("Fat", 4.0)],
    },
    {
        "id": 1,
        "description": "tie",
        "group": "G",
        "nutrients": [entry("Fat", 4), entry("Zinc", "trace")],
    },
    {
        "id": 3,
        "group": "G",
        "nutrients": [entry("Fat", 1), entry("Fat", 1, "mg")],
        "lab": {"batch": 1},
    },
    {"id": 4, "nutrients": []},
    {"id": 5, "nutrients": "lost"},
    {"id": "6"},
    {"id": None},
]


@pytest.fixture
def food_dir(spark, tmp_path) -> str:
    docs = [json.dumps(record, indent=1) for record in RECORDS] + [
        '{"id": 7, "nutr',
        "",
    ]
    return write_table(
        tmp_path, "food_docs", "doc_no long, doc string", enumerate(docs)
    )


def test_load_flattens_and_deduplicates_nutrients_and_audits_dropped_records(
    spark, food_dir
):
    assert rows(
        foods.food_nutrient_load(spark, food_dir), "id", "nutrient", "value"
    ) == [
        (1, "Fat", 4),
        (1, "Zinc", None),
        (2, "Fat", 4),
        (3, "Fat", 1),
        (3, "Fat", 1),
        (4, None, None),
        (5, None, None),
    ]
    assert rows(foods.food_load_audit(spark, food_dir)) == [(10, 4, 1)]


def test_computes_group_medians_and_top_food_per_nutrient(spark, food_dir):
    assert rows(foods.nutrient_group_medians(spark, food_dir)) == [
        ("Fat", "G", 4, 2.5),
        ("Zinc", "G", 0, None),
    ]
    assert rows(foods.richest_foods(spark, food_dir)) == [
        ("Bulk", "Fat", 4, 2, "é" * 50)
    ]


def test_wide_table_drops_and_reports_rows_with_conflicting_values(spark, food_dir):
    wide_df = foods.nutrient_wide_table(spark, food_dir, output_dir=food_dir)
    assert rows(wide_df, "id", "fat") == [(1, 4), (2, 4), (4, None), (5, None)]
    assert read_records(food_dir, "nutrient_conflicts") == [
        {"id": 3, "nutrient": "fat"}
    ]
