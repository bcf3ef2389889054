"""Tests that every report with a reference SQL query matches DuckDB's result for that query."""

import importlib
import importlib.util
import re

import pytest

from tallymill.plans.registry import REPORTS
from tests.helpers import assert_matches_sql, get_physical_plan


def get_reference_sql(report_name: str) -> str | None:
    module_name = f"{REPORTS[report_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), report_name.upper(), None)


REPORTS_WITH_SQL = [name for name in REPORTS if get_reference_sql(name)]

REPORTS_WITH_PYTHON_TASKS = {
    "custom_row_mappers",
    "custom_group_callbacks",
    "gram_matrix",
}


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql(spark, data_dir, name):
    df = REPORTS[name](spark, data_dir)
    assert_matches_sql(df, data_dir, get_reference_sql(name))
    assert bool(re.search("EvalPython|InArrow|InPandas", get_physical_plan(df))) == (
        name in REPORTS_WITH_PYTHON_TASKS
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_on_corrupt_rows_using_large_data_code_paths(
    spark, damaged_data_dir, name
):
    df = REPORTS[name](spark, damaged_data_dir)
    assert_matches_sql(df, damaged_data_dir, get_reference_sql(name))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(df),
    )
