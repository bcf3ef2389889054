"""Tests for catalog tables, snapshot tables, databases and the scratch directory."""

import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit

from tallymill import filesystem, scratch
from tallymill.sources import catalog
from tests.helpers import get_physical_plan, rows, table

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


@pytest.fixture
def daily(spark) -> str:
    """Create a table with one row in each of the partitions '01' and '02' and return its name."""
    table_name = f"{catalog.create_scratch_database(spark)}.daily"
    catalog.create_table(spark, table_name, "a int, b string", ["dt"])
    catalog.write_table(
        table(spark, "dt string, b string, a int", [("01", "x", 1), ("02", "y", 2)]),
        table_name,
    )
    return table_name


def inject_failure(df):
    return df.filter(assert_true(col(df.columns[0]) < 0, "stopped on purpose").isNull())


def test_scans_prune_partitions(spark, daily):
    scan_df = catalog.scan_partitions(spark, daily, dt=("02", "10"))
    assert rows(scan_df) == [(2, "y", "02")]
    assert "Filter (" not in get_physical_plan(scan_df)
    filtered_df = spark.table(daily).filter(
        catalog.build_partition_filter([{"dt": "01", "b": "x"}, {"dt": "02", "b": "x"}])
    )
    assert rows(filtered_df) == [(1, "x", "01")]


def test_static_write_modifies_only_target_partition(spark, daily):
    new_df = table(spark, "b string, a int", [("z", 3)])
    catalog.write_static_partition(new_df, daily, {"dt": "02"})
    catalog.write_static_partition(new_df, daily, {"dt": "01"}, overwrite=False)
    catalog.write_static_partition(new_df, daily, {"dt": "it's {odd}"})
    assert rows(spark.table(daily)) == [
        (1, "x", "01"),
        (3, "z", "01"),
        (3, "z", "02"),
        (3, "z", "it's {odd}"),
    ]


def test_dynamic_write_preserves_other_partitions_and_session_config(spark, daily):
    original_mode = spark.conf.get(OVERWRITE_MODE)
    catalog.write_dynamic_partitions(
        table(spark, "dt string, a int, b string", [("02", 3, "z")]), daily, ["dt"]
    )
    assert rows(spark.table(daily)) == [(1, "x", "01"), (3, "z", "02")]
    assert spark.conf.get(OVERWRITE_MODE) == original_mode


def test_overwrite_preserves_other_partitions_with_native_spark_tables_and_writes(
    spark, daily
):
    new_df = table(spark, "a int, b string, dt string", [(3, "z", "02")])
    native_table = f"{daily}_foreign"
    spark.table(daily).write.partitionBy("dt").saveAsTable(native_table)
    catalog.write_dynamic_partitions(new_df, native_table, ["dt"])
    new_df.write.insertInto(daily, overwrite=True)
    assert (
        rows(spark.table(daily))
        == rows(spark.table(native_table))
        == [(1, "x", "01"), (3, "z", "02")]
    )


def test_replace_partitions_clears_partition_with_no_new_rows(spark, daily):
    new_df = table(spark, "a int, b string, dt string", [(3, "z", "03")])
    catalog.replace_partitions(new_df, daily, [{"dt": "02"}, {"dt": "03"}])
    assert rows(spark.table(daily)) == [(1, "x", "01"), (3, "z", "03")]


def test_writes_reject_mismatched_columns(spark, daily):
    with pytest.raises(ValueError, match="lacks the column.* b"):
        catalog.write_static_partition(
            table(spark, "a int", [(1,)]), daily, {"dt": "01"}
        )
    with pytest.raises(ValueError, match="lacks the column.* c"):
        catalog.write_table(spark.table(daily).withColumn("c", lit(1)), daily)


def test_materialize_writes_under_shared_root(spark):
    root = scratch.get_shared_root(spark).removeprefix("file:")
    assert all(
        root in path for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_scratch(spark):
        scoped_files = scratch.materialize(outer_df).inputFiles()
    assert scoped_files and not any(
        filesystem.exists(spark, path) for path in scoped_files
    )
    assert outer_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work"}, sparkContext=context
    )
    assert scratch.get_shared_root(configured_session) == "hdfs:///work"
