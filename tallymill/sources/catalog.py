"""Partitioned catalog tables. Writes overwrite whole partitions, so jobs are idempotent."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymill.columns import quoted, require_columns
from tallymill.operators.sets import union_all
from tallymill.scratch import materialize, scratch_path, short_lived_scratch
from tallymill.session import session_setting

Partition = Mapping[str, str]

# Needed for externally created tables. ``insertInto`` ignores the writer option of the same name.
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    if location is None:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [name])
    else:
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?", [name, location]
        )


def create_scratch_database(spark: SparkSession) -> str:
    """Create a database for temporary tables in the application's scratch directory and return its name."""
    location = scratch_path(spark, "database")
    name = "scratch_" + location.rpartition("-")[2]
    create_database(spark, name, location)
    return name


def create_table(
    spark: SparkSession,
    name: str,
    schema: str,
    partition_by: Sequence[str] = (),
    location: str | None = None,
) -> None:
    """Create a Parquet table with string partition columns if it does not exist.

    Dynamic partition overwrite is set as a table option, so overwrites preserve partitions with no incoming rows
    regardless of the writer's session config.
    """
    partition_ddl = ", ".join(f"{quoted(key)} string" for key in partition_by)
    partitioning = (
        f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({partition_ddl})"
        if partition_ddl
        else ""
    )
    statement = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({schema}) USING parquet {partitioning}"
    if location is None:
        spark.sql(statement, [name])
    else:
        spark.sql(f"{statement} LOCATION ?", [name, location])


def scan_partitions(
    spark: SparkSession, table: str, **bounds: str | tuple[str, str]
) -> DataFrame:
    """Read only the partitions whose keys equal a value or fall in an inclusive range, compared as strings."""
    df = spark.table(table)
    require_columns(df, bounds, table)
    for key, bound in bounds.items():
        df = df.filter(
            col(key) == bound if isinstance(bound, str) else col(key).between(*bound)
        )
    return df


def build_partition_filter(partitions: Sequence[Partition]) -> Column:
    """Build a predicate matching exactly the given partitions that supports catalog and file partition pruning."""
    if not partitions:
        return lit(False)
    key, *subpartition_keys = partitions[0]
    if not subpartition_keys:
        return col(key).isin([partition[key] for partition in partitions])
    subpartitions: dict[str, list[Partition]] = {}
    for partition in partitions:
        subpartitions.setdefault(partition[key], []).append(
            {name: partition[name] for name in subpartition_keys}
        )
    return reduce(
        operator.or_,
        [
            (col(key) == value) & build_partition_filter(specs)
            for value, specs in subpartitions.items()
        ],
    )


def union_tables(
    spark: SparkSession,
    inputs: Iterable[tuple[str, Column, Callable[[DataFrame], DataFrame]]],
) -> DataFrame:
    """Union inputs given as (table, predicate, transform) tuples; a table may appear more than once."""
    return union_all(
        transform(spark.table(table).filter(predicate))
        for table, predicate, transform in inputs
    )


def write_table(df: DataFrame, table: str, *, overwrite: bool = False) -> None:
    """Append to a table, or overwrite an unpartitioned one, matching columns by name."""
    _align_to_table_schema(df, table).write.insertInto(table, overwrite)


def write_static_partition(
    df: DataFrame, table: str, partition: Partition, *, overwrite: bool = True
) -> None:
    """Overwrite or append to a single partition. Overwriting with an empty DataFrame truncates it."""
    insert_mode = "OVERWRITE" if overwrite else "INTO"
    clause, params = _partition_clauses([partition])
    statement = f"INSERT {insert_mode} IDENTIFIER(:name) {clause} BY NAME SELECT * FROM {{rows}}"
    data_columns = [
        name for name in df.sparkSession.table(table).columns if name not in partition
    ]
    require_columns(df, data_columns, f"the data for {table}")
    df.sparkSession.sql(statement, {"name": table, **params}, rows=df)


def write_dynamic_partitions(
    df: DataFrame, table: str, partition_keys: Sequence[str]
) -> None:
    """Overwrite the partitions present in ``df`` and leave all others unchanged."""
    with session_setting(
        df.sparkSession, _OVERWRITE_MODE, "dynamic"
    ), preserve_write_parallelism(df.sparkSession):
        rebalance_for_write(
            _align_to_table_schema(df, table), partition_keys
        ).write.insertInto(table, overwrite=True)


def write_fanout(df: DataFrame, tables: Sequence[str], partition: Partition) -> None:
    """Materialize ``df`` once and write it to the same partition of several tables."""
    with short_lived_scratch(df.sparkSession):
        staged_df = materialize(df)
        _run_concurrently(
            df.sparkSession,
            [
                partial(write_static_partition, staged_df, table, partition)
                for table in tables
            ],
        )


def replace_partitions(
    df: DataFrame,
    table: str,
    partitions: Sequence[Partition],
    extra_keys: Sequence[str] = (),
) -> None:
    """Replace the contents of ``partitions`` with ``df``. Every row of ``df`` must belong to one of them.

    ``extra_keys`` are additional partition keys, all of whose values are replaced. Unlike a plain dynamic overwrite,
    this also truncates partitions with no incoming rows, detected by their old files remaining after the write.
    """
    if not partitions:
        return
    spark = df.sparkSession
    keys = [*partitions[0], *extra_keys]
    predicate = build_partition_filter(partitions)
    old_files = set(spark.table(table).filter(predicate).inputFiles())
    write_dynamic_partitions(df, table, keys)
    if old_files and (
        stale_files := old_files.intersection(
            spark.table(table).filter(predicate).inputFiles()
        )
    ):
        is_stale = col("_metadata.file_name").isin(
            {path.rpartition("/")[2] for path in stale_files}
        )
        for partition in (
            spark.table(table)
            .filter(predicate & is_stale)
            .select(*keys)
            .distinct()
            .collect()
        ):
            write_static_partition(df.drop(*keys).limit(0), table, partition.asDict())


class RoutedTables:
    """Tables that share a schema and are populated by a single write, one table per value of the ``route`` column.

    All rows are written to the parent table ``name``, partitioned by ``route`` and then by ``keys``. Each of ``tables``
    points at its route's partition directory, so rows are stored once. Unmapped routes appear only in the parent table.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: str,
        route: str,
        keys: Sequence[str],
        tables: Mapping[str, str],
    ):
        self.spark = spark
        self.name = name
        self.route = route
        self.tables = tables
        database, _, table_dir = name.rpartition(".")
        location = f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri}/{table_dir}"
        create_table(spark, name, schema, [route, *keys], location)
        for value, table in tables.items():
            create_table(spark, table, schema, keys, f"{location}/{route}={value}")

    def replace(self, df: DataFrame, partitions: Sequence[Partition]) -> None:
        """Overwrite the given partitions in all tables with a single shuffle and write."""
        if not partitions:
            return
        replace_partitions(df, self.name, partitions, [self.route])
        clauses, params = _partition_clauses(partitions)
        add_partitions = partial(
            self.spark.sql, f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {clauses}"
        )
        _run_concurrently(
            self.spark,
            [
                partial(add_partitions, {"name": table, **params})
                for table in self.tables.values()
            ],
        )


def rebalance_for_write(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Rebalance rows so that the write produces few, evenly sized files per partition.

    AQE coalesces small partitions and splits skewed ones based on their runtime sizes.
    """
    return df.hint("rebalance", *partition_keys)


def preserve_write_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Stop AQE from coalescing a small :func:`rebalance_for_write` write into one task; its cost is mostly per file."""
    return session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k"
    )


def _partition_clauses(partitions: Sequence[Partition]) -> tuple[str, dict[str, str]]:
    """Build PARTITION clauses with named parameters, since Spark 4.1 misbinds more than four positional ones."""
    clauses, params = [], {}
    for partition_index, partition in enumerate(partitions):
        markers = {
            key: f"value_{partition_index}_{key_index}"
            for key_index, key in enumerate(partition)
        }
        clauses.append(
            "PARTITION ("
            + ", ".join(f"{quoted(key)} = :{marker}" for key, marker in markers.items())
            + ")"
        )
        params |= {marker: partition[key] for key, marker in markers.items()}
    return " ".join(clauses), params


def _align_to_table_schema(df: DataFrame, table: str) -> DataFrame:
    """Reorder columns to match the table, since ``insertInto`` is positional. Raise on missing or extra columns."""
    target_df = df.sparkSession.table(table)
    require_columns(target_df, df.columns, table)
    require_columns(df, target_df.columns, f"the data for {table}")
    return df.select(*target_df.columns)


def _run_concurrently(
    spark: SparkSession, writes: Sequence[Callable[[], None]]
) -> None:
    with ThreadPoolExecutor(len(writes)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]:
            future.result()
