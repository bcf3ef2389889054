"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there rather than cached on executors, so losing an executor loses none.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallymill.columns import quoted
from tallymill.filesystem import TemporaryFolder
from tallymill.session import is_single_process

_run_folders: dict[str, TemporaryFolder] = {}
_step_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "step_folder", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path, valid until the application or enclosing ``short_lived_scratch`` block ends."""
    root = get_shared_root(spark)
    if root not in _run_folders:
        _run_folders[root] = TemporaryFolder(spark, root, "tallymill")
    folder = _step_folder.get() or _run_folders[root]
    return f"{folder.path}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside a ``with`` block on exit.

    Use this for steps that persist their results elsewhere, so that long-running jobs and streams do not fill the disk.
    """
    folder = TemporaryFolder(spark, get_shared_root(spark), "tallymill-step")
    token = _step_folder.set(folder)
    try:
        yield
    finally:
        _step_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so that it is computed only once.

    Downstream filters on the ``partition_by`` columns benefit from partition pruning.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    materialized = spark.read.schema(df.schema).parquet(path)
    return (
        materialized.select(*map(quoted, df.columns)) if partition_by else materialized
    )
