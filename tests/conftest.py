"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from collections.abc import Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallymill.operators.joins import BROADCAST_BYTES_SETTING
from tallymill.operators.skew import MIN_HOT_ROWS_SETTING
from tallymill.session import build_session, session_setting
from tests.damage import write_corrupted_copy

pytest.register_assert_rewrite("tests.helpers")

# Disable broadcast joins and shuffle partition coalescing, and lower the hot key threshold.
LARGE_DATA_CONF = {
    BROADCAST_BYTES_SETTING: "-1",
    MIN_HOT_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in an unusual time zone, since results must not depend on the session time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
    }
    session = build_session("tallymill tests", "local[*]", conf)
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_data_dir(data_root: Path, tiny_data_dir: str) -> str:
    """Return the path of the dataset with extra nulls and duplicates, falling back to the smallest dataset."""
    return str(data_root / "odd") if (data_root / "odd").is_dir() else tiny_data_dir


@pytest.fixture(scope="session")
def damaged_data_dir(
    odd_data_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_corrupted_copy(
        odd_data_dir, tmp_path_factory.mktemp("damaged"), seed=1
    )


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the code paths used for large data."""
    with ExitStack() as stack:
        for key, value in LARGE_DATA_CONF.items():
            stack.enter_context(session_setting(spark, key, value))
        yield


@pytest.fixture(params=["small", "as_if_large"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
