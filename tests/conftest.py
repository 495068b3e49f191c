from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from holdfast.operators.skew import ROWS_PER_TASK
from holdfast.session import build_session
from holdfast.sources.tables import Warehouse
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import session_settings

settings.register_profile(
    "spark",
    deadline=None,
    max_examples=5,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimising (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            # Use a non-UTC zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(tables_root) -> str:
    return str(tables_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(tables_root) -> str:
    return str(tables_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory) -> str:
    target_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tiny_dir, target_dir)
    return str(target_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def small_tasks(spark) -> Iterator[None]:
    """Lower the rows-per-task limit so small inputs trigger hot-key and large-group splitting."""
    with session_settings(spark, {ROWS_PER_TASK: "20"}):
        yield
