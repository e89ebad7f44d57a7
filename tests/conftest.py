from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from flowtrace.session import CHECKPOINT_DIR_CONF, build_session
from tests.support.messy import write_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        CHECKPOINT_DIR_CONF: str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny queries, too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample tables with about 26,000 ledger rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small, densely connected tables with every data quality issue that does not fail a refresh."""
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1, faulty=False)


@pytest.fixture(scope="session")
def faulty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Like ``messy_dir``, plus invalid bank ids and malformed log lines."""
    return write_messy_tables(tmp_path_factory.mktemp("faulty"), seed=2, faulty=True)
