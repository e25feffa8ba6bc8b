import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from crewmart.session import build_session
from crewmart.sources.warehouse import Warehouse
from tests.hostile_tables import write_adversarial_tables
from tests.support import LARGE_DATA_SETTINGS, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Map each test dataset name to its directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        **{name: str(data_dir / name) for name in ("sf0.001", "sf0.01", "sf0.1")},
        "hostile": write_adversarial_tables(tmp_path_factory.mktemp("hostile")),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["sf0.01", "hostile"])
def folder(request, folders) -> str:
    return folders[request.param]


@pytest.fixture(params=["small", "large"])
def either_size(request, spark) -> Iterator[None]:
    """Run a test with the default settings, then with settings that force the large-data code paths."""
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "large" else {}):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
