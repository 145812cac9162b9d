from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from aforo.schemas import CORE, STAGING
from aforo.session import open_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import NO_BROADCASTS, data_folder, settings

FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = open_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one with a midnight DST gap.
            "spark.sql.session.timeZone": "America/Santiago",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins so that every operator takes its large-table code path."""
    with settings(spark, NO_BROADCASTS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def location(spark: SparkSession, tmp_path: Path) -> Iterator[str]:
    """Yield a temporary warehouse path and drop the staging and core schemas on teardown."""
    yield str(tmp_path / "ware house")
    for schema in (STAGING, CORE):
        spark.sql(f"DROP DATABASE IF EXISTS {schema} CASCADE")
