import os
from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.sql import SparkSession

from orderloom.operators.joins import BROADCAST_LIMIT_SETTING
from orderloom.session import build_session
from tests.messy import MessyShopGenerator
from tests.support import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "orderloom tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.log.level": "OFF",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-table query plans, uses a non-UTC time zone and disables ANSI mode."""
    session = spark.newSession()
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ansi.enabled": "false",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(samples: str) -> str:
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def larger_sample(samples: str) -> str:
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(
        tmp_path_factory.mktemp("messy"), **MessyShopGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_source(tmp_path) -> Callable[..., str]:
    """Return a factory that writes a new source folder from rows keyed by table name."""
    counter = count()
    return lambda **tables: write_source(tmp_path / f"source-{next(counter)}", **tables)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "warehouse")
