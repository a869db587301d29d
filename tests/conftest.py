import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoptrail.config import JobConfig
from shoptrail.session import build_session
from shoptrail.sources.redis_store import RedisStore
from tests.awkward_shop import write_edge_case_tables
from tests.fake_redis import FakeRedis
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a daylight saving time zone; results must not depend on the zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("shoptrail tests", settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to one month of data for a mid-sized shop, enough to train the models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def configure(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable:
    """Return a factory that writes tables to a new directory and builds a JobConfig for them."""

    def build_config(tables: dict | None = None, **settings) -> JobConfig:
        data_dir = write_tables(tmp_path_factory.mktemp("tables"), tables or {})
        return JobConfig.standalone(spark, data_dir, **settings)

    return build_config


@pytest.fixture(params=["tables", "redis"])
def either_store(
    request: pytest.FixtureRequest, spark, tmp_path_factory, monkeypatch
) -> None:
    """Run a test against both output stores: Parquet tables and a fake Redis."""
    if request.param == "redis":
        redis_store = RedisStore(
            spark, partial(FakeRedis, str(tmp_path_factory.mktemp("redis")))
        )
        monkeypatch.setattr(JobConfig, "store", lambda self, spark: redis_store)


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable]:
    """Yield a setter for Spark configs, which are unset on teardown and must not already be set."""
    keys = []

    def set_option(key: str, value: object) -> None:
        keys.append(key)
        spark.conf.set(key, str(value))

    yield set_option
    for key in keys:
        spark.conf.unset(key)
