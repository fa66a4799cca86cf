"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator, Mapping

import pytest
from pyspark.sql import SparkSession

from latchwork.plans.broadcast import BROADCAST_BYTES_SETTING
from latchwork.plans.hot_keys import SLICE_ROWS_SETTING
from latchwork.session import SESSION_SETTINGS
from latchwork.sources.keyed_table import BUCKET_BYTES_SETTING
from tests.support.awkward import awkward_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of realistic sample tables, with about ten thousand logins."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables with ties, nulls, NaN, boundary values and one hot user key."""
    return write_tables(tmp_path_factory.mktemp("awkward"), files=2, **awkward_tables())


@pytest.fixture(params=["sample", "awkward"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: Mapping[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable) -> None:
    """Force large-table code paths on small tables, in a time zone with a half-hour offset."""
    configure(
        {
            SLICE_ROWS_SETTING: "16",
            BROADCAST_BYTES_SETTING: "-1",
            BUCKET_BYTES_SETTING: "2000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )


@pytest.fixture
def few_partitions(configure: Callable) -> None:
    """Use two state store partitions per stream, for tests that run many small micro-batches."""
    configure({"spark.sql.shuffle.partitions": "2"})
