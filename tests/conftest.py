"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cardmill.operators.blocks import MIN_BLOCK_ROWS_SETTING
from cardmill.session import build_session, temporary_settings
from tests.support.hostile import generate_adversarial_tables
from tests.support.rows import read_export, write_export

# Force small tables through the large-data code paths: split keys into blocks and disable automatic broadcast joins.
LARGE_DATA_SETTINGS = {
    MIN_BLOCK_ROWS_SETTING: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class Export:
    """An export directory whose rows are lazily loaded into memory."""

    def __init__(self, folder: Path | str):
        self.folder = str(folder)

    @cached_property
    def tables(self) -> dict[str, list[dict]]:
        return read_export(self.folder)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a time zone with daylight saving time to expose results that depend on the session time zone.
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ui.retainedExecutions": "1",
    }
    session = build_session("cardmill-tests", "local[*]", overrides)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> Export:
    return Export(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir: Path) -> Export:
    return Export(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def hostile(tmp_path_factory: pytest.TempPathFactory) -> Export:
    return Export(
        write_export(
            tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=1)
        )
    )


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["sample", "hostile"])
def export(request: pytest.FixtureRequest) -> Export:
    """Parametrize over the sample tables (default settings) and the adversarial tables (large-data settings)."""
    if request.param == "hostile":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(request.param)
