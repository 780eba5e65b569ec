"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import hypothesis
import pytest
from pyspark.sql import SparkSession

from lauter.session import build_session

# Each example covers a list of values and triggers a Spark job, so keep the example count low.
hypothesis.settings.register_profile(
    "spark", max_examples=15, deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session in a time zone far from UTC, to catch time-zone-dependent code."""
    session = build_session(
        "lauter-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Honolulu",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]
