from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tallyport.session import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    build_session,
    clone_session,
)
from tests.awkward import write_warehouse

# Keep max_examples low: each example covers a batch of values and triggers a Spark job.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Return a session with low size thresholds, so small inputs exercise the large-data code paths."""
    overrides = {
        BROADCAST_BYTES: "0",
        ROWS_PER_TASK: "7",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return clone_session(spark, overrides)


@pytest.fixture(params=["spark", "cramped"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_warehouse(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Path:
    return write_warehouse(tmp_path_factory.mktemp("warehouse"), seed=2)
