from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ebbline.operators.blocks import Blocks
from ebbline.session import build_session
from tests.support import session_setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset with DST to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Simulate large-table plans by disabling auto-broadcast joins and AQE partition coalescing."""
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield


@pytest.fixture
def passes(monkeypatch: pytest.MonkeyPatch) -> list[object]:
    """Record the state of each `Blocks.aggregate` call (one pass over the data) in the test."""
    states, original_aggregate = [], Blocks.aggregate

    def aggregate_spy(blocks: Blocks, state: object, *functions: object) -> dict:
        states.append(state)
        return original_aggregate(blocks, state, *functions)

    monkeypatch.setattr(Blocks, "aggregate", aggregate_spy)
    return states
