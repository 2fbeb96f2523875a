"""Shared fixtures for the local Spark session and the test data directories."""

import os

import pytest

from platelens.session import CHECKPOINT_DIR, build_session
from tests import awkward
from tests.support import STRESS_CONFIG, session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            CHECKPOINT_DIR: str(tmp_path_factory.getbasetemp() / "shared"),
            "spark.sql.warehouse.dir": str(
                tmp_path_factory.getbasetemp() / "warehouse"
            ),
            "spark.driver.memory": "4g",
            # The tables are tiny, so the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "2",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def strained(spark):
    """Yield the session with a large UTC offset and minimal broadcast and hot-key thresholds."""
    with session_settings(spark, STRESS_CONFIG):
        yield spark


@pytest.fixture
def stored_tables(spark, monkeypatch):
    """Capture every DataFrame checkpointed during the test."""
    dataframe_cls = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    return checkpointed_dfs


@pytest.fixture(scope="session")
def sample_tables():
    """Return the path to a realistic sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    """Write small edge-case tables covering ties, nulls, boundary values and malformed files."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=7))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
