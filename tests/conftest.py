import os
from pathlib import Path

import pytest

from linernotes.operators.skew import BROADCAST_LIMIT_SETTING, HOT_KEY_ROWS_SETTING
from linernotes.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.helpers import settings, write_catalogue


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sample catalogues sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """A realistic catalogue of 10,000 listings."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """A synthetic catalogue of edge cases: ties, nulls and extreme values."""
    return write_catalogue(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def sparse(tmp_path_factory) -> str:
    """An edge-case catalogue small enough that many groups are empty or have a single row."""
    return write_catalogue(
        tmp_path_factory.mktemp("sparse"), **generate_edge_case_tables(seed=2, size=25)
    )


@pytest.fixture(params=["sample", "awkward"])
def catalogue(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcast(spark):
    """Force the salted shuffle joins used for very large inputs."""
    overrides = {
        BROADCAST_LIMIT_SETTING: "-1",
        HOT_KEY_ROWS_SETTING: "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield
