import os
from pathlib import Path

import pytest

from casario.session import build_session
from tests.support import append_rows
from tests.untidy import generate_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a non-UTC time zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", returncode=4
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic, moderately sized tables."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Dataset ten times the size of `sample_dir`, large enough to evaluate estimates and models."""
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def untidy() -> dict[str, list[dict]]:
    return generate_dirty_tables(seed=1)


@pytest.fixture(scope="session")
def untidy_dir(untidy, tmp_path_factory) -> str:
    """Directory of small, dirty tables in which nearly every row is an edge case."""
    return append_rows(tmp_path_factory.mktemp("untidy"), **untidy)


@pytest.fixture(params=["sample_dir", "untidy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
