"""Shared pytest fixtures."""

import os

import pytest

from plotseek.operators.analysis import Analyzer
from plotseek.session import get_session
from tests.awkward_tables import EDGE_CASE_TABLES, write_tables


@pytest.fixture(scope="session")
def spark():
    session = get_session(local_cores=4)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def analyzer(spark) -> Analyzer:
    return Analyzer.english()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the tables' folder sf0.01.",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), EDGE_CASE_TABLES)
