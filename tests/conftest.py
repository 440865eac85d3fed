import os

import pytest

from martworks.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(app="martworks-tests", master="local[4]", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def store(spark, tmp_path):
    from martworks.sources.store import TableStore

    return TableStore(spark, "file://" + str(tmp_path / "store"))
