import os
import pytest

from tieout.session import local_session, shared_root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="tieout-tests")
    session.sparkContext.setLogLevel("ERROR")
    shared_root(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    """The folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]
