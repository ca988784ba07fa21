import pytest

from tests.odd_rows import write_tables
from tests.support import data_dir, local_session


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def tables(tmp_path_factory):
    """Return a data directory containing the sample tables plus edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("tables"), data_dir("sf0.01"))


@pytest.fixture(scope="session")
def small_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("small_tables"), data_dir("sf0.001"))
