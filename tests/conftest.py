import os

import pytest

from growthlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session("growthlens-tests", cores=4, partitions=8)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]
