import os
import tempfile

import pytest

from starweave.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sample folders sf0.001, sf0.01 and sf0.1 (and ``odd``)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="starweave-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starweave-tests-"))
    yield session


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
