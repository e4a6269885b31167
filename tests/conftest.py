import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from geoevents.session import build_session
    # Tests run without a cluster, so they name their own checkpoint folder.
    root = tempfile.mkdtemp(prefix="geoevents-tests-")
    session = build_session("local[4]", app_name="geoevents-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": root})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="geoevents-case-")
