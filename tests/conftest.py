import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    from tidewatch.session import build_session

    session = build_session(master="local[4]", app_name="tidewatch-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        work = tempfile.mkdtemp(prefix="tidewatch-tests-")
        session.conf.set("spark.checkpoint.dir", work)
        session.sparkContext.setCheckpointDir(os.path.join(work, "rdd"))
    yield session
    session.stop()
