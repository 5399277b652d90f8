import os
import tempfile
import time

import pytest

from weekcast.session import build_session

TABLES = ["bars", "securities", "search_exports", "macro_catalog", "macro_observations"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="weekcast-test-")
    session = build_session(
        "weekcast-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
              "weekcast.output.dir": os.path.join(scratch, "out")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture
def west_of_utc():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/Los_Angeles"
    time.tzset()
    yield
    if before is None:
        del os.environ["TZ"]
    else:
        os.environ["TZ"] = before
    time.tzset()
