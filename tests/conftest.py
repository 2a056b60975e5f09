import os
import tempfile

import pytest

from revline.session import build_session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="revline-tests", shuffle_partitions=4,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()
