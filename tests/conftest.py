import os
import tempfile

import pytest

from oceangrid.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", app_name="oceangrid-tests",
                          extra_conf={"spark.sql.shuffle.partitions": "8",
                                      "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="oceangrid-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="oceangrid-test-")
