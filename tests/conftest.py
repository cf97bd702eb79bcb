import os
import tempfile

import pytest

from tidemark.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", "tidemark-tests", shuffle_partitions=8,
                      extra={"spark.driver.memory": "8g"})
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="tidemark-ckpt-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
