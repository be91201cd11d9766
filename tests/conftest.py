import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    from anemo.session import build_session

    extra = {}
    # Outside a cluster, checkpoints and sinks go to a fresh folder of this run.
    from pyspark.sql import SparkSession

    active = SparkSession.getActiveSession()
    if active is None:
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="anemo-test-")
    session = build_session("local[4]", "anemo-tests", 4, extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd():
    path = data_folder("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="anemo-case-")
