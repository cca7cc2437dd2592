import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("pinwheel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pinwheel-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_root() + "/sf0.01"


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_root() + "/sf0.001"


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request) -> str:
    """Each table folder the data-level tests run over: sf0.01, and ``odd``, a small copy of the tables with
    nulls, repeated rows and repeated keys."""
    folder = data_root() + "/" + request.param
    if not os.path.isdir(folder):
        pytest.skip(f"no table folder {folder}")
    return folder
