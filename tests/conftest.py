import os
import tempfile

import pytest

os.environ.setdefault("TZ", "UTC")


def data_root() -> str:
    # Folder holding sf0.001, sf0.01 and sf0.1 (required, no default).
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from tidewater.session import build_session
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", app_name="tidewater-tests", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                                  "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    # Small copy of the tables with nulls, repeated rows and repeated keys.
    return os.path.join(data_root(), "odd")
