import os
import tempfile

import pytest

from catalog_insights.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="catalog-insights-tests-")
    session = build_session(
        master="local[4]",
        shuffle_partitions=8,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        extra={"spark.driver.memory": "4g", "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables next to the scale folders")
    return path


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="catalog-insights-case-")
