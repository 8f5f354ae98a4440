import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))

from innkeep.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="innkeep-tests",
                            extra={"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def rentals_dir(spark, tmp_path_factory):
    """The hand-made source of ``rentals.py``, written once."""
    import rentals

    return rentals.write_source(spark, tmp_path_factory.mktemp("rentals"))
