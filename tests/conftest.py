import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from tessera.session import build_session

    scratch = tempfile.mkdtemp(prefix="tessera-test-")
    s = build_session("local[4]", app="tessera-tests", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": scratch, "spark.sql.warehouse.dir": os.path.join(scratch, "wh"),
                             "spark.driver.memory": "4g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
