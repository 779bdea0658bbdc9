import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from strata.session import build_session
    state = tempfile.mkdtemp(prefix="strata-tests-")
    s = build_session("local[*]", shuffle_partitions=8, extra={"spark.checkpoint.dir": f"{state}/checkpoints"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture()
def scratch(spark):
    from strata.session import new_workspace
    return new_workspace(spark, "test")
