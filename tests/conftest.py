import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def build_session(*args, **kwargs):
    from rosterloom.session import build_session as build

    return build(*args, **kwargs)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rosterloom-tests-")
    s = build_session("rosterloom-tests", master="local[4]", shuffle_partitions=4,
                      extra={"spark.local.dir": scratch, "spark.sql.session.timeZone": "UTC"})
    s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s
    s.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="rosterloom-case-")
