import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from pricewise.session import build_session

    scratch = tempfile.mkdtemp(prefix="pricewise-test-")
    session = build_session("local[4]", "pricewise-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "ckpt"),
                                   "spark.driver.memory": "4g"})
    yield session
    session.stop()
