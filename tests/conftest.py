import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from marketframe.session import local_session

    work = tempfile.mkdtemp(prefix="marketframe-test-")
    s = local_session("marketframe-tests", cores=8, checkpoint_dir=os.path.join(work, "checkpoints"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="marketframe-out-")
