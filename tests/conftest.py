import os
import tempfile

import pytest

from hostscope.session import checkpoint_root, local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session("hostscope-tests")
    checkpoint_root(s)
    yield s


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="hostscope-test-")
