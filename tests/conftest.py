import os
import sys
import tempfile

import pytest

from sparkprep.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(4, shuffle_partitions=8, checkpoint_dir=tempfile.mkdtemp(prefix="sparkprep-tests-"))


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")
