import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir(name: str) -> str:
    """A table folder under TEST_DATA_DIR: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from talentlake.session import local_session

    session = local_session(cores=4, shuffle_partitions=8, app_name="talentlake-tests",
                            checkpoint_dir=tempfile.mkdtemp(prefix="talentlake-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
