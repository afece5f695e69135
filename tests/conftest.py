import os
import tempfile

import pytest

from threatloom.session import build_session


def data_dir(scale: str) -> str:
    """Folder of test tables at a scale ('sf0.001', 'sf0.01', 'sf0.1' or 'odd')."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", shuffle_partitions=8, app_name="threatloom-tests")
    s.conf.set("threatloom.warehouse.dir", tempfile.mkdtemp(prefix="threatloom-test-wh-"))
    yield s


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="threatloom-test-")
