import os

import pytest

from lakelens.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[*]", 8, app_name="lakelens-tests")


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")
