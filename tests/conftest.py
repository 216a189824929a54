import os

import pytest

from telefeat.session import build_session


def data_dir(scale: str) -> str:
    """A folder of source tables: sf0.001, sf0.01, sf0.1 or odd (nulls and repeats)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    yield session
    session.stop()
