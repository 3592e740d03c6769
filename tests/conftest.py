import os
import tempfile

import pytest

from tubetally.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one data scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="tubetally-tests",
        master="local[4]",
        shuffle_partitions=8,
        conf={
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="tubetally-test-ckpt-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
