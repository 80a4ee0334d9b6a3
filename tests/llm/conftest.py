import os
from pathlib import Path

import pytest

from barloom.llm.staging import BROADCAST_BYTES_CONF
from tests.llm.support import Corpus


@pytest.fixture(scope="session")
def corpus():
    """Return the sample corpus tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return Corpus(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins to simulate a corpus whose lookup tables are too large to broadcast."""
    spark.conf.set(BROADCAST_BYTES_CONF, "-1")
    yield
    spark.conf.unset(BROADCAST_BYTES_CONF)
