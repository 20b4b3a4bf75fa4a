"""Shared fixtures for the Spark session and sample data directories."""

import pytest

from lotlens.session import build_session
from lotlens.sources.files import CHUNK_BYTES_SETTING
from tests.support import get_sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # Use a time zone with daylight saving time to catch unintended timestamp conversions.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture
def tiny_pieces(spark):
    """Lower the chunk size so that files larger than 3,000 bytes are read in chunks."""
    spark.conf.set(CHUNK_BYTES_SETTING, "3000")
    yield
    spark.conf.unset(CHUNK_BYTES_SETTING)
