"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from tickloom.session import MAX_GROUP_ROWS_SETTING, create_session


@pytest.fixture(scope="session")
def spark():
    """Create a local session far from UTC to catch results that depend on the session time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("tickloom tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def small_groups(spark):
    """Lower the group row limit so that operators split small inputs as they would large ones."""
    spark.conf.set(MAX_GROUP_ROWS_SETTING, 20)
    yield
    spark.conf.unset(MAX_GROUP_ROWS_SETTING)


@pytest.fixture(params=["whole", "split"])
def whole_and_split(request):
    """Run a test twice: once with unsplit input and once with `small_groups`."""
    if request.param == "split":
        request.getfixturevalue("small_groups")


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample data for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Return a directory containing a few days of realistic sample data."""
    return str(data_root / "sf0.01")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Run a test against both the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
