"""Fixtures for the Spark session, test data, and overrides that force large-data code paths."""

import os

import pytest
from matinee.session import get_or_create_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    session = get_or_create_session(
        "matinee tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC to verify that results are time zone independent.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
