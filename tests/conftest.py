"""Shared Spark session and data directory fixtures."""

import os

import hypothesis
import pytest

from skerry.session import build_session, using_settings
from skerry.workspace import scratch_database
from tests import odd_tables
from tests.support import LARGE_SCALE_CONF, data_folder

# Spark's background threads make per-example timings unreliable.
hypothesis.settings.register_profile(
    "beside_spark", deadline=None, suppress_health_check=["too_slow"]
)
hypothesis.settings.load_profile("beside_spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset with daylight saving to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty("derby.stream.error.file", os.devnull)
    return session


@pytest.fixture(scope="session")
def data_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def database(spark):
    return scratch_database(spark, "test")


@pytest.fixture
def as_if_huge(spark):
    with using_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def at_any_scale(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
