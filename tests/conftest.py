"""Shared Spark session and small edge-case dataset for all tests."""

from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from shelfrank.session import with_defaults
from shelfrank.sources.tables import SCHEMAS
from tests.odd_tables import write_edge_case_tables
from tests.support import SIMULATED_SCALE_CONF, settings, write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        # A large UTC offset exposes date logic that depends on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield with_defaults(session)
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(settings(spark, overrides))


@pytest.fixture
def as_if_large(configure):
    configure(SIMULATED_SCALE_CONF)


@pytest.fixture(params=["small", "large"])
def at_both_sizes(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty_tables")
    for name in SCHEMAS:
        write_rows(folder, name, [])
    return str(folder)
