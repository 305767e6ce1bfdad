import os

import pytest
from pyspark.sql import SparkSession

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    # Use a session time zone with daylight saving time to catch time zone dependent results.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory at a scale factor large enough to train models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
