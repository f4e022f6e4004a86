import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.sessions import SESSION_CONFIGS, create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Retry failed tasks, as a cluster would.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Disable the JVM's optimising JIT compiler: its overhead isn't worth it for thousands of tiny jobs.
        .config(
            "spark.driver.defaultJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session", params=list(SESSION_CONFIGS))
def any_layout(request, spark):
    """Provide a session for each site partitioning layout the library supports."""
    return create_session(spark, request.param)


@pytest.fixture(scope="session")
def small_tables():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return _get_data_dir("sf0.01")


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
