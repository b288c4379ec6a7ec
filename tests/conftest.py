import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from evenkeel.queries.workspace import embedded_database
from evenkeel.sources.parquet import ParquetDatabase
from tests import odd_tables
from tests.support import LARGE_DATA_CONF, session_settings

settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # On small inputs, query planning and code generation dominate the runtime.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths on small inputs: disable broadcasts and split hot keys."""
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def lake(spark, tmp_path):
    return ParquetDatabase(spark, str(tmp_path / "tables"))


@pytest.fixture
def sql_database(spark):
    with embedded_database(spark) as database:
        yield database


@pytest.fixture(params=["lake", "sql_database"])
def database(request):
    """Parametrize a test over the database backends."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def given_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_table_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["given_dir", "odd_dir", "empty_dir"])
def data_dir(request, spark):
    """Parametrize a test over the datasets. Edge-case data uses large-data configs and a DST time zone."""
    edge_case_conf = {
        **LARGE_DATA_CONF,
        "spark.sql.session.timeZone": "America/New_York",
    }
    with session_settings(spark, edge_case_conf if request.param == "odd_dir" else {}):
        yield request.getfixturevalue(request.param)
