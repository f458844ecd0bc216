import os

import pytest
from pyspark.sql import DataFrameWriter

from cnvlake.session import BROADCAST_SETTING, build_session
from cnvlake.sources.tables import OPEN_FILES_SETTING
from tests.comparison import connect
from tests.odd_study import write_edge_case_study


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the dataset sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect(data_dir)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    study_dir = str(tmp_path_factory.mktemp("odd_study"))
    write_edge_case_study(spark, study_dir)
    return study_dir


@pytest.fixture(params=["data_dir", "odd_dir"])
def either_dir(request):
    """Run a test against both the provided dataset and the small synthetic edge-case study."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(configure):
    """Disable broadcast joins to force the join strategies used for large tables."""
    configure(BROADCAST_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def small_tasks(configure):
    """Keep small inputs split across multiple partitions and Arrow batches to simulate large inputs."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")


@pytest.fixture
def open_files(spark, monkeypatch):
    """Record, per Parquet output path, how many files a task may keep open before it falls back to sorting."""
    limits = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, *args, **kwargs):
        limits[path] = int(spark.conf.get(OPEN_FILES_SETTING))
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return limits
