import os

import pytest
from pyspark.sql import DataFrameWriter

from netlapse.session import build_session
from tests import awkward
from tests.builders import write_tables
from tests.plans import explain_plan

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        # A half-hour offset and a DST transition on 2024-03-10 expose any logic that is not in UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "1",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.buffer.pageSize": "1m",
        "spark.log.level": "ERROR",
    }
    # Use four threads and retry failed tasks, as a cluster would.
    session = build_session("local[4,2]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample tables at each scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward tables"), **awkward.tables())


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of every Parquet write in the test, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        plans.append(explain_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_settings = {}

    def set_conf(name, value):
        original_settings.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)
