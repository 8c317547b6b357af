import os
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from idloom.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    config = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.stream.error.file={temp_dir}/derby.log",
        # Use four cores and retry a failed task once.
        "spark.master": "local[4,2]",
    }
    session = build_session(local_cores=4, config=config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session options for one test and restore them afterwards."""
    original_conf = {}

    def set_options(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure, monkeypatch):
    """Force small inputs through the large-data code paths: multiple partitions, shuffle joins and salted keys."""
    monkeypatch.setattr("idloom.operators.skew.HOT_ROWS", 8)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def scans(spark, monkeypatch):
    """Count the Parquet table scans in a test's writes and collects, keyed by each table's column names."""
    scan_counts = Counter()

    def patch_action(cls, method_name):
        action = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            df = self._df if cls is DataFrameWriter else self
            tables = re.findall(
                r"Relation \[(.*?)\] parquet",
                df._jdf.queryExecution().optimizedPlan().toString(),
            )
            scan_counts.update(
                tuple(re.findall(r"(\w+)#", columns)) for columns in tables
            )
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    patch_action(DataFrameWriter, "parquet")
    patch_action(DataFrameWriter, "save")
    patch_action(type(spark.range(0)), "collect")
    return scan_counts


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Run the test on the sample tables, then on the edge-case tables with multiple partitions."""
    if request.param == "awkward":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
