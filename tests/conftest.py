import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewright.session import build_session
from tests.awkward_rows import make_edge_case_rows

JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on this folder of TEST_DATA_DIR, such as sf0.01, as it is",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a non-UTC time zone to check that results do not depend on the session time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={tmp_dir}",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "20",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, samples, tmp_path_factory):
    """Return the path to the smallest sample dataset plus edge-case rows, unless ``--tables`` selects a dataset."""
    if dataset := request.config.getoption("--tables", None):
        return str(samples / dataset)
    tmp_dir = tmp_path_factory.mktemp("tables")
    for name, rows in make_edge_case_rows().items():
        sample = pq.read_table(samples / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)]),
            tmp_dir / f"{name}.parquet",
        )
    return str(tmp_dir)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Submit the module's ``run_query`` to a thread pool for each selected test and yield the futures by query name."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(request.module.run_query, spark, data_dir, name)
        for name in names
    }
    pool.shutdown(cancel_futures=True)
