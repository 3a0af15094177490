from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tests.compare import duckdb_views

TABLES = ["quake_feed", "feed_csv", "scenarios", "watch_sites", "site_offsets", "cluster_centres"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="seismic-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("seismic-spark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def tmp_out(tmp_path) -> str:
    return str(tmp_path)


def open_duckdb(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    duckdb_views(con, base_dir, TABLES)
    return con
