"""Shared fixtures: one local Spark session and DuckDB views over the raw tables.

The folder holding the scale-factor folders (``sf0.001``, ``sf0.01``,
``sf0.1``) comes from the ``TEST_DATA_DIR`` environment variable.
"""

import os
import tempfile
import time

import duckdb
import pytest

os.environ["TZ"] = "UTC"
time.tzset()

RAW_TABLES = ["roster_raw", "expense_raw", "snapshot_manifest", "api_responses"]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[8]")
        .appName("spendlake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="spendlake-warehouse-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spendlake-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def raw_root() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(raw_root):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_root}/{t}.parquet')")
    yield con
    con.close()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="spendlake-test-")
