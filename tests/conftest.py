import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from pubsift.session import SESSION_DEFAULTS
from table_rows import TABLES, data_dir


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("pubsift-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pubsift-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def duck_views():
    """DuckDB connections with the project tables as views, per data folder."""
    cache = {}

    def get(folder: str):
        if folder not in cache:
            con = duckdb.connect()
            con.execute("SET TimeZone='UTC'")
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(folder)}/{t}.parquet')")
            cache[folder] = con
        return cache[folder]

    return get
