"""Shared fixtures: one local Spark session and DuckDB over the test tables.

TEST_DATA_DIR names the folder that holds the sf0.001 / sf0.01 / sf0.1
table folders (and ``odd``, a small copy with nulls and repeats).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ("subscriber_extract", "extract_batches", "level_catalog", "retention_scenarios")


def tables_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("churnscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="churnscope-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    """Run SQL in DuckDB with the tables of a folder registered as views."""
    import duckdb

    def run(folder: str, sql: str):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = os.path.join(folder, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        rows = cur.fetchall()
        con.close()
        return cols, rows

    return run
