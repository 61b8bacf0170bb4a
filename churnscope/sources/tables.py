"""Table locations and the job workspace.

Input tables live in one folder as ``<folder>/<name>.parquet``. Jobs that
must persist something (clean tables, histories, stream checkpoints) write
under the workspace: the shared folder the cluster names in
``spark.checkpoint.dir``. A local session without that setting gets a
fresh private folder; a cluster session without it is an error, because a
machine-local folder would not survive the loss of an executor host.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from churnscope.sources.subscribers import read_extract

EXTRACT_TABLE = "subscriber_extract"
BATCHES_TABLE = "extract_batches"
LEVELS_TABLE = "level_catalog"
SCENARIOS_TABLE = "retention_scenarios"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def extract_stream_source(tables_dir: str) -> str:
    """Glob of every extract file landed in ``tables_dir`` (``subscriber_extract*.parquet``).

    A file stream source watches a folder or a glob; new extract files that
    land next to the first one are picked up in arrival order.
    """
    return f"{tables_dir.rstrip('/')}/{EXTRACT_TABLE}*.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_subscriber_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_extract(spark, table_path(tables_dir, EXTRACT_TABLE))


def require_path(spark: SparkSession, path: str) -> None:
    """Fail with a message naming ``path`` when it does not exist."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"input not found: {path}")


def workspace(spark: SparkSession) -> str:
    """Root folder for tables and checkpoints this library writes."""
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for job state"
        )
    local_dir = tempfile.mkdtemp(prefix="churnscope-")
    spark.sparkContext.setCheckpointDir(local_dir)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the workspace."""
    return f"{workspace(spark)}/{job}/run-{uuid.uuid4().hex}"


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (a global aggregate) to every row of ``df``.

    Each column becomes a scalar subquery; Spark merges subqueries over the
    same plan into one, computes it once and inlines the values, so no join
    (and no product) is planned. With no row every added column is null.
    """
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])
