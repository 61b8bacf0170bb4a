"""Writing small report marts as single headed CSV files.

Marts hold at most a few thousand rows, so each is written through one
task (``coalesce(1)`` keeps the mart's sort order) into a folder this run
creates, then its single part file is moved to ``<folder>/<name>.csv``
with the Hadoop FileSystem API, which works the same on local disks,
HDFS and object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal places of rounded report columns, for writing them without
# exponent notation; other double columns are money with 2 decimals, except
# for unrounded measures.
UNROUNDED = ("accuracy", "precision", "recall", "roc_auc", "majority_baseline")
CSV_SCALES: dict[str, int] = {
    "churn_rate_pct": 1,
    "historical_churn_rate_pct": 1,
    "group_churn_rate_pct": 1,
    "comparison_group_churn_rate_pct": 1,
    "pct_of_total_mrr_already_lost": 1,
    "roi_pct": 1,
    "breakeven_effectiveness_pct": 1,
    "chi2_statistic": 2,
    "critical_value_alpha_0_05": 3,
    "expected_churners_per_year": 0,
    "customers_retained": 0,
    "coefficient": 4,
    "odds_ratio": 4,
    "p_value": 4,
}
MONEY_SCALE = 2


def plain_numbers(df: DataFrame, scales: dict[str, int] | None = None) -> DataFrame:
    """Cast double columns to decimals of their report scale (no ``1.0E7``)."""
    scales = CSV_SCALES if scales is None else scales
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.DoubleType) and field.name not in UNROUNDED:
            scale = scales.get(field.name, MONEY_SCALE)
            cols.append(F.col(field.name).cast(T.DecimalType(38, scale)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def _hadoop(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, conf


def write_csv_file(df: DataFrame, folder: str, file_name: str) -> str:
    """Write ``df`` as one headed CSV file ``<folder>/<file_name>``, replacing it."""
    spark = df.sparkSession
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    # Text is written as it is: a level with a trailing space differs from the one without.
    as_it_is = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    plain_numbers(df).coalesce(1).write.options(header=True, **as_it_is).csv(staging)
    jvm, conf = _hadoop(spark)
    Path = jvm.org.apache.hadoop.fs.Path
    staging_path = Path(staging)
    fs = staging_path.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    target = Path(f"{folder.rstrip('/')}/{file_name}")
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, parts[0], fs, target, False, True, conf)
    # The staging folder was created above by this call; nothing else is removed.
    fs.delete(staging_path, True)
    return target.toString()


def count_data_lines(spark: SparkSession, path: str) -> int:
    """Data lines of a headed CSV file (header excluded)."""
    return spark.read.option("header", True).csv(path).count()
