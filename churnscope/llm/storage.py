"""Intermediate tables that cut lineage and survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from churnscope.sources.tables import new_run_dir


# Spark then deletes the shuffle files of a write as soon as it ends, not when its driver collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared workspace and read it back."""
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
