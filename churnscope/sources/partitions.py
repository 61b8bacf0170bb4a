"""Plain Parquet tables whose partitions are replaced as a whole.

A job that writes the same partition again replaces it, so reruns and repeated
loads change nothing. Partitions appear only when the write has succeeded, and
a run that stops half-way is simply started again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Customers are dealt to so many partitions by a hash of their id.
CUSTOMER_BUCKETS = 64

# Ids are counted by hash slot; those in slots with more rows than this are reduced before they move.
HASH_SLOTS = 65_536
CROWDED_ROWS = 1_000_000

# Grouping by these and the customer id needs no further shuffle of rows from gather_customers.
GATHERED_BY = ("bucket", "_task")

# A task keeps so many partitions open at once; it sorts its rows only if it meets more.
OPEN_PARTITIONS = 100
OPEN_PARTITIONS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def customer_bucket(customer_id: str = "customer_id") -> Column:
    return F.pmod(F.xxhash64(customer_id), F.lit(CUSTOMER_BUCKETS)).cast("int")


def _hash_slot() -> Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(HASH_SLOTS))


class Spread(NamedTuple):
    """How a change to stored rows is spread over their customers."""

    changed: set[int]  # buckets with rows that come or go
    filled: set[int]  # buckets that hold rows afterwards
    crowded: list[int]  # hash slots of changed buckets that hold more than CROWDED_ROWS rows afterwards
    nameless: int  # rows without a customer_id, which are left out of all others


def spread(rows: DataFrame, changes: Column, stays: Column) -> Spread:
    """The :class:`Spread` of ``rows``, from one pass over their customer ids.

    ``changes`` says whether a row comes or goes, ``stays`` whether it is there afterwards.
    """
    slot = F.when(F.col("customer_id").isNotNull(), _hash_slot())
    slots = rows.groupBy(slot.alias("slot")).agg(
        F.bool_or(changes).alias("changes"), F.count_if(stays).alias("rows"), F.count("*").alias("all")
    )
    # HASH_SLOTS is a multiple of CUSTOMER_BUCKETS, so a slot lies in one bucket.
    bucket = F.pmod("slot", F.lit(CUSTOMER_BUCKETS)).cast("int")
    # At most CUSTOMER_BUCKETS numbers twice, and one for every CROWDED_ROWS rows.
    found = slots.agg(
        F.collect_set(F.when(F.col("changes"), bucket)).alias("changed"),
        F.collect_set(F.when(F.col("rows") > 0, bucket)).alias("filled"),
        F.collect_list(F.when(F.col("rows") > CROWDED_ROWS, F.col("slot"))).alias("crowded"),
        F.coalesce(F.sum(F.when(F.col("slot").isNull(), F.col("all"))), F.lit(0)).alias("nameless"),
    ).first()
    changed = set(found.changed)
    crowded = [s for s in found.crowded if s % CUSTOMER_BUCKETS in changed]
    return Spread(changed, set(found.filled), crowded, found.nameless)


def gather_customers(
    rows: DataFrame, reduce: Callable[[DataFrame], DataFrame], crowded: Sequence[int] | None = None
) -> DataFrame:
    """Bring all rows of a customer into one task, which holds customers of one bucket only.

    So rows move once, for grouping and for writing by bucket. They move as they
    are, since reducing text columns first would sort the rows of every input task.
    Only ids with very many rows go through ``reduce`` before, so that no task gets
    them whole; it must keep the columns and be safe to apply again. ``crowded`` names
    their hash slots if a :class:`Spread` told them already; otherwise ids are counted
    here. Rows without a customer_id are left out.
    """
    rows = rows.where(F.col("customer_id").isNotNull())
    hashed, slot = F.xxhash64("customer_id"), _hash_slot()
    if crowded is None:
        counts = rows.groupBy(slot.alias("slot")).count()
        # At most one number for every CROWDED_ROWS rows.
        crowded = [r.slot for r in counts.where(F.col("count") > CROWDED_ROWS).collect()]
    if crowded:
        rows = rows.where(~slot.isin(crowded)).unionByName(reduce(rows.where(slot.isin(crowded))))
    slices = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // CUSTOMER_BUCKETS)
    # The bucket is the hash's last 6 bits; the others tell its customers apart.
    part = F.pmod(F.shiftright(hashed, 6), F.lit(slices))
    task = (customer_bucket() * F.lit(slices) + part).cast("int")
    placed = rows.withColumns({"bucket": customer_bucket(), "_task": task})
    return placed.repartitionById(CUSTOMER_BUCKETS * slices, F.col("_task"))


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def replace_partitions(rows: DataFrame, path: str, *keys: str) -> None:
    """Write ``rows``, replacing the partitions by ``keys`` that they fall into and no others."""
    replace_gathered_partitions(rows.hint("rebalance", *keys), path, *keys)


def replace_gathered_partitions(rows: DataFrame, path: str, *keys: str) -> None:
    """:func:`replace_partitions` for rows that mostly lie together by ``keys``: they are written where they are."""
    conf = rows.sparkSession.conf
    before = conf.get(OPEN_PARTITIONS_CONF)
    conf.set(OPEN_PARTITIONS_CONF, OPEN_PARTITIONS)
    try:
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*keys)
            .parquet(path)
        )
    finally:
        conf.set(OPEN_PARTITIONS_CONF, before)


def read_partitions(spark: SparkSession, path: str, schema: T.StructType, filled: str | None = None) -> DataFrame:
    """The table at ``path``, without rows if nothing was written yet.

    ``filled`` names a column that real rows never leave null; it tells them
    from the rows that :func:`empty_partitions` writes.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    return rows.where(F.col(filled).isNotNull()) if filled else rows


def empty_partitions(keys: DataFrame, path: str, schema: T.StructType) -> None:
    """Take all rows out of the partitions that the rows of ``keys`` name.

    Spark replaces only partitions that get rows, so each keeps one row of nulls.
    """
    blank = [F.col(f.name) if f.name in keys.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    replace_partitions(keys.distinct().select(*blank), path, *keys.columns)
