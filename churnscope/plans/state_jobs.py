"""Incremental and current-state jobs: load batches once, keep state current.

* :func:`upsert_current_state` merges rows into a stored table with the newest
  record per customer, in any order and any number of times.
* :func:`load_new_batches` adds landed batches to the clean table and skips
  those that it holds already.
* :func:`refresh_revenue_at_risk` adds new batches to stored segment totals and
  derives the revenue-at-risk mart from these, without reading old batches again.

The tables are partitioned by batch or by a hash of the customer id. A job that
stops half-way leaves whole partitions only and is started again.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.labels import tenure_bucket
from churnscope.operators import facts as facts_ops
from churnscope.operators import marts
from churnscope.operators.current_state import STATE_COLUMNS, STORED_COLUMNS, latest_per_customer, merge_latest
from churnscope.sources.partitions import (
    empty_partitions,
    read_partitions,
    replace_gathered_partitions,
    replace_partitions,
    spread,
)
from churnscope.sources.subscribers import (
    CLEAN_COLUMNS,
    EXTRACT_SCHEMA,
    SEGMENT_DIMS,
    clean,
    load_clean_subscribers,
)
from churnscope.sources.tables import new_run_dir, read_subscriber_extract

log = logging.getLogger(__name__)


def _only(rows: DataFrame, batch_ids: Iterable[int] | None) -> DataFrame:
    if batch_ids is None:
        return rows
    return rows.filter(F.col("batch_id").isin([int(b) for b in batch_ids]))


# ---------------------------------------------------------- current state


def upsert_current_state(spark: SparkSession, rows: DataFrame, table_root: str) -> int:
    """Merge clean rows (with ``extracted_at``) into the current-state table.

    Only customer buckets that the rows fall into are written again. Returns the
    number of rows left out for want of a customer_id.
    """
    arrived = spread(rows, changes=F.lit(True), stays=F.lit(True))
    stored = _stored_state(spark, table_root).where(F.col("bucket").isin(list(arrived.changed)))
    known = rows.where(F.col("customer_id").isNotNull())
    replace_gathered_partitions(merge_latest(stored, known, arrived.crowded), table_root, "bucket")
    log.info("rows without a customer_id left out of the current state: %d", arrived.nameless)
    return arrived.nameless


def _stored_state(spark: SparkSession, table_root: str) -> DataFrame:
    no_rows = clean(spark.createDataFrame([], EXTRACT_SCHEMA)).select(*STORED_COLUMNS, F.lit(0).alias("bucket"))
    return read_partitions(spark, table_root, no_rows.schema)


def read_current_state(spark: SparkSession, table_root: str) -> DataFrame:
    return _stored_state(spark, table_root).select(*STATE_COLUMNS)


def subscriber_current_state(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Newest record per customer, upserted into a persistent table."""
    root = state_dir or new_run_dir(spark, "subscriber_current_state")
    upsert_current_state(spark, clean(read_subscriber_extract(spark, tables_dir)), root)
    return read_current_state(spark, root)


def _current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_per_customer(clean(read_subscriber_extract(spark, tables_dir)))


def current_state_overview_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline KPIs over one newest record per customer."""
    return marts.overview_kpis(facts_ops.segment_facts(_current_rows(spark, tables_dir)))


def current_state_revenue_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue at risk over one newest record per customer."""
    return marts.revenue_at_risk_all(facts_ops.segment_facts(_current_rows(spark, tables_dir)))


# ------------------------------------------------------- batch-wise loads


def clean_table_schema(spark: SparkSession) -> T.StructType:
    """Schema of the published clean table."""
    return load_clean_subscribers(spark.createDataFrame([], EXTRACT_SCHEMA)).schema


def _not_in(rows: DataFrame, table: DataFrame) -> DataFrame:
    """The ``rows`` of batches that ``table`` does not hold; only its folder names are read."""
    held = table.select(F.col("batch_id").alias("_held")).distinct()
    return rows.join(F.broadcast(held), F.col("batch_id").eqNullSafe(F.col("_held")), "left_anti")


def load_new_batches(
    spark: SparkSession, raw: DataFrame, table_root: str, batch_ids: Iterable[int] | None = None
) -> DataFrame:
    """Add every offered batch that is not loaded yet to the clean table.

    ``raw`` holds the offered extract rows, each batch whole (``batch_ids``
    narrows the offer). Returns the loaded batches with their row counts.
    """
    new_rows = clean(_not_in(_only(raw, batch_ids), read_loaded_rows(spark, table_root)))
    # A batch lands in files of its own, so its rows lie together.
    replace_gathered_partitions(new_rows.select(*CLEAN_COLUMNS), table_root, "batch_id")
    return read_loaded_rows(spark, table_root).groupBy("batch_id").agg(F.count("*").alias("rows")).orderBy("batch_id")


def read_loaded_rows(spark: SparkSession, table_root: str) -> DataFrame:
    return read_partitions(spark, table_root, clean_table_schema(spark), filled="loaded_at").select(*CLEAN_COLUMNS)


def withdraw_loaded_batches(spark: SparkSession, batch_ids: DataFrame, table_root: str) -> None:
    """Take the batches in column ``batch_id`` out of the clean table; they can be loaded again."""
    held = read_loaded_rows(spark, table_root).select("batch_id").join(batch_ids, "batch_id", "left_semi")
    empty_partitions(held, table_root, clean_table_schema(spark))


def incremental_batch_load(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load every landed batch into a fresh clean table, each exactly once."""
    root = state_dir or new_run_dir(spark, "incremental_batch_load")
    return load_new_batches(spark, read_subscriber_extract(spark, tables_dir), root)


def batch_segment_facts(rows: DataFrame) -> DataFrame:
    """Segment facts per load batch: additive, so batches sum to the whole."""
    return rows.groupBy(
        "batch_id",
        tenure_bucket(F.col("tenure")).alias("tenure_bucket"),
        *[F.col(d) for d in SEGMENT_DIMS],
    ).agg(*facts_ops.fact_measures())


def refresh_revenue_at_risk(
    spark: SparkSession, raw: DataFrame, store_root: str, batch_ids: Iterable[int] | None = None
) -> DataFrame:
    """Apply unapplied batches to stored segment totals; return the refreshed mart."""
    totals_path = f"{store_root}/segment_totals"
    schema = batch_segment_facts(clean(spark.createDataFrame([], EXTRACT_SCHEMA))).schema
    pending = _not_in(_only(raw, batch_ids), read_partitions(spark, totals_path, schema))
    replace_partitions(batch_segment_facts(clean(pending)), totals_path, "batch_id")
    mart = marts.revenue_at_risk_all(read_partitions(spark, totals_path, schema).drop("batch_id"))
    mart.write.mode("overwrite").parquet(f"{store_root}/revenue_at_risk")
    return mart


def incremental_mart_refresh(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Revenue at risk refreshed batch by batch from stored segment totals."""
    root = state_dir or new_run_dir(spark, "incremental_mart_refresh")
    return refresh_revenue_at_risk(spark, read_subscriber_extract(spark, tables_dir), root)
