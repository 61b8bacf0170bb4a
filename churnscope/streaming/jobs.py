"""Structured Streaming jobs that keep the marts current as extract files land.

Landed extract files are read with ``readStream`` (declared schema, files
taken in arrival order). Each micro-batch is summed up into a partition of its
own, named by the micro-batch's number, and reports add the partitions up. So
a micro-batch costs time in proportion to its own rows, and one that is replayed
after a failure replaces its partition instead of counting twice. Restarting a
job with the same checkpoint continues where it stopped.

Every job takes a state folder; called again with the same one it reads only
files that landed since.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import facts as facts_ops
from churnscope.operators import marts, quality
from churnscope.plans.state_jobs import read_current_state, upsert_current_state
from churnscope.sources.partitions import read_partitions, replace_partitions
from churnscope.sources.subscribers import EXTRACT_SCHEMA, SEGMENT_DIMS, clean
from churnscope.sources.tables import (
    BATCHES_TABLE,
    extract_stream_source,
    new_run_dir,
    read_table,
)

DEFAULT_FILES_PER_TRIGGER = 1_000


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def read_extract_stream(
    spark: SparkSession, source: str, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """Clean rows of landed extract files, as a stream."""
    raw = (
        spark.readStream.schema(EXTRACT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source)
    )
    return clean(raw)


def _run(query_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def keep_summaries(
    spark: SparkSession, source: str, paths: StreamPaths, name: str, summarize: Callable[[DataFrame], DataFrame], **opts
) -> DataFrame:
    """Sum up every new micro-batch in a partition of the table ``name``; returns the table's rows."""

    def write(batch: DataFrame, epoch: int) -> None:
        replace_partitions(summarize(batch).withColumn("epoch", F.lit(epoch)), paths.table(name), "epoch")

    _run(read_extract_stream(spark, source, **opts).writeStream.foreachBatch(write), paths.checkpoint)
    nothing = summarize(clean(spark.createDataFrame([], EXTRACT_SCHEMA))).withColumn("epoch", F.lit(0))
    return read_partitions(spark, paths.table(name), nothing.schema).drop("epoch")


def _stored_mart(mart: DataFrame, path: str) -> DataFrame:
    mart.write.mode("overwrite").parquet(path)
    return mart


def stream_overview_kpis_at(spark: SparkSession, source: str, root: str, **opts) -> DataFrame:
    facts = keep_summaries(spark, source, StreamPaths(root), "facts", facts_ops.segment_facts, **opts)
    return _stored_mart(marts.overview_kpis(facts), f"{root}/overview_kpis")


def stream_revenue_at_risk_at(spark: SparkSession, source: str, root: str, **opts) -> DataFrame:
    facts = keep_summaries(spark, source, StreamPaths(root), "facts", facts_ops.segment_facts, **opts)
    return _stored_mart(marts.revenue_at_risk_all(facts), f"{root}/revenue_at_risk")


def stream_segment_counts_at(spark: SparkSession, source: str, root: str, **opts) -> DataFrame:
    """Running customers, churned, active and active MRR per exact segment."""
    facts = keep_summaries(spark, source, StreamPaths(root), "facts", facts_ops.segment_facts, **opts)
    return facts_ops.rollup(facts, *SEGMENT_DIMS).select(
        *SEGMENT_DIMS,
        F.col("customers").cast("bigint"),
        F.col("churned").cast("bigint"),
        F.col("active").cast("bigint"),
        F.col("mrr_active").cast("double").alias("active_mrr"),
    )


def stream_current_state_at(spark: SparkSession, source: str, root: str, **opts) -> DataFrame:
    """Merge each micro-batch into the newest-record-per-customer table.

    The merge keeps, per customer, the record with the latest capture time,
    so late rows apply only when newer, and a replayed micro-batch changes
    nothing.
    """
    paths = StreamPaths(root)

    def merge(batch: DataFrame, epoch: int) -> None:
        upsert_current_state(spark, batch, paths.table("current_state"))

    _run(read_extract_stream(spark, source, **opts).writeStream.foreachBatch(merge), paths.checkpoint)
    return read_current_state(spark, paths.table("current_state"))


def stream_quality_report_at(spark: SparkSession, source: str, batches: DataFrame, root: str, **opts) -> DataFrame:
    """The seven quality checks over every row read so far.

    A micro-batch leaves the check counts of its customers, so duplicates
    count over the whole stream.
    """

    def by_customer(rows: DataFrame) -> DataFrame:
        return rows.groupBy("customer_id").agg(*quality.additive_check_counts())

    counts = keep_summaries(spark, source, StreamPaths(root), "checks", by_customer, **opts)
    totals = [c for c in counts.columns if c != "customer_id"]
    per_customer = counts.groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in totals])
    wide = per_customer.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in totals], F.count("customer_id").alias("distinct_ids")
    )
    return quality.report_from_counts(wide.withColumn("duplicate_ids", F.col("rows") - F.col("distinct_ids")), batches)


# ------------------------------------------------- jobs over a tables folder


def stream_overview_kpis(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return stream_overview_kpis_at(
        spark, extract_stream_source(tables_dir), state_dir or new_run_dir(spark, "stream_overview_kpis")
    )


def stream_revenue_at_risk(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return stream_revenue_at_risk_at(
        spark, extract_stream_source(tables_dir), state_dir or new_run_dir(spark, "stream_revenue_at_risk")
    )


def stream_segment_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return stream_segment_counts_at(
        spark, extract_stream_source(tables_dir), state_dir or new_run_dir(spark, "stream_segment_counts")
    )


def stream_current_state(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return stream_current_state_at(
        spark, extract_stream_source(tables_dir), state_dir or new_run_dir(spark, "stream_current_state")
    )


def stream_quality_report(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return stream_quality_report_at(
        spark,
        extract_stream_source(tables_dir),
        read_table(spark, tables_dir, BATCHES_TABLE),
        state_dir or new_run_dir(spark, "stream_quality_report"),
    )
