"""Loading and data-quality jobs over the tables in a folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import quality
from churnscope.sources.csv_records import steady_blocks
from churnscope.sources.subscribers import CLEAN_COLUMNS, RAW_TO_CLEAN, clean, read_subscriber_csv
from churnscope.sources.subscribers import load_clean_subscribers as clean_table
from churnscope.sources.tables import (
    BATCHES_TABLE,
    LEVELS_TABLE,
    new_run_dir,
    read_subscriber_extract,
    read_table,
    require_path,
)

log = logging.getLogger(__name__)


def load_clean_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the extract with its declared schema and write the clean table.

    Returns the written table, so later steps read typed Parquet instead of
    re-parsing the extract.
    """
    out = f"{new_run_dir(spark, 'clean_subscribers')}/rows"
    clean_table(read_subscriber_extract(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out).select(*CLEAN_COLUMNS)


def safe_cast_total_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.safe_cast_audit(read_subscriber_extract(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven data-quality checks; failures are reported, not raised."""
    rows = clean(read_subscriber_extract(spark, tables_dir))
    return quality.quality_report(rows, read_table(spark, tables_dir, BATCHES_TABLE))


def current_state_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven data-quality checks over the newest record per customer."""
    return quality.current_state_quality_report(clean(read_subscriber_extract(spark, tables_dir)))


def quality_report_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = clean(read_subscriber_extract(spark, tables_dir))
    return quality.quality_report_by_batch(rows, read_table(spark, tables_dir, BATCHES_TABLE))


def duplicate_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_customer_ids(clean(read_subscriber_extract(spark, tables_dir)))


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_distinct_customers(read_subscriber_extract(spark, tables_dir))


def invalid_category_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = clean(read_subscriber_extract(spark, tables_dir))
    return quality.invalid_category_values(rows, read_table(spark, tables_dir, LEVELS_TABLE))


def batch_manifest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_subscriber_extract(spark, tables_dir)
    return quality.batch_manifest_reconciliation(raw, read_table(spark, tables_dir, BATCHES_TABLE))


def late_record_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: rows captured over a week before landing, and those behind a newer capture."""
    rows = clean(read_subscriber_extract(spark, tables_dir))
    return quality.late_record_audit(rows, read_table(spark, tables_dir, BATCHES_TABLE))


def split_accepted_and_quarantined(spark: SparkSession, rows: DataFrame, levels: DataFrame, out_dir: str) -> dict:
    """Write the tables ``accepted`` (clean rows) and ``quarantined`` (clean rows with ``reasons``).

    Returns the number of rows in each, as counted in what was written.
    """
    classified = quality.classify_rows(rows, levels)
    counts = {}
    for status, columns in (("accepted", CLEAN_COLUMNS), ("quarantined", [*CLEAN_COLUMNS, "reasons"])):
        path = f"{out_dir}/{status}"
        classified.filter(F.col("status") == status).select(*columns).write.parquet(path)
        counts[status] = spark.read.parquet(path).count()
    return counts


def quarantine_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking at least one data-quality rule, with their reason codes.

    The numbers of accepted and quarantined rows go to the log.
    """
    rows = clean(read_subscriber_extract(spark, tables_dir))
    levels = read_table(spark, tables_dir, LEVELS_TABLE)
    out_dir = new_run_dir(spark, "quarantine")
    counts = split_accepted_and_quarantined(spark, rows, levels, out_dir)
    log.info("%d rows accepted, %d quarantined in %s", counts["accepted"], counts["quarantined"], out_dir)
    return spark.read.parquet(f"{out_dir}/quarantined").select(*quality.QUARANTINE_COLUMNS)


def category_value_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows with stray category spellings repaired, written as a table."""
    out = f"{new_run_dir(spark, 'repaired_subscribers')}/rows"
    rows = clean(read_subscriber_extract(spark, tables_dir))
    quality.repair_category_values(rows, read_table(spark, tables_dir, LEVELS_TABLE)).write.parquet(out)
    return spark.read.parquet(out).select("customer_id", "batch_id", *quality.REPAIRED_COLUMNS, "repaired")


def load_subscriber_csv(spark: SparkSession, path: str, table: str = "customers") -> DataFrame:
    """Load headed CSV files into a clean table that other programs can query by name.

    The table points to a new folder only once all rows are written there, so a
    missing path, another header or a malformed value leaves it as it was.
    """
    require_path(spark, path)
    out = f"{new_run_dir(spark, table)}/rows"
    with steady_blocks(spark):
        clean(read_subscriber_csv(spark, path)).select(*RAW_TO_CLEAN.values()).write.parquet(out)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{out}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, out, "parquet")
    return spark.table(table)
