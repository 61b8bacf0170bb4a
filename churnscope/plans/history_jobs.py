"""Jobs on past and present customer states over the tables in a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.operators import accounts, campaigns, cohorts, history
from churnscope.plans import reports, state_jobs
from churnscope.sources.partitions import (
    GATHERED_BY,
    Spread,
    customer_bucket,
    empty_partitions,
    gather_customers,
    path_exists,
    read_partitions,
    replace_gathered_partitions,
    spread,
)
from churnscope.sources.subscribers import EXTRACT_SCHEMA, SEGMENT_DIMS, clean
from churnscope.sources.tables import BATCHES_TABLE, SCENARIOS_TABLE, new_run_dir, read_subscriber_extract, read_table


RECORD_COLUMNS = ("customer_id", "extracted_at", *history.STATE)


def _no_rows(spark: SparkSession) -> DataFrame:
    return clean(spark.createDataFrame([], EXTRACT_SCHEMA))


def _stored_records(spark: SparkSession, table_root: str) -> DataFrame:
    schema = _no_rows(spark).select(*RECORD_COLUMNS, "batch_id").schema
    return read_partitions(spark, f"{table_root}/records", schema, filled="customer_id")


def _without(stored: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """The customers of all ``stored`` records, and whether each record goes with the batches."""
    going = batch_ids.select(F.col("batch_id").alias("_id"), F.lit(True).alias("_goes")).distinct()
    goes = F.coalesce("_goes", F.lit(False))
    return stored.join(going, F.col("batch_id").eqNullSafe(F.col("_id")), "left").select(
        "customer_id", goes.alias("changes"), (~goes).alias("stays")
    )


def _versions_schema(spark: SparkSession) -> T.StructType:
    return history.versions(history.customer_records(_no_rows(spark))).withColumn("bucket", customer_bucket()).schema


def read_history(spark: SparkSession, table_root: str) -> DataFrame:
    """The stored versions of all customers."""
    return read_partitions(spark, f"{table_root}/versions", _versions_schema(spark), filled="customer_id").drop("bucket")


def _renew_versions(spark: SparkSession, records: DataFrame, change: Spread, table_root: str) -> None:
    """Work out the versions of the customers in changed buckets again, from all ``records``."""
    found = records.where(customer_bucket().isin(list(change.changed))).select(*RECORD_COLUMNS)
    gathered = gather_customers(found, history.customer_records, change.crowded)
    changed = history.versions(history.customer_records(gathered, gathered_by=GATHERED_BY), GATHERED_BY)
    replace_gathered_partitions(changed.drop("_task"), f"{table_root}/versions", "bucket")
    emptied = [(b,) for b in change.changed - change.filled]
    if emptied:
        schema = _versions_schema(spark)
        empty_partitions(spark.createDataFrame(emptied, "bucket int"), f"{table_root}/versions", schema)


def merge_history(spark: SparkSession, rows: DataFrame, table_root: str) -> DataFrame:
    """Merge whole batches of clean rows into the stored history; returns the history.

    What each batch says of its customers is kept next to the versions, by batch.
    Only buckets with customers of the given batches are worked out again, from
    all batches. So a late record splits or joins past versions, and a batch that
    comes again replaces itself.
    """
    known = rows.where(F.col("customer_id").isNotNull())
    customers = known.select("customer_id", F.lit(True).alias("changes"), F.lit(True).alias("stays"))
    if path_exists(spark, f"{table_root}/records"):
        batches = F.broadcast(known.select("batch_id").distinct())
        customers = customers.unionByName(_without(_stored_records(spark, table_root), batches))
    change = spread(customers, F.col("changes"), F.col("stays"))
    # A batch lands in files of its own, so its rows lie together.
    replace_gathered_partitions(known.select(*RECORD_COLUMNS, "batch_id"), f"{table_root}/records", "batch_id")
    _renew_versions(spark, _stored_records(spark, table_root), change, table_root)
    return read_history(spark, table_root)


def withdraw_from_history(spark: SparkSession, batch_ids: DataFrame, table_root: str) -> DataFrame:
    """Undo what the batches in column ``batch_id`` did to the stored history; returns the history.

    Buckets with customers of these batches are worked out again from the other
    batches' records. The withdrawn records go last, so a run that stopped
    half-way is simply started again.
    """
    batch_ids = batch_ids.select("batch_id").dropna()
    stored = _stored_records(spark, table_root)
    withdrawn = stored.join(batch_ids, "batch_id", "left_semi")
    left = stored.join(batch_ids, "batch_id", "left_anti")
    change = spread(_without(stored, batch_ids), F.col("changes"), F.col("stays"))
    _renew_versions(spark, left, change, table_root)
    empty_partitions(withdrawn.select("batch_id"), f"{table_root}/records", stored.schema)
    return read_history(spark, table_root)


def subscriber_history(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every past state of each customer with the time span it was valid, kept in a stored table."""
    root = state_dir or new_run_dir(spark, "subscriber_history")
    return merge_history(spark, clean(read_subscriber_extract(spark, tables_dir)), root)


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean(read_subscriber_extract(spark, tables_dir))


def mrr_movement_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, reactivated, expanded, contracted and lost revenue of every month."""
    records = history.customer_records(_rows(spark, tables_dir))
    return history.mrr_movement_by_month(history.versions(records))


def retention_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customers still there after each month, per contract type."""
    return history.retention_survival_curve(_rows(spark, tables_dir))


def retention_outreach_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers that a retention campaign should contact, riskiest segment first."""
    return history.retention_outreach_list(history.newest_records(_rows(spark, tables_dir)))


def autopay_migration_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue kept if Electronic check payers churned like automatic payers."""
    return history.autopay_migration_value(history.newest_records(_rows(spark, tables_dir)))


def cohort_retention(
    spark: SparkSession, tables_dir: str, first_unobserved: dt.date = dt.date(2027, 1, 1)
) -> DataFrame:
    """Accounts by opening month: how many are left after each month."""
    return cohorts.cohort_retention(read_table(spark, tables_dir, "account_register"), first_unobserved)


def _register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "account_register")


def revenue_at_risk_backtest(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Revenue at risk as projected on a past day, next to what the following year really took."""
    current = history.newest_records(_rows(spark, tables_dir))
    return accounts.revenue_at_risk_backtest(_register(spark, tables_dir), current, start)


def churn_change_by_segment(spark: SparkSession, tables_dir: str, later_year: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Why yearly churn changed: segments leaving at other rates, or customers in other segments."""
    current = history.newest_records(_rows(spark, tables_dir), SEGMENT_DIMS)
    return accounts.churn_change_by_segment(_register(spark, tables_dir), current, later_year)


def campaign_results(
    spark: SparkSession, tables_dir: str, first_unobserved: dt.date = dt.date(2027, 1, 1)
) -> DataFrame:
    """What past retention campaigns cost and how many expected leavers stayed."""
    return campaigns.campaign_results(
        read_table(spark, tables_dir, "campaign_contacts"),
        _register(spark, tables_dir),
        read_table(spark, tables_dir, SCENARIOS_TABLE),
        reports.top_risk_segment(spark, tables_dir),
        first_unobserved,
    )


def withdraw_batches(spark: SparkSession, batch_ids: DataFrame, clean_root: str, history_root: str) -> DataFrame:
    """Take faulty batches back out of the clean table and the history; returns the history."""
    state_jobs.withdraw_loaded_batches(spark, batch_ids, clean_root)
    return withdraw_from_history(spark, batch_ids, history_root)


def batch_withdrawal(
    spark: SparkSession, tables_dir: str, source_system: str = "billing-export", state_dir: str | None = None
) -> DataFrame:
    """Load all batches, then withdraw those that one source system produced; returns the history."""
    root = state_dir or new_run_dir(spark, "batch_withdrawal")
    raw = read_subscriber_extract(spark, tables_dir)
    state_jobs.load_new_batches(spark, raw, f"{root}/clean")
    merge_history(spark, clean(raw), f"{root}/history")
    faulty = read_table(spark, tables_dir, BATCHES_TABLE).where(F.col("source_system") == source_system)
    return withdraw_batches(spark, faulty.select("batch_id"), f"{root}/clean", f"{root}/history")
