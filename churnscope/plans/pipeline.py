"""The whole analysis as one job: raw extract in, dashboard marts out.

The extract is parsed once into a clean Parquet table; every later step
reads that table, and all report marts derive from one small, cached
segment-facts frame, so a full run scans the rows a handful of times
(load, quality checks, facts) instead of once per report.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import facts as facts_ops
from churnscope.operators import marts, quality, scenario, significance
from churnscope.sources.sinks import count_data_lines, write_csv_file
from churnscope.sources.subscribers import load_clean_subscribers, read_extract
from churnscope.sources.tables import (
    BATCHES_TABLE,
    EXTRACT_TABLE,
    new_run_dir,
    require_path,
    table_path,
)

log = logging.getLogger(__name__)

EXPORT_STATUS = "export complete"


def _roi(facts: DataFrame) -> DataFrame:
    return scenario.roi_mart(scenario.campaign_economics(scenario.top_risk_segment(facts)))


# Dashboard marts: file name and how it derives from the segment facts.
DASHBOARD_MARTS: list[tuple[str, Callable[[DataFrame], DataFrame]]] = [
    ("overview_kpis.csv", marts.overview_kpis),
    ("churn_by_tenure_bucket.csv", marts.tenure_curve),
    ("churn_by_contract.csv", lambda f: marts.churn_by_dimension(f, "contract")),
    ("churn_by_internet_service.csv", lambda f: marts.churn_by_dimension(f, "internet_service")),
    ("churn_by_payment_method.csv", lambda f: marts.churn_by_dimension(f, "payment_method")),
    ("revenue_at_risk_by_segment.csv", marts.revenue_at_risk_all),
    ("significance_checks.csv", significance.significance_checks_from_facts),
    ("retention_roi_scenario.csv", _roi),
]


def export_marts(spark: SparkSession, facts: DataFrame, out_dir: str) -> DataFrame:
    """Write the eight dashboard marts as headed CSV files; one row per file.

    The one-row table ``export_status`` next to them is written last: readers
    that find its row know that all files are there.
    """
    written = []
    for file_name, build in DASHBOARD_MARTS:
        path = write_csv_file(build(facts), out_dir, file_name)
        written.append((file_name, count_data_lines(spark, path)))
    status = spark.range(1).select(F.lit(EXPORT_STATUS).alias("status"), F.lit(len(written)).alias("marts"))
    status.write.mode("overwrite").parquet(f"{out_dir}/export_status")
    log.info("%s: %d marts in %s", EXPORT_STATUS, len(written), out_dir)
    return spark.createDataFrame(written, "mart_name string, rows bigint")


def export_dashboard_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the extract, derive the marts and write them as CSV files."""
    rows = load_clean_subscribers(read_extract(spark, table_path(tables_dir, EXTRACT_TABLE)))
    facts = facts_ops.segment_facts(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return export_marts(spark, facts, new_run_dir(spark, "dashboard_marts")).persist()
    finally:
        facts.unpersist()


def run_analysis(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Run every analysis step in order; a failing step stops the run.

    Steps and the rows each returns, in order: load, load summary, quality
    report, overview, MRR split, tenure curve, the three drivers, segment
    ranking, significance checks, revenue at risk (top 15), realised LTV,
    ROI scenarios, breakeven, and the export. Each result is stored below
    ``out_dir``/reports. Quality failures are reported, not fatal. A missing input fails with its path.
    """
    extract_path = table_path(tables_dir, EXTRACT_TABLE)
    batches_path = table_path(tables_dir, BATCHES_TABLE)
    require_path(spark, extract_path)
    require_path(spark, batches_path)

    clean_path = f"{out_dir}/clean_subscribers"
    load_clean_subscribers(read_extract(spark, extract_path)).write.parquet(clean_path)
    rows = spark.read.parquet(clean_path)
    batches = spark.read.parquet(batches_path)

    steps: list[tuple[str, int]] = [("load_clean_subscribers", rows.count())]
    facts = facts_ops.segment_facts(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        campaign = scenario.campaign_economics(scenario.top_risk_segment(facts))
        plan: list[tuple[str, Callable[[], DataFrame]]] = [
            ("load_summary", lambda: marts.load_summary(rows)),
            ("quality_report", lambda: quality.quality_report(rows, batches)),
            ("churn_overview", lambda: marts.churn_overview(facts)),
            ("mrr_split", lambda: marts.mrr_split(facts)),
            ("tenure_curve", lambda: marts.tenure_curve(facts)),
            ("churn_by_contract", lambda: marts.churn_by_dimension(facts, "contract")),
            ("churn_by_internet_service", lambda: marts.churn_by_dimension(facts, "internet_service")),
            ("churn_by_payment_method", lambda: marts.churn_by_dimension(facts, "payment_method")),
            ("segment_churn_ranking", lambda: marts.segment_churn_ranking(facts)),
            ("significance_checks", lambda: significance.significance_checks_from_facts(facts)),
            ("revenue_at_risk_top15", lambda: marts.revenue_at_risk_top(facts)),
            ("realized_ltv_by_contract", lambda: marts.realized_ltv_by_contract(facts)),
            ("roi_scenario", lambda: scenario.roi_scenario(campaign)),
            ("breakeven_effectiveness", lambda: scenario.breakeven_effectiveness(campaign)),
            ("export_dashboard_marts", lambda: export_marts(spark, facts, f"{out_dir}/marts")),
        ]
        for step, build in plan:
            # Written whole: counting alone would let Spark skip the report's own expressions.
            build().write.parquet(f"{out_dir}/reports/{step}")
            steps.append((step, spark.read.parquet(f"{out_dir}/reports/{step}").count()))
    finally:
        facts.unpersist()
    return spark.createDataFrame(steps, "step string, rows bigint")


def churn_analysis_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole analysis into a fresh output folder; one row per step."""
    return run_analysis(spark, tables_dir, new_run_dir(spark, "churn_analysis"))
