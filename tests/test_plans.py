"""Physical plans: pruned scans, map-side aggregation, no products on rows."""

from __future__ import annotations

import re

import pytest

from churnscope.plans import quality_jobs, reports, state_jobs
from conftest import tables_dir

FOLDER = tables_dir("sf0.01")


def plan_of(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def scans(plan: str) -> list[str]:
    """Detail blocks of the Parquet scans (one string per scan node)."""
    blocks = plan.split("\n\n")
    return [b for b in blocks if re.match(r"\(\d+\) Scan parquet", b.strip())]


def read_schema(scan: str) -> set[str]:
    m = re.search(r"ReadSchema: struct<([^>]*)>", scan)
    return {f.split(":")[0] for f in m.group(1).split(",")} if m else set()


def test_revenue_at_risk_plan(spark):
    plan = plan_of(reports.revenue_at_risk_all(spark, FOLDER))
    extract_scans = [s for s in scans(plan) if "subscriber_extract" in s]
    assert len(extract_scans) == 1
    assert read_schema(extract_scans[0]) == {
        "tenure",
        "InternetService",
        "Contract",
        "PaymentMethod",
        "MonthlyCharges",
        "Churn",
    }
    assert "partial_" in plan or "HashAggregate" in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_overview_plan_is_one_pruned_scan(spark):
    plan = plan_of(reports.overview_kpis(spark, FOLDER))
    extract_scans = [s for s in scans(plan) if "subscriber_extract" in s]
    assert len(extract_scans) == 1
    assert "customerID" not in read_schema(extract_scans[0])


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        (reports.churn_overview, {"Churn"}),
        (reports.mrr_split, {"Churn", "MonthlyCharges"}),
        (reports.tenure_curve, {"Churn", "tenure"}),
        (reports.churn_by_contract, {"Churn", "Contract"}),
        (reports.realized_ltv_by_contract, {"Churn", "Contract", "MonthlyCharges", "tenure"}),
        (reports.electronic_check_within_contract, {"Churn", "Contract", "PaymentMethod"}),
        (reports.chi2_one_vs_rest_all_levels, {"Churn", "Contract", "InternetService", "PaymentMethod"}),
        (reports.segment_chi2_vs_rest, {"Churn", "Contract", "InternetService", "PaymentMethod"}),
    ],
)
def test_reports_scan_once_and_read_what_they_show(spark, report, columns):
    read = [read_schema(s) for s in scans(plan_of(report(spark, FOLDER))) if "subscriber_extract" in s]
    assert read == [columns]


def test_scenario_pairing_plans_no_product(spark):
    plan = plan_of(reports.retention_roi_all_segments(spark, FOLDER))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_quality_report_has_no_products(spark):
    plan = plan_of(quality_jobs.quality_report(spark, FOLDER))
    assert "Join" not in plan and "CartesianProduct" not in plan
    assert len([s for s in scans(plan) if "subscriber_extract" in s]) == 1


def test_current_state_reads_only_state_columns(spark):
    plan = plan_of(state_jobs.current_state_revenue_at_risk(spark, FOLDER))
    schema = read_schema([s for s in scans(plan) if "subscriber_extract" in s][0])
    assert "OnlineSecurity" not in schema and "gender" not in schema
    assert "Window" not in plan.split("\n")[0]
