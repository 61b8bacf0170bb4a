"""Dashboard export files and the ordered end-to-end run."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest

from churnscope.operators import marts
from churnscope.operators.facts import segment_facts
from churnscope.plans import pipeline
from churnscope.sources.subscribers import clean
from churnscope.sources.tables import read_subscriber_extract
from conftest import tables_dir

FOLDER = tables_dir("sf0.001")


def read_csv(path):
    with open(path, newline="", encoding="utf-8") as fh:
        return list(csv.reader(fh))


def test_export_writes_eight_headed_files(spark):
    out = tempfile.mkdtemp(prefix="marts-")
    facts = segment_facts(clean(read_subscriber_extract(spark, FOLDER))).cache()
    summary = {r["mart_name"]: r["rows"] for r in pipeline.export_marts(spark, facts, out).collect()}
    assert list(summary) == [name for name, _ in pipeline.DASHBOARD_MARTS]
    first = {}
    for name, build in pipeline.DASHBOARD_MARTS:
        path = os.path.join(out, name)
        assert os.path.isfile(path)
        lines = read_csv(path)
        mart = build(facts)
        assert lines[0] == mart.columns
        assert len(lines) - 1 == summary[name] == mart.count()
        for row in lines[1:]:
            for value in row:
                assert "E" not in value or not value.replace("E", "").replace("-", "").replace(".", "").isdigit()
        first[name] = lines
    risk = read_csv(os.path.join(out, "revenue_at_risk_by_segment.csv"))
    expected = [list(map(str, r))[:3] for r in marts.revenue_at_risk_all(facts).collect()]
    assert [r[:3] for r in risk[1:]] == expected
    money = risk[1][risk[0].index("projected_annual_revenue_at_risk")]
    assert len(money.split(".")[1]) <= 2
    pipeline.export_marts(spark, facts, out)  # a rerun replaces the files with identical content
    for name, _ in pipeline.DASHBOARD_MARTS:
        assert read_csv(os.path.join(out, name)) == first[name]
    assert not [f for f in os.listdir(out) if f.startswith("_staging")]
    facts.unpersist()


def test_run_analysis_steps_in_order(spark):
    out = tempfile.mkdtemp(prefix="run-")
    steps = pipeline.run_analysis(spark, FOLDER, out).collect()
    names = [r["step"] for r in steps]
    assert names == [
        "load_clean_subscribers",
        "load_summary",
        "quality_report",
        "churn_overview",
        "mrr_split",
        "tenure_curve",
        "churn_by_contract",
        "churn_by_internet_service",
        "churn_by_payment_method",
        "segment_churn_ranking",
        "significance_checks",
        "revenue_at_risk_top15",
        "realized_ltv_by_contract",
        "roi_scenario",
        "breakeven_effectiveness",
        "export_dashboard_marts",
    ]
    counts = dict((r["step"], r["rows"]) for r in steps)
    assert counts["load_clean_subscribers"] == read_subscriber_extract(spark, FOLDER).count()
    assert counts["quality_report"] == 7 and counts["export_dashboard_marts"] == 8
    assert os.path.isfile(os.path.join(out, "marts", "overview_kpis.csv"))


def test_missing_input_fails_with_its_path(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="empty-"), "nowhere")
    with pytest.raises(FileNotFoundError, match="nowhere"):
        pipeline.run_analysis(spark, missing, tempfile.mkdtemp(prefix="run-"))
