"""Results worked out by hand on small rows made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from churnscope.functions.numeric import parse_number_text
from churnscope.operators import marts, scenario
from churnscope.operators.facts import segment_facts
from churnscope.plans import pipeline, state_jobs
from churnscope.sources.sinks import write_csv_file
from churnscope.sources.subscribers import clean
from churnscope.streaming import jobs as streaming_jobs
from rows import extract_rows, segment_rows


@pytest.fixture(scope="module")
def facts(spark):
    """Two segments: 100 customers at 70 dollars, 40 churned; 50 at 100 dollars, 5 churned."""
    first = segment_rows(100, "A", 40)
    second = segment_rows(50, "B", 5, PaymentMethod="Mailed check", MonthlyCharges=100.0, tenure=30)
    return segment_facts(clean(extract_rows(spark, *first, *second))).cache()


def test_revenue_at_risk(facts):
    rows = [tuple(r)[2:] for r in marts.revenue_at_risk_all(facts).collect()]
    assert rows == [
        ("Electronic check", 60, 4200.0, 40.0, 1680.0, 20160.0),
        ("Mailed check", 45, 4500.0, 10.0, 450.0, 5400.0),
    ]
    assert [r["payment_method"] for r in marts.top_n_revenue_segments(facts, 1).collect()] == ["Electronic check"]
    ranks = {r["payment_method"]: r["rank_by_dollars"] for r in marts.rank_divergence(facts).collect()}
    assert ranks == {"Electronic check": 1, "Mailed check": 2}


def test_tenure_curve(facts):
    rows = [(r["customers"], r["churned"], r["churn_rate_pct"]) for r in marts.tenure_curve(facts).collect()]
    assert rows == [(100, 40, 40.0), (50, 5, 10.0)]


def test_every_segment_meets_every_scenario(spark, facts):
    scenarios = spark.createDataFrame(
        [(i, f"s{i}", 50.0, i % 90 + 1, 12) for i in range(300)],
        "scenario_id long, scenario_name string, cost_per_customer double, effectiveness_pct int, horizon_months int",
    )
    got = scenario.retention_roi_all_segments(facts, scenarios).collect()
    assert len({(r["payment_method"], r["scenario_id"]) for r in got}) == len(got) == 600


def test_numbers_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("12",), ("12\n",), (" 7.5 ",), ("1\n2",)], "t string")
    assert [r[0] for r in df.select(parse_number_text(F.col("t"))).collect()] == [12.0, None, 7.5, None]


def test_csv_files_keep_spaces_and_precision(spark):
    df = spark.createDataFrame([("Fiber optic ", 0.76421234567), (" x", 1.0)], "level string, roc_auc double")
    path = write_csv_file(df, tempfile.mkdtemp(prefix="csv-"), "a.csv")
    with open(path.removeprefix("file:"), newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [["level", "roc_auc"], ["Fiber optic ", "0.76421234567"], [" x", "1.0"]]


def test_jobs_go_on_from_their_state_folder(spark):
    tables, state = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="state-")
    declared = spark.createDataFrame([(1, 4)], "batch_id long, declared_rows long")
    declared.write.parquet(os.path.join(tables, "extract_batches.parquet"))
    rows = extract_rows(spark, {"customerID": "a"}, {"customerID": "a"}, {"customerID": "b"})
    rows.write.parquet(os.path.join(tables, "subscriber_extract.parquet"))
    loads = [state_jobs.incremental_batch_load(spark, tables, f"{state}/load").collect() for _ in range(2)]
    assert loads[0] == loads[1]

    def checks():
        report = streaming_jobs.stream_quality_report(spark, tables, f"{state}/quality").collect()
        return [r for r in report[0]][1:3], [r for r in report[1]][1:3]

    first = checks()
    later = {"customerID": "c", "extracted_at": dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)}
    extract_rows(spark, later).write.parquet(os.path.join(tables, "subscriber_extract_2.parquet"))
    second = checks()
    assert [str(v) for v in first[0] + first[1]] != [str(v) for v in second[0] + second[1]]
    assert first[1] == second[1]  # one repeated id before and after


def test_a_run_stores_its_reports_and_stops_at_a_failing_step(spark, monkeypatch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = tempfile.mkdtemp(prefix="run-")

    def fail(_):
        raise ValueError("no such report")

    monkeypatch.setattr(pipeline.marts, "tenure_curve", fail)
    with pytest.raises(ValueError, match="no such report"):
        pipeline.run_analysis(spark, folder, out)
    assert sorted(os.listdir(f"{out}/reports")) == ["churn_overview", "load_summary", "mrr_split", "quality_report"]
