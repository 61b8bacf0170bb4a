"""Streaming jobs: stop after some files, restart from the checkpoint, same result."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from churnscope.operators import marts, quality
from churnscope.operators.current_state import latest_per_customer
from churnscope.operators.facts import segment_facts
from churnscope.sources import partitions
from churnscope.sources.subscribers import clean
from churnscope.sources.tables import read_subscriber_extract, read_table
from churnscope.streaming import jobs
from compare import assert_rows_equal
from conftest import tables_dir
from rows import extract_rows

FOLDER = tables_dir("odd")


def rows_of(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def batch_files():
    """The extract split into one file per batch, in landing order."""
    table = pq.read_table(os.path.join(FOLDER, "subscriber_extract.parquet"))
    out = tempfile.mkdtemp(prefix="landing-")
    batches = sorted(set(table.column("batch_id").to_pylist()))
    files = []
    for i, b in enumerate(batches):
        part = table.filter(pc.equal(table.column("batch_id"), b))
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        files.append(path)
    return files


def land(files):
    """A fresh landing folder holding ``files`` (more can be added later)."""
    folder = tempfile.mkdtemp(prefix="landing-")
    add(folder, files)
    return folder


def add(folder, files):
    for f in files:
        os.link(f, os.path.join(folder, f"subscriber_extract-{os.path.basename(f)}"))


def run_twice(spark, batch_files, run):
    """Run a stream over half the files, land the rest, restart from the checkpoint."""
    half = len(batch_files) // 2
    folder = land(batch_files[:half])
    source = os.path.join(folder, "subscriber_extract*.parquet")
    root = tempfile.mkdtemp(prefix="stream-")
    run(source, root)
    add(folder, batch_files[half:])
    return run(source, root)


def test_overview_kpis_survive_restart(spark, batch_files):
    got = run_twice(spark, batch_files, lambda src, root: jobs.stream_overview_kpis_at(spark, src, root, files_per_trigger=2))
    expected = marts.overview_kpis(segment_facts(clean(read_subscriber_extract(spark, FOLDER))))
    assert rows_of(got) == rows_of(expected)


def test_revenue_at_risk_survives_restart(spark, batch_files):
    got = run_twice(spark, batch_files, lambda src, root: jobs.stream_revenue_at_risk_at(spark, src, root))
    expected = marts.revenue_at_risk_all(segment_facts(clean(read_subscriber_extract(spark, FOLDER))))
    assert_rows_equal(rows_of(got), rows_of(expected), ordered=True)


def test_segment_counts_survive_restart(spark, batch_files):
    from pyspark.sql import functions as F

    got = run_twice(spark, batch_files, lambda src, root: jobs.stream_segment_counts_at(spark, src, root))
    rows = clean(read_subscriber_extract(spark, FOLDER))
    expected = rows.groupBy("contract", "internet_service", "payment_method").agg(
        F.count(F.lit(1)),
        F.count_if(F.col("churn") == "Yes"),
        F.count_if(F.col("churn") == "No"),
        F.sum(F.when(F.col("churn") == "No", F.col("monthly_charges"))).cast("double"),
    )
    assert_rows_equal(rows_of(got), rows_of(expected), ordered=False)


def test_current_state_survives_restart(spark, batch_files):
    got = run_twice(spark, batch_files, lambda src, root: jobs.stream_current_state_at(spark, src, root))
    expected = latest_per_customer(clean(read_subscriber_extract(spark, FOLDER)))
    assert_rows_equal(rows_of(got), rows_of(expected), ordered=False)


def test_quality_report_counts_duplicates_across_micro_batches(spark, batch_files):
    batches = read_table(spark, FOLDER, "extract_batches")
    got = run_twice(spark, batch_files, lambda src, root: jobs.stream_quality_report_at(spark, src, batches, root))
    expected = quality.quality_report(clean(read_subscriber_extract(spark, FOLDER)), batches)
    assert rows_of(got) == rows_of(expected)


def test_streamed_customers_with_very_many_rows_keep_their_newest_record(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitions, "CROWDED_ROWS", 5)
    many = [{"customerID": "many", "tenure": t, "batch_id": t} for t in range(20)]
    extract_rows(spark, *many, {"customerID": "one"}).write.parquet(f"{tmp_path}/landed")
    state = jobs.stream_current_state_at(spark, f"{tmp_path}/landed", f"{tmp_path}/state")
    assert sorted((r.customer_id, r.tenure) for r in state.collect()) == [("many", 19), ("one", 10)]
