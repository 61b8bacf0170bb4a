"""Current state, exactly-once batch loads and batch-wise mart refresh."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from churnscope.operators import marts, quality
from churnscope.operators.current_state import STATE_COLUMNS, latest_per_customer, merge_latest
from churnscope.operators.facts import segment_facts
from churnscope.plans import state_jobs
from churnscope.sources import partitions
from churnscope.sources.subscribers import CLEAN_COLUMNS, clean
from churnscope.sources.tables import read_subscriber_extract
from compare import assert_rows_equal
from conftest import tables_dir
from rows import counted, extract_rows

FOLDER = tables_dir("odd")


def scratch():
    return tempfile.mkdtemp(prefix="state-test-")


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def batch_ids(raw):
    return sorted(r[0] for r in raw.select("batch_id").distinct().collect())


def test_current_state_is_order_independent_and_idempotent(spark):
    raw = read_subscriber_extract(spark, FOLDER)
    rows = clean(raw)
    expected = rows_of(latest_per_customer(rows))
    ids = batch_ids(raw)
    random.Random(3).shuffle(ids)
    root = scratch()
    for b in ids + ids[:2]:  # every batch once, in shuffled order, then two again
        state_jobs.upsert_current_state(spark, rows.filter(F.col("batch_id") == b), root)
    got = rows_of(state_jobs.read_current_state(spark, root))
    assert_rows_equal(got, expected, ordered=False)


def test_late_row_never_replaces_a_newer_record(spark):
    def t(day):
        return dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc)

    newer = {"customerID": "L-1", "tenure": 20, "Churn": "Yes", "extracted_at": t(20), "loaded_at": t(20), "batch_id": 2}
    late = {"customerID": "L-1", "tenure": 15, "Churn": "No", "extracted_at": t(1), "loaded_at": t(25), "batch_id": 3}
    root = scratch()
    state_jobs.upsert_current_state(spark, clean(extract_rows(spark, newer)), root)
    skipped = state_jobs.upsert_current_state(spark, clean(extract_rows(spark, late, {"customerID": None})), root)
    state = state_jobs.read_current_state(spark, root).collect()
    assert [(r["customer_id"], r["tenure"], r["churn"]) for r in state] == [("L-1", 20, "Yes")]
    assert skipped == 1
    # A late row that is newer than what is stored does apply.
    newest = {**late, "extracted_at": t(22), "tenure": 22}
    state_jobs.upsert_current_state(spark, clean(extract_rows(spark, newest)), root)
    assert [r["tenure"] for r in state_jobs.read_current_state(spark, root).collect()] == [22]


def test_batch_load_resumes_without_loss_or_duplicates(spark):
    raw = read_subscriber_extract(spark, FOLDER)
    ids = batch_ids(raw)
    root = scratch()
    state_jobs.load_new_batches(spark, raw, root, batch_ids=ids[:3])
    state_jobs.load_new_batches(spark, raw, root, batch_ids=ids[2:5])  # one batch offered again
    # A run that stopped before its write was complete leaves files that no reader sees.
    unfinished = clean(raw.filter(F.col("batch_id") == ids[5])).select(*CLEAN_COLUMNS)
    unfinished.write.partitionBy("batch_id").parquet(f"{root}/.spark-staging-stopped")
    assert state_jobs.read_loaded_rows(spark, root).filter(F.col("batch_id") == ids[5]).count() == 0
    loaded = state_jobs.load_new_batches(spark, raw, root)
    again = state_jobs.load_new_batches(spark, raw, root)  # rerun loads nothing new
    assert rows_of(loaded) == rows_of(again)
    assert [r["batch_id"] for r in loaded.collect()] == ids
    expected = clean(raw).select(*CLEAN_COLUMNS)
    got = state_jobs.read_loaded_rows(spark, root)
    assert_rows_equal(rows_of(got), rows_of(expected), ordered=False)


def test_a_loaded_batch_is_not_written_again(spark):
    root = scratch()
    state_jobs.load_new_batches(spark, extract_rows(spark, {"batch_id": 1}), root)
    loaded = state_jobs.load_new_batches(spark, extract_rows(spark, {"batch_id": 1}, {"batch_id": 1}, {"batch_id": 2}), root)
    assert rows_of(loaded) == [(1, 1), (2, 1)]


def test_rows_without_a_batch_load_once(spark):
    raw = extract_rows(spark, {"batch_id": None}, {"batch_id": 7})
    root = scratch()
    for _ in range(2):
        loaded = state_jobs.load_new_batches(spark, raw, root)
        assert rows_of(loaded) == [(None, 1), (7, 1)]
        assert state_jobs.read_loaded_rows(spark, root).count() == 2


def test_mart_refresh_batch_by_batch_equals_full_mart(spark):
    raw = read_subscriber_extract(spark, FOLDER)
    ids = batch_ids(raw)
    root = scratch()
    state_jobs.refresh_revenue_at_risk(spark, raw, root, batch_ids=ids[::2])
    state_jobs.refresh_revenue_at_risk(spark, raw, root, batch_ids=ids[::2])  # rerun: skipped
    mart = state_jobs.refresh_revenue_at_risk(spark, raw, root)
    expected = marts.revenue_at_risk_all(segment_facts(clean(raw)))
    assert_rows_equal(rows_of(mart), rows_of(expected), ordered=True)


def test_stored_state_keeps_all_clean_columns(spark):
    root = scratch()
    state_jobs.upsert_current_state(spark, clean(extract_rows(spark, {"gender": "Female"})), root)
    stored = spark.read.parquet(root)
    assert set(stored.columns) == {*CLEAN_COLUMNS, "extracted_at", "bucket"} and stored.first()["gender"] == "Female"
    assert state_jobs.read_current_state(spark, root).columns == STATE_COLUMNS


def test_an_upsert_reads_its_rows_twice(spark):
    root = scratch()
    for tenure in (1, 2):
        given = [{"customerID": i, "tenure": tenure, "batch_id": tenure} for i in ("a", "b", None, None)]
        rows, read = counted(extract_rows(spark, *given))
        assert state_jobs.upsert_current_state(spark, clean(rows), root) == 2
        assert read.value == 2 * 4  # to find their customers' buckets, and to merge them
    state = state_jobs.read_current_state(spark, root).collect()
    assert sorted((r.customer_id, r.tenure) for r in state) == [("a", 2), ("b", 2)]


def test_nothing_to_upsert_changes_nothing(spark):
    root = scratch()
    state_jobs.upsert_current_state(spark, clean(extract_rows(spark, {})), root)
    assert state_jobs.upsert_current_state(spark, clean(extract_rows(spark, {}).limit(0)), root) == 0
    assert state_jobs.upsert_current_state(spark, clean(extract_rows(spark, {"customerID": None})), root) == 1
    assert state_jobs.read_current_state(spark, root).count() == 1


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_move_once_and_unsorted_into_the_current_state(spark):
    rows = clean(extract_rows(spark, {}))
    before, moved = plan_of(merge_latest(rows, rows)).split("Exchange")
    assert "Aggregate" in before and "Aggregate" not in moved and "Sort" not in moved


def test_customers_with_very_many_rows_are_reduced_before_they_move(spark, monkeypatch):
    monkeypatch.setattr(partitions, "CROWDED_ROWS", 5)
    many = [{"customerID": "many", "tenure": t, "batch_id": t} for t in range(20)]
    rows = clean(extract_rows(spark, *many, {"customerID": "one"}, {"customerID": None}))
    gathered = partitions.gather_customers(rows, lambda some: latest_per_customer(some, rows.columns))
    assert sorted((r.customer_id, r.tenure) for r in gathered.collect()) == [("many", 19), ("one", 10)]
    assert sorted((r.customer_id, r.tenure) for r in merge_latest(None, rows).collect()) == [("many", 19), ("one", 10)]


def test_new_batches_are_found_without_moving_rows(spark):
    rows = extract_rows(spark, {"batch_id": 1})
    plan = plan_of(state_jobs._not_in(rows, state_jobs.read_loaded_rows(spark, scratch())))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_the_current_quality_report_sorts_no_rows_before_they_move(spark):
    report = plan_of(quality.current_state_quality_report(clean(extract_rows(spark, {}))))
    assert "SortAggregate" in report and "SortAggregate" not in report.split("Exchange")[-1]
