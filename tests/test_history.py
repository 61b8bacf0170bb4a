"""Customer history and the reports on it, against hand-worked rows and month-by-month brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnscope.operators import history
from churnscope.plans import history_jobs, reports
from churnscope.sources import partitions
from churnscope.sources.subscribers import clean
from churnscope.sources.tables import new_run_dir
from conftest import tables_dir
from rows import counted, extract_rows, segment_rows

UTC = dt.timezone.utc


def at(month: int, day: int = 5) -> dt.datetime:
    return dt.datetime(2026, month, day, 8, tzinfo=UTC)


def rows_of(df) -> list:
    return sorted((tuple(r) for r in df.collect()), key=str)


def batches(spark) -> dict[int, object]:
    """Made-up batches with repeated, late and contradicting records, and one customer in most rows."""
    rng = random.Random(4)
    found = {}
    for batch in range(1, 7):
        found[batch] = [
            {
                "customerID": rng.choice(["hot", "hot", "a", "b", "c", None]),
                "extracted_at": at(rng.randrange(1, 13), rng.randrange(1, 4)),
                "MonthlyCharges": rng.choice([10.0, 20.0, None]),
                "Churn": rng.choice(["No", "No", "Yes", None]),
                "batch_id": batch,
            }
            for _ in range(30)
        ]
    return found


def test_batches_in_any_order_or_twice_give_the_same_history(spark):
    given = batches(spark)
    merged = []
    for order in ([[1, 2, 3, 4, 5, 6]], [[6], [2], [5], [1], [2], [3], [4]], [[3, 1], [4, 5, 6, 2], [1]]):
        root = new_run_dir(spark, "history-test")
        for batch_ids in order:
            rows = clean(extract_rows(spark, *[r for b in batch_ids for r in given[b]]))
            result = history_jobs.merge_history(spark, rows, root)
        merged.append(rows_of(result))
    assert merged[0] == merged[1] == merged[2]
    open_versions = [r[0] for r in merged[0] if r[2] is None]
    assert sorted(open_versions) == sorted({r[0] for r in merged[0]})


def test_a_late_record_splits_a_past_version(spark):
    root = new_run_dir(spark, "history-test")
    first = [{"extracted_at": at(m), "batch_id": 1} for m in (1, 3, 5)]
    late = {"extracted_at": at(2), "batch_id": 2, "MonthlyCharges": 80.0}
    joined = {"extracted_at": at(2), "batch_id": 3, "MonthlyCharges": 90.0}

    def spans(rows):
        merged = history_jobs.merge_history(spark, clean(extract_rows(spark, *rows)), root)
        return sorted((r.valid_from.month, r.valid_to and r.valid_to.month, r.monthly_charges, r.records) for r in merged.collect())

    assert spans(first) == [(1, None, 70, 3)]
    assert spans([late]) == [(1, 2, 70, 1), (2, 3, 80, 1), (3, None, 70, 2)]
    assert spans([joined]) == [(1, 2, 70, 1), (2, 3, 90, 1), (3, None, 70, 2)]


def test_a_batch_that_comes_again_replaces_all_its_records(spark):
    root = new_run_dir(spark, "history-test")
    for ids in (["a", "b", "c", "d"], ["a"]):
        rows = clean(extract_rows(spark, *[{"customerID": i, "batch_id": 1} for i in ids]))
        merged = history_jobs.merge_history(spark, rows, root)
        assert sorted(r.customer_id for r in merged.collect()) == ids


def test_records_without_a_batch_id_are_replaced_like_any_batch(spark):
    root = new_run_dir(spark, "history-test")
    for ids in (["a", "b", None], ["b", None]):
        rows = clean(extract_rows(spark, *[{"customerID": i, "batch_id": None} for i in ids]))
        merged = history_jobs.merge_history(spark, rows, root)
        assert sorted(r.customer_id for r in merged.collect()) == [i for i in ids if i]


def test_a_first_load_reads_its_rows_twice(spark):
    rows, read = counted(extract_rows(spark, *[{"customerID": i} for i in ("a", "a", "b", None)]))
    history_jobs.merge_history(spark, clean(rows), new_run_dir(spark, "history-test"))
    assert read.value == 2 * 4  # to find their customers' buckets, and to store them


def test_one_pass_tells_which_buckets_change_and_which_are_left_empty(spark, monkeypatch):
    monkeypatch.setattr(partitions, "CROWDED_ROWS", 2)
    rows = [("goes", True, False), ("rests", False, True), (None, True, True)]
    rows += [("many", False, True)] * 3 + [("comes", True, True)] * 3
    given = spark.createDataFrame(rows, "customer_id string, changes boolean, stays boolean")
    found = partitions.spread(given, F.col("changes"), F.col("stays"))
    named = given.where("customer_id is not null").select("customer_id", partitions.customer_bucket().alias("b"))
    bucket = {r.customer_id: r.b for r in named.collect()}
    assert len(set(bucket.values())) == 4
    assert found.nameless == 1
    assert found.changed == {bucket["goes"], bucket["comes"]}
    assert found.changed - found.filled == {bucket["goes"]}
    assert [slot % partitions.CUSTOMER_BUCKETS for slot in found.crowded] == [bucket["comes"]]


def expected_movement(versions: list) -> list:
    """Every customer's state at every month end, looked up one by one."""
    by_customer = defaultdict(list)
    for r in versions:
        by_customer[r.customer_id].append((r.valid_from, r.churn == "No", r.monthly_charges or Decimal(0)))
    starts = [r.valid_from for r in versions]
    month, last, out = (min(starts).year, min(starts).month), (max(starts).year, max(starts).month), []
    while month <= last:
        following = (month[0] + month[1] // 12, month[1] % 12 + 1)
        begin, end = dt.datetime(*month, 1), dt.datetime(*following, 1)
        sums, n = defaultdict(Decimal), defaultdict(int)
        for states in by_customer.values():
            before = max((s for s in states if s[0] < begin), default=None)
            now = max((s for s in states if s[0] < end), default=None)
            was, active = bool(before and before[1]), bool(now and now[1])
            n["opening"] += was
            n["lost"] += was and not active
            sums["opening"] += before[2] if was else 0
            sums["closing"] += now[2] if active else 0
            sums["lost"] += before[2] if was and not active else 0
            sums["new"] += now[2] if active and not before else 0
            sums["back"] += now[2] if active and before and not was else 0
            change = now[2] - before[2] if was and active else 0
            sums["up"] += max(change, 0)
            sums["down"] += max(-change, 0)
        out.append((dt.date(*month, 1), n["opening"], n["lost"], *[float(sums[k]) for k in ("opening", "new", "back", "up", "down", "lost", "closing")]))
        month = following
    return out


def test_mrr_movement_equals_states_at_month_ends(spark):
    given = [r for rows in batches(spark).values() for r in rows]
    given += [{"customerID": "old", "extracted_at": dt.datetime(2024, 11, 30, 23, 59, tzinfo=UTC)}]
    versions = history.versions(history.customer_records(clean(extract_rows(spark, *given))))
    rows = [tuple(r) for r in history.mrr_movement_by_month(versions).collect()]
    local = [r for r in versions.collect()]
    assert rows == expected_movement(local) and len(rows) == 26
    for r, following in zip(rows, rows[1:]):
        assert math.isclose(r[9], r[3] + r[4] + r[5] + r[6] - r[7] - r[8]) and r[9] == following[3]
    assert history.mrr_movement_by_month(versions.limit(0)).collect() == []


def test_survival_counts_active_customers_only_while_observed(spark):
    lives = [(1, "Yes"), (1, "No"), (2, "Yes"), (4, "Yes"), (4, "No"), (-1, "Yes"), (3, "Maybe"), (None, "No")]
    given = [{"customerID": f"c{i}", "tenure": t, "Churn": c} for i, (t, c) in enumerate(lives)]
    given += [{"customerID": "c0", "tenure": 9, "Churn": "No", "extracted_at": dt.datetime(2025, 1, 1, tzinfo=UTC)}]
    got = [tuple(r)[1:] for r in history.retention_survival_curve(clean(extract_rows(spark, *given))).collect()]
    expected = [(0, 5, 0, 0.0, 1.0), (1, 5, 1, 0.2, 0.8), (2, 3, 1, 1 / 3, 0.8 * 2 / 3), (3, 2, 0, 0.0, 0.8 * 2 / 3), (4, 2, 1, 0.5, 0.8 / 3)]
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert all(math.isclose(a, b) for x, y in zip(got, expected) for a, b in zip(x[3:], y[3:]))


def test_outreach_list_ranks_segments_by_their_summed_loss(spark):
    given = segment_rows(60, "risky", 30, MonthlyCharges=100.0)
    given += segment_rows(60, "mild", 6, MonthlyCharges=50.0, Contract="One year")
    given += segment_rows(49, "small", 40, Contract="Two year")
    given += [{"customerID": "risky-00059", "MonthlyCharges": None, "extracted_at": at(2)}] * 2
    rows = history.retention_outreach_list(history.newest_records(clean(extract_rows(spark, *given)))).collect()
    assert len(rows) == len({r.customer_id for r in rows}) == 30 + 54
    assert [r.segment_rank for r in rows] == [1] * 30 + [2] * 54
    assert (rows[0].customer_id, rows[0].expected_annual_loss) == ("risky-00030", 600.0)
    assert math.isclose(rows[0].breakeven_effectiveness_pct, 100 * 50 / 600)
    assert (rows[29].customer_id, rows[29].expected_annual_loss, rows[29].breakeven_effectiveness_pct) == ("risky-00059", None, None)


def test_outreach_list_of_the_tables_holds_each_customer_once(spark):
    rows = history_jobs.retention_outreach_list(spark, tables_dir("odd")).collect()
    assert len(rows) == len({r.customer_id for r in rows}) > 0
    keys = [(r.segment_rank, r.expected_annual_loss is None, -(r.expected_annual_loss or 0), r.customer_id) for r in rows]
    assert keys == sorted(keys)


def test_autopay_value_needs_enough_customers_on_both_sides(spark):
    bank, card = {"PaymentMethod": "Bank transfer (automatic)"}, {"PaymentMethod": "Credit card (automatic)"}
    given = segment_rows(50, "e", 20) + segment_rows(25, "b", 5, **bank) + segment_rows(25, "c", 0, **card)
    given += segment_rows(50, "e2", 20, Contract="One year") + segment_rows(49, "b2", 5, Contract="One year", **bank)
    current = history.newest_records(clean(extract_rows(spark, *given)))
    rows = [tuple(r) for r in history.autopay_migration_value(current).collect()]
    assert rows == [("Month-to-month", "Fiber optic", 30, 2100.0, 0.4, 0.1, 7560.0)]


def test_columns_are_reported_together(spark):
    given = [{"PaperlessBilling": "Yes", "SeniorCitizen": 1, "Churn": "Yes"}, {"SeniorCitizen": None}, {"PaperlessBilling": "yes "}]
    from churnscope.operators import marts

    rows = clean(extract_rows(spark, *given))
    got = {tuple(r) for r in marts.churn_by_column(rows, "paperless_billing", "senior_citizen", "paperless_billing").collect()}
    assert got == {
        ("paperless_billing", "Yes", 2, 1, 50.0),
        ("paperless_billing", "yes ", 1, 0, 0.0),
        ("senior_citizen", "1", 1, 1, 100.0),
        ("senior_citizen", "0", 1, 0, 0.0),
        ("senior_citizen", None, 1, 0, 0.0),
    }
    ltv = [tuple(r) for r in marts.realized_ltv_by_column(rows, "senior_citizen", "paperless_billing").collect()]
    assert ltv == [("paperless_billing", "Yes", 1, 700.0, 10.0), ("senior_citizen", "1", 1, 700.0, 10.0)]


@pytest.mark.parametrize("folder", ["odd"])
def test_customers_of_each_dimension_sum_to_all_rows(spark, folder):
    rows = reports.churn_by_column(spark, tables_dir(folder)).groupBy("dimension").sum("customers").collect()
    assert {r[1] for r in rows} == {reports.clean_rows(spark, tables_dir(folder)).count()}
