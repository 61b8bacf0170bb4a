"""Cohorts of accounts against a hand-worked table (made-up accounts)."""

from __future__ import annotations

import datetime as dt

from churnscope.operators.cohorts import cohort_retention
from churnscope.plans.history_jobs import cohort_retention as cohort_job
from conftest import tables_dir

SCHEMA = "customer_id string, opened_on date, closed_on date"


def test_cohorts_count_calendar_months_without_gaps(spark):
    day = dt.date
    given = [
        ("a", day(2026, 1, 31), day(2026, 2, 1)),
        ("b", day(2026, 1, 1), day(2026, 1, 1)),
        ("c", day(2026, 1, 9), None),
        ("d", day(2026, 1, 9), day(2026, 4, 10)),
        ("wrong", day(2026, 1, 9), day(2026, 1, 8)),
        ("e", day(2026, 3, 2), day(2026, 4, 9)),
        ("f", day(2026, 4, 2), None),
        ("later", day(2026, 4, 10), None),
    ]
    rows = cohort_retention(spark.createDataFrame(given, SCHEMA), day(2026, 4, 10)).collect()
    january, march = day(2026, 1, 1), day(2026, 3, 1)
    assert [tuple(r) for r in rows] == [
        (january, 0, 4, 1, 3, 0.75), (january, 1, 4, 1, 2, 0.5), (january, 2, 4, 0, 2, 0.5), (march, 0, 1, 0, 1, 1.0),
    ]
    assert cohort_retention(spark.createDataFrame([], SCHEMA), day(2026, 4, 10)).collect() == []


def test_retained_accounts_follow_from_the_month_before(spark):
    before = {}
    for r in cohort_job(spark, tables_dir("odd")).collect():
        assert r.retained + r.closed == (before[r.cohort_month] if r.months_since_opening else r.accounts)
        before[r.cohort_month] = r.retained
    assert before
