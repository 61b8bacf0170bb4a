"""Reports on the account register, against hand-worked rows and the laws they must keep."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from churnscope.operators import accounts, campaigns
from churnscope.plans import history_jobs
from churnscope.sources.tables import read_table
from conftest import tables_dir

START = dt.date(2026, 1, 1)
OPENED = dt.date(2024, 5, 1)
CUSTOMER = "customer_id string, contract string, internet_service string, payment_method string, monthly_charges decimal(12,2)"


def register_of(spark, rows: list):
    return spark.createDataFrame(rows, "customer_id string, opened_on date, closed_on date")


def segment(spark, sizes: dict):
    """Customers with a charge of 10, so many for each contract."""
    rows = [(f"{c}{i}", c, "DSL", "Mailed check", None) for c, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, CUSTOMER).withColumn("monthly_charges", F.lit(10).cast("decimal(12,2)"))


def test_backtest_compares_projection_and_outcome(spark):
    def closed(i: int, before: int, during: int) -> dt.date | None:
        if i < before:
            return dt.date(2025, 12, 31)
        return START if i < before + during else dt.date(2027, 1, 1) if i % 2 else None

    rows = [(f"a{i}", OPENED, closed(i, 10, 5)) for i in range(50)]
    rows += [(f"b{i}", OPENED, closed(i, 5, 20)) for i in range(50)]
    rows += [(f"c{i}", OPENED, None) for i in range(49)]  # too few
    rows += [(f"d{i}", OPENED, dt.date(2025, 1, 1)) for i in range(50)]  # none open
    rows += [("a50", START, None), ("a51", OPENED, dt.date(2024, 4, 30)), ("unknown", OPENED, None)]
    current = segment(spark, {"a": 52, "b": 50, "c": 49, "d": 50})
    got = [tuple(r)[:1] + tuple(r)[3:] for r in accounts.revenue_at_risk_backtest(register_of(spark, rows), current, START).collect()]
    assert got == [("a", 40, 400.0, 0.2, 960.0, 600.0, 1, 2), ("b", 45, 450.0, 0.1, 540.0, 2400.0, 2, 1)]


def test_later_closings_do_not_change_the_projection(spark):
    folder = tables_dir("sf0.001")
    register = read_table(spark, folder, "account_register")
    current = history_jobs.history.newest_records(history_jobs._rows(spark, folder))
    moved = F.when(F.col("closed_on") >= F.lit(START), dt.date(2030, 1, 1)).otherwise(F.col("closed_on"))
    projected = [
        {tuple(r)[:7] for r in accounts.revenue_at_risk_backtest(given, current, START, min_size=5).collect()}
        for given in (register, register.withColumn("closed_on", moved))
    ]
    assert projected[0] == projected[1] != set()


def test_churn_change_splits_into_rates_and_mix(spark):
    rows = [(f"a{i}", OPENED, dt.date(2025, 6, 1) if i < 2 else None) for i in range(10)]
    rows += [(f"b{i}", dt.date(2025, 3, 1), dt.date(2026, 3, 1) if i < 4 else None) for i in range(8)]
    rows += [("c0", dt.date(2026, 5, 1), None), ("unknown", OPENED, None)]
    current = segment(spark, {"a": 10, "b": 8, "c": 1})
    got = accounts.churn_change_by_segment(register_of(spark, rows), current, START).collect()
    assert [(r.contract, r.earlier_accounts, r.later_accounts, r.earlier_churn_rate, r.later_churn_rate) for r in got] == [
        ("a", 10, 8, 0.2, 0.0),
        ("b", 0, 8, None, 0.5),
    ]
    assert math.isclose(got[0].rate_effect, -0.2 * 0.75) and math.isclose(got[0].mix_effect, -0.5 * 0.1)
    assert got[1].rate_effect == 0 and math.isclose(got[1].mix_effect, 0.25)
    assert math.isclose(sum(r.rate_effect + r.mix_effect for r in got), 4 / 16 - 2 / 10)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_effects_sum_to_the_change_of_the_whole_rate(spark, folder):
    rows = history_jobs.churn_change_by_segment(spark, tables_dir(folder)).collect()
    rates = []
    for year in ("earlier", "later"):
        lost = sum(r[f"{year}_accounts"] * (r[f"{year}_churn_rate"] or 0) for r in rows)
        rates.append(lost / sum(r[f"{year}_accounts"] for r in rows))
    effects = sum(r.rate_effect + r.mix_effect for r in rows)
    assert math.isclose(effects, rates[1] - rates[0], abs_tol=1e-12)


def test_campaign_results_count_comparable_customers_only(spark):
    day, after = dt.date(2025, 8, 31), dt.date(2025, 9, 30)
    register = [(f"k{i}", OPENED, dt.date(2026, 2, 27) if i < 4 else None) for i in range(8)]
    register += [(f"t{i}", OPENED, dt.date(2026, 2, 27) if i < 2 else dt.date(2026, 2, 28)) for i in range(8)]
    register += [("both", OPENED, None), ("gone", OPENED, day), ("late", OPENED, None), ("new", after, None)]
    contacts = [(1, f"k{i}", day, True, None) for i in range(8)] + [(1, f"t{i}", day, False, 10.1) for i in range(8)]
    contacts += [(1, "t0", after, False, 7.2), (1, "t1", after, False, None)]  # contacted again
    contacts += [(1, "both", day, True, None), (1, "both", after, False, 5.0), (1, None, day, False, 5.0)]
    contacts += [(1, "gone", day, False, 5.0), (1, "new", day, False, 5.0), (1, "unknown", day, False, 5.0)]
    contacts += [(1, "late", dt.date(2026, 7, 2), False, 5.0), (2, "late", dt.date(2026, 1, 1), False, 0.0)]
    numbered = [(i, *c) for i, c in enumerate(contacts)]
    columns = "contact_id long, scenario_id long, customer_id string, selected_on date, is_control boolean, cost double"
    listed = spark.createDataFrame(numbered + numbered[8:12], columns)
    scenarios = spark.createDataFrame([(1, 15, 6), (2, 25, 12), (3, 35, 12)], "scenario_id long, effectiveness_pct int, horizon_months int")
    top = spark.createDataFrame([(200, 0.5, 40.0)], "active_customers long, churn_rate double, avg_monthly_bill double")
    given = (listed, register_of(spark, register), scenarios)
    got = [tuple(r) for r in campaigns.campaign_results(*given, top, dt.date(2027, 1, 1)).collect()]
    # 100 expected leavers, half of them kept for 6 months at 40, against 200 contacts at 11.
    assert got == [
        (1, 8, 8, 0.25, 0.5, 15, 50.0, 11.0, 445.5),
        (2, 1, 0, 0.0, None, 25, None, 0.0, None),
        (3, 0, 0, None, None, 35, None, None, None),
    ]
    without_segment = campaigns.campaign_results(*given, top.limit(0), dt.date(2027, 1, 1)).collect()
    assert [tuple(r)[:8] for r in without_segment] == [r[:8] for r in got] and without_segment[0].roi_pct is None
