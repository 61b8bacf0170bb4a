"""Hand-made edge rows: empty input, nulls, bad values, ties and thresholds."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from churnscope.operators import facts as facts_ops
from churnscope.operators import marts, quality, scenario, significance
from churnscope.plans import quality_jobs
from churnscope.sources.subscribers import CLEAN_COLUMNS, clean
from rows import extract_rows, segment_rows


def facts_of(raw):
    return facts_ops.segment_facts(clean(raw))


def test_empty_input_gives_null_rates_and_no_rows(spark):
    raw = extract_rows(spark).limit(0)
    f = facts_of(raw)
    assert marts.overview_kpis(f).collect()[0].asDict() == {
        "total_customers": 0,
        "churned_customers": 0,
        "churn_rate_pct": None,
        "current_mrr": None,
        "mrr_lost_to_churn": None,
    }
    assert marts.load_summary(clean(raw)).collect()[0] == (0, 0, 0)
    assert marts.tenure_curve(f).count() == 0
    assert marts.revenue_at_risk_all(f).count() == 0
    top = scenario.top_risk_segment(f)
    assert scenario.roi_mart(scenario.campaign_economics(top)).count() == 0
    chi2 = significance.significance_checks(clean(raw)).collect()
    assert [r["chi2_statistic"] for r in chi2] == [None, None]
    assert [r["result"] for r in chi2] == ["Not significant", "Not significant"]


def test_quality_checks_count_each_failure(spark):
    raw = extract_rows(
        spark,
        {"customerID": "A"},
        {"customerID": "A"},  # duplicate id
        {"customerID": None},  # null id counts as a duplicate
        {"customerID": "B", "Churn": "Maybe"},
        {"customerID": "C", "Churn": None},  # null churn is not counted as invalid
        {"customerID": "D", "MonthlyCharges": -1.0},
        {"customerID": "E", "MonthlyCharges": None},
        {"customerID": "F", "tenure": -1},
        {"customerID": "G", "tenure": None},
        {"customerID": "H", "SeniorCitizen": 2},
        {"customerID": "I", "TotalCharges": " ", "tenure": 5},  # blank total after sign-up month
        {"customerID": "J", "TotalCharges": " ", "tenure": 0},  # blank total of a new account is fine
    )
    batches = spark.createDataFrame([(1, 12)], "batch_id bigint, declared_rows bigint")
    report = {r["check_name"]: (r["expected"], r["actual"], r["result"]) for r in quality.quality_report(clean(raw), batches).collect()}
    assert report == {
        "row_count_matches_expected": (12, 12, "PASS"),
        "no_duplicate_customer_id": (0, 2, "FAIL"),
        "churn_is_yes_or_no": (0, 1, "FAIL"),
        "monthly_charges_non_negative_and_not_null": (0, 2, "FAIL"),
        "tenure_non_negative_and_not_null": (0, 2, "FAIL"),
        "senior_citizen_is_0_or_1": (0, 1, "FAIL"),
        "total_charges_null_only_for_new_signups": (0, 1, "FAIL"),
    }


def test_quarantine_reasons(spark):
    raw = extract_rows(
        spark,
        {"customerID": "ok"},
        {"customerID": None, "Churn": "yes", "Contract": "month-to-month"},
        {"customerID": "x", "InternetService": "Fiber optic ", "PaymentMethod": None},
        {"customerID": "y", "SeniorCitizen": None, "TotalCharges": "n/a"},
    )
    levels = spark.createDataFrame(
        [("contract", "Month-to-month"), ("internet_service", "Fiber optic"), ("payment_method", "Electronic check")],
        "column_name string, level string",
    )
    got = {
        r["customer_id"]: (r["status"], r["reasons"])
        for r in quality.classify_rows(clean(raw), levels).collect()
    }
    assert got == {
        "ok": ("accepted", []),
        None: ("quarantined", ["bad_churn", "bad_contract", "null_customer_id"]),
        "x": ("quarantined", ["bad_internet_service", "bad_payment_method"]),
        "y": ("quarantined", ["bad_senior_citizen", "bad_total_charges"]),
    }


def test_null_segment_is_grouped_but_not_at_risk(spark):
    rows = segment_rows(60, "N", 20, PaymentMethod=None) + segment_rows(60, "S", 20)
    f = facts_of(extract_rows(spark, *rows))
    rates = marts.segment_churn_rates_all(f).collect()
    assert {r["payment_method"] for r in rates} == {None, "Electronic check"}
    risk = marts.revenue_at_risk_all(f).collect()
    assert [r["payment_method"] for r in risk] == ["Electronic check"]


def test_all_churned_segment_has_no_revenue_at_risk(spark):
    rows = segment_rows(55, "C", 55, Contract="One year") + segment_rows(60, "S", 20)
    f = facts_of(extract_rows(spark, *rows))
    assert [r["contract"] for r in marts.revenue_at_risk_all(f).collect()] == ["Month-to-month"]
    assert {r["contract"] for r in marts.segment_churn_rate(f).collect()} == {"One year", "Month-to-month"}


def test_size_threshold_counts_all_rows(spark):
    # 50 rows, of which 45 churned and 2 with another churn value: still qualifies.
    rows = segment_rows(50, "T", 45)
    rows[45]["Churn"] = "Maybe"
    rows[46]["Churn"] = None
    f = facts_of(extract_rows(spark, *rows))
    risk = marts.revenue_at_risk_all(f).collect()
    assert len(risk) == 1 and risk[0]["active_customers"] == 3
    assert risk[0]["historical_churn_rate_pct"] == 90.0
    assert marts.revenue_at_risk_all(f, min_size=51).count() == 0


def test_zero_expected_cell_is_not_significant(spark):
    rows = segment_rows(30, "P", 0, PaymentMethod="Mailed check") + segment_rows(30, "Q", 0)
    chi2 = significance.significance_checks(clean(extract_rows(spark, *rows))).collect()
    assert [r["chi2_statistic"] for r in chi2] == [None, None]
    assert chi2[0]["result"] == "Not significant"


def test_ties_at_the_limit_are_ordered_by_segment(spark):
    a = segment_rows(50, "A", 25, PaymentMethod="Mailed check")
    b = segment_rows(50, "B", 25, PaymentMethod="Bank transfer (automatic)")
    c = segment_rows(50, "C", 25, PaymentMethod="Electronic check")
    f = facts_of(extract_rows(spark, *(a + b + c)))
    top = marts.revenue_at_risk_top(f, k=2).collect()
    assert [r["payment_method"] for r in top] == ["Bank transfer (automatic)", "Electronic check"]
    assert scenario.top_risk_segment(f).collect()[0]["payment_method"] == "Bank transfer (automatic)"
    flags = [r["risk_flag"] for r in marts.flag_top_segment(f).collect()]
    assert flags == ["Top risk", "Other", "Other"]
    ranks = {r["payment_method"]: r["rank_by_dollars"] for r in marts.rank_divergence(f).collect()}
    assert set(ranks.values()) == {1}


def test_roi_arithmetic_on_published_figures(spark):
    # A top segment of 518 active customers, 789 of 1307 churned, active MRR
    # 45666.60: the published ROI table and its 7.8 % breakeven follow.
    campaign = spark.createDataFrame(
        [("Month-to-month", "Fiber optic", "Electronic check", 518, 789 / 1307, 45666.60 / 518)],
        "contract string, internet_service string, payment_method string, active_customers bigint, "
        "churn_rate double, avg_monthly_bill double",
    )
    mart = scenario.roi_mart(scenario.campaign_economics(campaign)).collect()
    assert [r["roi_pct"] for r in mart] == [91.6, 219.3, 347.0]
    assert [r["net_benefit"] for r in mart] == [23721.81, 56803.02, 89884.22]
    assert {r["breakeven_effectiveness_pct"] for r in mart} == {7.8}
    assert mart[0]["campaign_cost"] == 25900.0
    assert mart[0]["historical_churn_rate_pct"] == 60.4


def test_chi2_on_published_counts(spark):
    # 1071 of 2365 electronic-check payers churned vs 798 of 4678 others.
    counts = spark.createDataFrame([(2365, 1071, 1294, 7043, 1869, 5174)], "n_g long, c_g long, r_g long, n long, c long, r long")
    cols = significance.chi2_report_columns(*[F.col(c) for c in ("n_g", "c_g", "r_g", "n", "c", "r")])
    row = counts.select(*cols).collect()[0]
    assert row["chi2_statistic"] == 642.0
    assert row["group_churn_rate_pct"] == 45.3 and row["comparison_group_churn_rate_pct"] == 17.1
    assert row["result"] == "Significant (p < 0.05)"


def test_segment_tenure_churn_cells_and_gap(spark):
    # 60 Fiber rows: 20 new (tenure 2, 15 churned), 40 long-standing (tenure 30,
    # 5 churned, one with null tenure so it lands in the open bucket);
    # 10 DSL rows stay below the size threshold.
    rows = (
        segment_rows(20, "new", 15, tenure=2)
        + segment_rows(39, "old", 5, tenure=30)
        + [{"customerID": "old-null", "tenure": None, "TotalCharges": None}]
        + segment_rows(10, "dsl", 9, InternetService="DSL", tenure=-1)
    )
    facts = facts_ops.segment_facts(clean(extract_rows(spark, *rows)))
    got = [tuple(r) for r in marts.segment_tenure_churn(facts).collect()]
    assert got == [
        ("Month-to-month", "Fiber optic", "Electronic check", "0-3 months", 0, 20, 15, 75.0, 60, 33.3, 41.7),
        ("Month-to-month", "Fiber optic", "Electronic check", "25+ months", 3, 40, 5, 12.5, 60, 33.3, -20.8),
    ]


def test_current_state_checks_only_newest_records(spark):
    import datetime as dt

    early = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    rows = [
        # a bad tenure that a later capture of the same customer replaces
        {"customerID": "a", "tenure": -5, "extracted_at": early},
        {"customerID": "a", "tenure": 4},
        # a bad charge that stays current
        {"customerID": "b", "MonthlyCharges": -1.0},
        # a double load and a row without an id
        {"customerID": "c"},
        {"customerID": "c"},
        {"customerID": None},
    ]
    report = quality.current_state_quality_report(clean(extract_rows(spark, *rows)))
    got = {r["check_name"]: (r["expected"], r["actual"], r["result"]) for r in report.collect()}
    assert got["row_count_matches_expected"] == (3, 3, "PASS")
    assert got["no_duplicate_customer_id"] == (0, 0, "PASS")
    assert got["tenure_non_negative_and_not_null"] == (0, 0, "PASS")
    assert got["monthly_charges_non_negative_and_not_null"] == (0, 1, "FAIL")


def test_late_rows_behind_a_newer_capture(spark):
    import datetime as dt

    utc = dt.timezone.utc
    first_load = dt.datetime(2026, 3, 1, 9, tzinfo=utc)
    second_load = dt.datetime(2026, 3, 20, 9, tzinfo=utc)
    rows = [
        # batch 1: customer a captured on 28 Feb
        {"customerID": "a", "batch_id": 1, "extracted_at": dt.datetime(2026, 2, 28, tzinfo=utc), "loaded_at": first_load},
        # batch 2: an older capture of a lands late, behind the newer one already loaded
        {"customerID": "a", "batch_id": 2, "extracted_at": dt.datetime(2026, 2, 1, tzinfo=utc), "loaded_at": second_load},
        # batch 2: a late capture of a customer not seen before, and a timely row
        {"customerID": "b", "batch_id": 2, "extracted_at": dt.datetime(2026, 3, 2, tzinfo=utc), "loaded_at": second_load},
        {"customerID": "c", "batch_id": 2, "extracted_at": dt.datetime(2026, 3, 20, tzinfo=utc), "loaded_at": second_load},
        # a late row without an id is late but cannot be matched
        {"customerID": None, "batch_id": 2, "extracted_at": dt.datetime(2026, 1, 1, tzinfo=utc), "loaded_at": second_load},
    ]
    batches = spark.createDataFrame([(1, "one.csv"), (2, "two.csv")], "batch_id bigint, file_name string")
    got = [tuple(r) for r in quality.late_record_audit(clean(extract_rows(spark, *rows)), batches).collect()]
    assert got == [
        (1, "one.csv", 1, 0, 0.0, 0, 1.38),
        (2, "two.csv", 4, 3, 75.0, 1, 78.38),
    ]


def test_protection_addons_count_only_exact_yes_among_internet_customers(spark):
    rows = [
        {"customerID": "a", "OnlineSecurity": "Yes", "TechSupport": "Yes", "Churn": "Yes"},
        {"customerID": "b", "OnlineSecurity": "Yes", "TechSupport": "yes"},
        {"customerID": "c"},
        # no internet, and unknown internet: left out
        {"customerID": "d", "InternetService": "No", "OnlineSecurity": "No internet service"},
        {"customerID": "e", "InternetService": None, "OnlineSecurity": "Yes"},
    ]
    got = [tuple(r) for r in marts.churn_by_protection_addons(clean(extract_rows(spark, *rows))).collect()]
    assert got == [(0, 1, 0, 0.0), (1, 1, 0, 0.0), (2, 1, 1, 100.0)]


def test_quarantine_splits_every_row(spark):
    rows = clean(extract_rows(spark, {}, {}, {"Churn": "yes", "tenure": -1}))
    levels = spark.createDataFrame(
        [("contract", "Month-to-month"), ("internet_service", "Fiber optic"), ("payment_method", "Electronic check")],
        "column_name string, level string",
    )
    for given, expected in ((rows, (2, 1)), (rows.limit(0), (0, 0))):
        out = tempfile.mkdtemp(prefix="quarantine-test-")
        counts = quality_jobs.split_accepted_and_quarantined(spark, given, levels, out)
        assert (counts["accepted"], counts["quarantined"]) == expected
        assert spark.read.parquet(f"{out}/accepted").columns == CLEAN_COLUMNS
        reasons = [r["reasons"] for r in spark.read.parquet(f"{out}/quarantined").collect()]
        assert reasons == [["bad_churn", "bad_tenure"]] * expected[1]


def test_records_that_differ_in_where_a_null_stands_are_distinct(spark):
    rows = [{"Partner": None, "Dependents": "No"}, {"Partner": "No", "Dependents": None}, {"Partner": "No", "Dependents": None}]
    found = quality.duplicate_customer_ids(clean(extract_rows(spark, *rows))).collect()
    assert [(r["rows"], r["distinct_records"]) for r in found] == [(3, 2)]
