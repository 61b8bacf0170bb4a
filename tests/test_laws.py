"""Laws between jobs, and results that must not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnscope.operators import facts as facts_ops
from churnscope.operators import marts, quality, scenario
from churnscope.plans import quality_jobs, reports
from churnscope.sources.subscribers import clean
from churnscope.sources.tables import read_subscriber_extract, read_table
from compare import assert_rows_equal
from conftest import tables_dir

FOLDERS = ["odd", "sf0.01"]


def rows_of(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return tables_dir(request.param)


def test_cube_slices_reproduce_marts(spark, folder):
    cube = reports.segment_cube(spark, folder)
    overview = reports.overview_kpis(spark, folder).collect()[0]
    total = cube.filter(F.col("grouping_set") == "all").collect()[0]
    assert total["customers"] == overview["total_customers"]
    assert total["churned"] == overview["churned_customers"]
    assert round(total["mrr_active"], 2) == overview["current_mrr"]
    tenure = {r["tenure_bucket"]: r["customers"] for r in reports.tenure_curve(spark, folder).collect()}
    sliced = {r["tenure_bucket"]: r["customers"] for r in cube.filter(F.col("grouping_set") == "tenure_bucket").collect()}
    assert tenure == sliced
    contract = {r["contract"]: r["customers"] for r in reports.churn_by_contract(spark, folder).collect()}
    sliced = {r["contract"]: r["customers"] for r in cube.filter(F.col("grouping_set") == "contract").collect()}
    assert contract == sliced


def test_drivers_one_pass_equals_separate_drivers(spark, folder):
    one = reports.drivers_one_pass(spark, folder)
    for dim, job in [
        ("contract", reports.churn_by_contract),
        ("internet_service", reports.churn_by_internet_service),
        ("payment_method", reports.churn_by_payment_method),
    ]:
        part = one.filter(F.col("dimension") == dim).select("level", "customers", "churn_rate_pct")
        assert_rows_equal(rows_of(part), rows_of(job(spark, folder)), ordered=True)


def test_default_custom_edges_equal_tenure_curve(spark, folder):
    a = reports.tenure_curve_custom_edges(spark, folder, edges=(3, 12, 24))
    assert_rows_equal(rows_of(a), rows_of(reports.tenure_curve(spark, folder)), ordered=True)


def test_churn_by_column_contract_law(spark, folder):
    by_column = marts.churn_by_column(reports.clean_rows(spark, folder), "contract").select(
        "level", "customers", "churn_rate_pct"
    )
    assert_rows_equal(rows_of(by_column), rows_of(reports.churn_by_contract(spark, folder)), ordered=False)


def test_ltv_by_column_contract_law(spark, folder):
    by_column = marts.realized_ltv_by_column(reports.clean_rows(spark, folder), "contract").drop("dimension")
    assert_rows_equal(rows_of(by_column), rows_of(reports.realized_ltv_by_contract(spark, folder)), ordered=True)


def test_ranking_is_prefix_of_rates_all(spark, folder):
    all_rates = reports.segment_churn_rates_all(spark, folder).select(
        "contract", "internet_service", "payment_method", "customers", "churn_rate_pct"
    )
    assert_rows_equal(rows_of(all_rates.limit(15)), rows_of(reports.segment_churn_ranking(spark, folder)), ordered=True)


def test_scenario_grid_reproduces_roi_mart(spark, folder):
    grid = reports.scenario_grid_roi(spark, folder).filter(
        F.col("scenario_id").between(2**40 + 1, 2**40 + 3)
    ).orderBy("scenario_id")
    mart = reports.roi_mart(spark, folder)
    assert_rows_equal(
        rows_of(grid.select("campaign_cost", "customers_retained", "revenue_saved", "net_benefit", "roi_pct", "breakeven_effectiveness_pct")),
        rows_of(mart.select("campaign_cost", "customers_retained", "revenue_saved_annual", "net_benefit", "roi_pct", "breakeven_effectiveness_pct")),
        ordered=True,
    )


def test_all_segments_roi_contains_the_top_segment_grid(spark, folder):
    top = reports.top_risk_segment(spark, folder).collect()[0]
    everyone = reports.retention_roi_all_segments(spark, folder).filter(
        (F.col("contract") == top["contract"])
        & (F.col("internet_service") == top["internet_service"])
        & (F.col("payment_method") == top["payment_method"])
    )
    cols = ["scenario_id", "campaign_cost", "customers_retained", "revenue_saved", "net_benefit", "roi_pct", "breakeven_effectiveness_pct"]
    assert_rows_equal(
        rows_of(everyone.select(*cols).orderBy("scenario_id")),
        rows_of(reports.scenario_grid_roi(spark, folder).select(*cols)),
        ordered=True,
    )


def test_significance_checks_from_facts_equal_row_pass(spark, folder):
    from churnscope.operators import significance

    assert_rows_equal(
        rows_of(significance.significance_checks_from_facts(reports.segment_facts(spark, folder))),
        rows_of(reports.significance_checks(spark, folder)),
        ordered=True,
    )


def test_duplicate_law(spark, folder):
    dups = quality_jobs.duplicate_customer_ids(spark, folder)
    extra = dups.agg(F.sum(F.col("rows") - 1)).collect()[0][0] or 0
    null_ids = reports.clean_rows(spark, folder).filter(F.col("customer_id").isNull()).count()
    report = {r["check_name"]: r["actual"] for r in quality_jobs.quality_report(spark, folder).collect()}
    assert extra + null_ids == report["no_duplicate_customer_id"]


def test_approx_distinct_within_two_percent(spark, folder):
    row = quality_jobs.approx_distinct_customers(spark, folder).collect()[0]
    raw = read_subscriber_extract(spark, folder)
    exact = raw.select(F.count_distinct("customerID")).collect()[0][0]
    assert row["rows"] == raw.count()
    assert abs(row["approx_distinct_ids"] - exact) <= 0.02 * exact


def test_manifest_and_quality_agree(spark, folder):
    manifest = quality_jobs.batch_manifest_reconciliation(spark, folder)
    actual = manifest.agg(F.sum("actual_rows")).collect()[0][0]
    assert actual == read_subscriber_extract(spark, folder).count()


@pytest.mark.parametrize("partitions", [1, 7, 64])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    folder = tables_dir("sf0.01")
    rows = clean(read_subscriber_extract(spark, folder))
    base_facts = facts_ops.segment_facts(rows)
    shuffled = facts_ops.segment_facts(rows.repartition(partitions, F.rand(11)))
    for build in (marts.overview_kpis, marts.revenue_at_risk_all, marts.tenure_curve, marts.realized_ltv_by_contract):
        assert rows_of(build(shuffled)) == rows_of(build(base_facts))
    top = scenario.roi_mart(scenario.campaign_economics(scenario.top_risk_segment(shuffled)))
    assert rows_of(top) == rows_of(scenario.roi_mart(scenario.campaign_economics(scenario.top_risk_segment(base_facts))))
    levels = read_table(spark, folder, "level_catalog")
    assert sorted(rows_of(quality.invalid_category_values(rows.repartition(partitions), levels))) == sorted(
        rows_of(quality.invalid_category_values(rows, levels))
    )


def test_segment_tenure_cells_sum_to_segment_rates(spark, folder):
    cells = reports.segment_tenure_churn(spark, folder)
    summed = {
        (r["contract"], r["internet_service"], r["payment_method"]): (r["customers"], r["churned"], r["segment_customers"])
        for r in cells.groupBy("contract", "internet_service", "payment_method")
        .agg(F.sum("customers").alias("customers"), F.sum("churned").alias("churned"), F.max("segment_customers").alias("segment_customers"))
        .collect()
    }
    rates = {
        (r["contract"], r["internet_service"], r["payment_method"]): (r["customers"], r["churned"], r["customers"])
        for r in reports.segment_churn_rates_all(spark, folder).collect()
    }
    assert summed == rates


def test_late_audit_rows_equal_arrived_rows(spark, folder):
    audit = {r["batch_id"]: r["rows"] for r in quality_jobs.late_record_audit(spark, folder).collect()}
    arrived = {
        r["batch_id"]: r["actual_rows"]
        for r in quality_jobs.batch_manifest_reconciliation(spark, folder).collect()
        if r["actual_rows"] > 0
    }
    assert audit == arrived


def test_current_state_checks_count_the_current_customers(spark, folder):
    from churnscope.plans import state_jobs

    report = {r["check_name"]: r for r in quality_jobs.current_state_quality_report(spark, folder).collect()}
    kpis = state_jobs.current_state_overview_kpis(spark, folder).collect()[0]
    assert report["row_count_matches_expected"]["actual"] == kpis["total_customers"]
    assert report["no_duplicate_customer_id"]["actual"] == 0
