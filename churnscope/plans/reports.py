"""Report jobs: read the tables from a folder, clean, aggregate, report.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds one
Parquet file per table (``subscriber_extract.parquet``,
``level_catalog.parquet``, ...), and returns a lazy DataFrame. Every job
scans the extract once; the marts are re-aggregations of the small
segment-facts frame, or of facts by fewer keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.labels import DEFAULT_TENURE_EDGES, tenure_bucket
from churnscope.operators import facts as facts_ops
from churnscope.operators import marts, scenario, significance
from churnscope.sources.subscribers import SEGMENT_DIMS, clean
from churnscope.sources.tables import (
    LEVELS_TABLE,
    SCENARIOS_TABLE,
    read_subscriber_extract,
    read_table,
)

# Alternative edges and size threshold used by the parameterised reports.
CUSTOM_TENURE_EDGES = (6, 12, 24, 48)
LARGE_SEGMENT_MIN_SIZE = 200


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean(read_subscriber_extract(spark, tables_dir))


def segment_facts(spark: SparkSession, tables_dir: str, edges=DEFAULT_TENURE_EDGES) -> DataFrame:
    return facts_ops.segment_facts(clean_rows(spark, tables_dir), edges)


def facts_by(spark: SparkSession, tables_dir: str, *keys: str, **edges) -> DataFrame:
    """Facts of one report, by no more keys than it shows."""
    return facts_ops.facts_by(clean_rows(spark, tables_dir), *keys, **edges)


# ----------------------------------------------------------------- overview


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, churned rows and rows without parsable lifetime charges."""
    return marts.load_summary(clean_rows(spark, tables_dir))


def churn_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall customers, churned customers and churn rate."""
    return marts.churn_overview(facts_by(spark, tables_dir))


def mrr_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current MRR, MRR lost to churn and the lost share."""
    return marts.mrr_split(facts_by(spark, tables_dir))


def overview_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported headline KPI row."""
    return marts.overview_kpis(facts_by(spark, tables_dir))


# ------------------------------------------------------------------- tenure


def tenure_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn by tenure bucket (0-3, 4-12, 13-24, 25+ months)."""
    return marts.tenure_curve(facts_by(spark, tables_dir, "tenure_bucket"))


def tenure_curve_custom_edges(spark: SparkSession, tables_dir: str, edges=CUSTOM_TENURE_EDGES) -> DataFrame:
    """Churn by tenure bucket cut at caller-chosen edges."""
    return marts.tenure_curve(facts_by(spark, tables_dir, "tenure_bucket", edges=edges))


def tenure_bucket_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenure bucket of every distinct stored tenure."""
    return marts.tenure_bucket_assign(clean_rows(spark, tables_dir), tenure_bucket(F.col("tenure")))


# ------------------------------------------------------------------ drivers


def churn_by_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.churn_by_dimension(facts_by(spark, tables_dir, "contract"), "contract")


def churn_by_internet_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.churn_by_dimension(facts_by(spark, tables_dir, "internet_service"), "internet_service")


def churn_by_payment_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.churn_by_dimension(facts_by(spark, tables_dir, "payment_method"), "payment_method")


def churn_by_column(
    spark: SparkSession, tables_dir: str, columns: Sequence[str] = ("paperless_billing", "senior_citizen")
) -> DataFrame:
    """Churn by any clean columns, all in one table."""
    return marts.churn_by_column(clean_rows(spark, tables_dir), *columns)


def churn_by_protection_addons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn of internet customers by number of protective add-on services (0-4)."""
    return marts.churn_by_protection_addons(clean_rows(spark, tables_dir))


def drivers_one_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three single-factor drivers from one grouping-sets pass."""
    return marts.drivers_one_pass(segment_facts(spark, tables_dir))


def flag_highest_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.flag_highest_driver(marts.drivers_one_pass(segment_facts(spark, tables_dir)))


# ----------------------------------------------------------------- segments


def segment_churn_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 15 segments of at least 50 customers by churn rate."""
    return marts.segment_churn_ranking(segment_facts(spark, tables_dir))


def segment_churn_rates_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.segment_churn_rates_all(segment_facts(spark, tables_dir))


def segment_churn_rates_large(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every segment of at least 200 customers."""
    return marts.segment_churn_rates_all(segment_facts(spark, tables_dir), LARGE_SEGMENT_MIN_SIZE)


def segment_churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.segment_churn_rate(segment_facts(spark, tables_dir))


def active_segment_mrr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.active_segment_mrr(segment_facts(spark, tables_dir))


def revenue_at_risk_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected revenue at risk of every qualifying segment, by dollars."""
    return marts.revenue_at_risk_all(segment_facts(spark, tables_dir))


def revenue_at_risk_large_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue at risk over segments of at least 200 customers."""
    return marts.revenue_at_risk_all(segment_facts(spark, tables_dir), LARGE_SEGMENT_MIN_SIZE)


def revenue_at_risk_top15(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.revenue_at_risk_top(segment_facts(spark, tables_dir))


def flag_top_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.flag_top_segment(segment_facts(spark, tables_dir))


def top_n_revenue_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.top_n_revenue_segments(segment_facts(spark, tables_dir))


def rank_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.rank_divergence(segment_facts(spark, tables_dir))


def segment_tenure_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn per tenure bucket within every segment of at least 50 customers."""
    return marts.segment_tenure_churn(segment_facts(spark, tables_dir))


def segment_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grouping-sets cube every mart can be derived from."""
    return facts_ops.segment_cube(segment_facts(spark, tables_dir))


def electronic_check_within_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.electronic_check_within_contract(facts_by(spark, tables_dir, "contract", "payment_method"))


# --------------------------------------------------------------------- LTV


def realized_ltv_by_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.realized_ltv_by_contract(facts_by(spark, tables_dir, "contract"))


def realized_ltv_by_dimension(
    spark: SparkSession, tables_dir: str, columns: Sequence[str] = ("payment_method", "internet_service")
) -> DataFrame:
    """Realised lifetime value of churned customers by any clean columns, all in one table."""
    return marts.realized_ltv_by_column(clean_rows(spark, tables_dir), *columns)


# ------------------------------------------------------------ significance


def chi2_electronic_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return significance.chi2_one_vs_rest(clean_rows(spark, tables_dir), *significance.ELECTRONIC_CHECK_TEST)


def chi2_fiber_optic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return significance.chi2_one_vs_rest(clean_rows(spark, tables_dir), *significance.FIBER_OPTIC_TEST)


def chi2_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return significance.chi2_one_vs_rest(clean_rows(spark, tables_dir), *significance.MALE_TEST)


def significance_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return significance.significance_checks(clean_rows(spark, tables_dir))


def chi2_one_vs_rest_all_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    levels = read_table(spark, tables_dir, LEVELS_TABLE)
    return significance.chi2_all_levels(facts_by(spark, tables_dir, *SEGMENT_DIMS), levels)


def segment_chi2_vs_rest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return significance.segment_chi2_vs_rest(facts_by(spark, tables_dir, *SEGMENT_DIMS))


# ---------------------------------------------------------------- campaign


def top_risk_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenario.top_risk_segment(segment_facts(spark, tables_dir))


def campaign_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenario.campaign_economics(top_risk_segment(spark, tables_dir))


def roi_scenario(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenario.roi_scenario(campaign_economics(spark, tables_dir))


def breakeven_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenario.breakeven_effectiveness(campaign_economics(spark, tables_dir))


def roi_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenario.roi_mart(campaign_economics(spark, tables_dir))


def scenario_grid_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    scenarios = read_table(spark, tables_dir, SCENARIOS_TABLE)
    return scenario.scenario_grid_roi(top_risk_segment(spark, tables_dir), scenarios)


def retention_roi_all_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    scenarios = read_table(spark, tables_dir, SCENARIOS_TABLE)
    return scenario.retention_roi_all_segments(segment_facts(spark, tables_dir), scenarios)
