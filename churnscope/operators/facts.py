"""Additive segment facts: one scan of the clean rows, every mart derives from it.

``segment_facts`` groups clean rows by (tenure bucket, contract, internet
service, payment method) and keeps only additive measures: row counts,
exact decimal money sums and the sums/counts behind averages. Because the
aggregate is map-side combined, each input partition collapses to at most
one row per group before the shuffle, so a hot segment holding a third of
all rows costs no more than a cold one, and the shuffle carries at most
``partitions x groups`` rows. All report marts (overview, tenure curve,
single-factor drivers, segment rankings, revenue at risk, realised LTV,
chi-square counts) are re-aggregations of this small frame.

Money stays ``decimal`` until the report edge, so sums are exact and do not
depend on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.labels import DEFAULT_TENURE_EDGES, tenure_bucket
from churnscope.sources.subscribers import SEGMENT_DIMS, is_active, is_churned

FACT_KEYS: list[str] = ["tenure_bucket", *SEGMENT_DIMS]

# Additive measures and how they roll up (all are sums except min_tenure).
ADDITIVE_MEASURES: list[str] = [
    "customers",
    "churned",
    "active",
    "mrr_all",
    "mrr_active",
    "mrr_lost",
    "ltv_sum_churned",
    "ltv_n_churned",
    "tenure_sum_churned",
    "tenure_n_churned",
]


def fact_measures() -> list[Column]:
    """Aggregate expressions of the additive measures over clean rows."""
    churned = is_churned()
    active = is_active()
    charge = F.col("monthly_charges")
    tenure = F.col("tenure")
    ltv = tenure * charge
    return [
        F.count(F.lit(1)).alias("customers"),
        F.count_if(churned).alias("churned"),
        F.count_if(active).alias("active"),
        F.sum(charge).alias("mrr_all"),
        F.sum(F.when(active, charge)).alias("mrr_active"),
        F.sum(F.when(churned, charge)).alias("mrr_lost"),
        F.sum(F.when(churned, ltv)).alias("ltv_sum_churned"),
        F.count(F.when(churned, ltv)).alias("ltv_n_churned"),
        F.sum(F.when(churned, tenure)).alias("tenure_sum_churned"),
        F.count(F.when(churned, tenure)).alias("tenure_n_churned"),
        F.min(tenure).alias("min_tenure"),
    ]


def rollup_measures() -> list[Column]:
    """Expressions that re-aggregate fact rows to a coarser grouping."""
    sums = [F.sum(m).alias(m) for m in ADDITIVE_MEASURES]
    return [*sums, F.min("min_tenure").alias("min_tenure")]


def facts_by(clean: DataFrame, *keys: str, edges: Sequence[int] = DEFAULT_TENURE_EDGES) -> DataFrame:
    """Additive measures per ``keys``, some of FACT_KEYS or none.

    For a single report: Spark drops the measures that it does not show and
    reads only the columns behind the others.
    """
    bucket = tenure_bucket(F.col("tenure"), edges).alias("tenure_bucket")
    return clean.groupBy(*[bucket if k == "tenure_bucket" else F.col(k) for k in keys]).agg(*fact_measures())


def segment_facts(
    clean: DataFrame, edges: Sequence[int] = DEFAULT_TENURE_EDGES
) -> DataFrame:
    """Additive measures per (tenure_bucket, contract, internet_service, payment_method).

    Null segment values are real levels and form their own groups.
    """
    return facts_by(clean, *FACT_KEYS, edges=edges)


def rollup(facts: DataFrame, *keys: str) -> DataFrame:
    """Re-aggregate fact rows by ``keys`` (none for the grand total)."""
    if keys:
        return facts.groupBy(*keys).agg(*rollup_measures())
    return facts.agg(*rollup_measures())


# Grouping sets of the published cube, by name.
CUBE_SETS: dict[str, tuple[str, ...]] = {
    "all": (),
    "tenure_bucket": ("tenure_bucket",),
    "contract": ("contract",),
    "internet_service": ("internet_service",),
    "payment_method": ("payment_method",),
    "segment": SEGMENT_DIMS,
}


def segment_cube(facts: DataFrame) -> DataFrame:
    """Grouping-sets cube over the facts, one row per set and level.

    Runs the grouping sets on the already aggregated facts (a few hundred
    rows), so Spark's row expansion for grouping sets never touches base
    rows. ``grouping_set`` names the set; columns outside the set are null,
    while a null inside the set is a real null level.
    """
    keys = [F.col(k) for k in FACT_KEYS]
    sets = [[F.col(k) for k in cols] for cols in CUBE_SETS.values()]
    gid = F.grouping_id(*keys)
    cube = facts.groupingSets(sets, *keys).agg(
        gid.alias("_gid"),
        F.sum("customers").alias("customers"),
        F.sum("churned").alias("churned"),
        F.sum("active").alias("active"),
        F.sum("mrr_all").alias("mrr_all"),
        F.sum("mrr_active").alias("mrr_active"),
        F.sum("mrr_lost").alias("mrr_lost"),
    )
    name = None
    for set_name, cols in CUBE_SETS.items():
        # grouping_id sets bit (n-1-i) for key i when key i is rolled up.
        gid_value = sum(
            1 << (len(FACT_KEYS) - 1 - i)
            for i, k in enumerate(FACT_KEYS)
            if k not in cols
        )
        cond = F.col("_gid") == F.lit(gid_value)
        name = F.when(cond, F.lit(set_name)) if name is None else name.when(cond, F.lit(set_name))
    return cube.select(
        name.alias("grouping_set"),
        *FACT_KEYS,
        F.col("customers").cast("bigint").alias("customers"),
        F.col("churned").cast("bigint").alias("churned"),
        F.col("active").cast("bigint").alias("active"),
        F.col("mrr_all").cast("double").alias("mrr_all"),
        F.col("mrr_active").cast("double").alias("mrr_active"),
        F.col("mrr_lost").cast("double").alias("mrr_lost"),
    )
