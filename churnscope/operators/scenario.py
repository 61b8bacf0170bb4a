"""Retention-campaign economics for revenue-at-risk segments.

The campaign targets every active customer of a segment at a cost per
customer; its effectiveness is the share of the segment's expected yearly
churners it retains. With A active customers, churn fraction p, average
monthly bill B, cost per customer k, effectiveness f and horizon H months:

* expected churners  E = A * p
* campaign cost      C = A * k
* revenue saved      S = E * f * B * H
* net benefit        S - C, ROI = 100 * (S - C) / C
* breakeven          100 * C / (E * B * H)   (effectiveness where S = C)

All arithmetic is on unrounded values; rounding happens once, at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.numeric import round_half_away
from churnscope.operators.facts import SEGMENT_DIMS
from churnscope.operators.marts import DEFAULT_MIN_SEGMENT_SIZE, risk_candidates
from churnscope.sources.tables import attach_one_row

# Tasks that a pairing of two whole tables can spread over.
PAIRING_SLICES = 16

# Campaign assumptions of the standard report: dollars per targeted
# customer, effectiveness grid in percent, and a one-year horizon.
DEFAULT_COST_PER_CUSTOMER = 50.0
DEFAULT_EFFECTIVENESS_PCT: tuple[int, ...] = (15, 25, 35)
DEFAULT_HORIZON_MONTHS = 12

def _campaign_targets(candidates: DataFrame) -> DataFrame:
    return candidates.select(
        *SEGMENT_DIMS,
        "active_customers",
        F.col("active_mrr_exact").alias("active_mrr"),
        "churn_rate",
        F.try_divide(F.col("active_mrr_exact"), F.col("active_customers")).alias("avg_monthly_bill"),
    )


def top_risk_segment(facts: DataFrame, min_size: int = DEFAULT_MIN_SEGMENT_SIZE) -> DataFrame:
    """The segment with the largest unrounded annual revenue at risk (0 or 1 row)."""
    score = F.col("active_mrr") * F.col("churn_rate") * F.lit(12.0)
    return (
        _campaign_targets(risk_candidates(facts, min_size))
        .orderBy(score.desc_nulls_last(), *[F.col(d).asc_nulls_last() for d in SEGMENT_DIMS])
        .limit(1)
    )


def campaign_economics(top: DataFrame, cost_per_customer: float = DEFAULT_COST_PER_CUSTOMER) -> DataFrame:
    """Expected yearly churners and campaign cost for the target segment."""
    return top.select(
        *SEGMENT_DIMS,
        "active_customers",
        "churn_rate",
        "avg_monthly_bill",
        (F.col("active_customers") * F.col("churn_rate")).alias("expected_churners_per_year"),
        (F.col("active_customers") * F.lit(float(cost_per_customer))).alias("campaign_cost"),
    )


def _saved(e: Column, eff_pct: Column, bill: Column, horizon: Column) -> Column:
    return e * (eff_pct.cast("double") / F.lit(100.0)) * bill * horizon.cast("double")


def _breakeven(c: Column, e: Column, bill: Column, horizon: Column) -> Column:
    return round_half_away(F.try_divide(F.lit(100.0) * c, e * bill * horizon.cast("double")), 1)


def _roi(saved: Column, c: Column) -> Column:
    return round_half_away(F.try_divide(F.lit(100.0) * (saved - c), c), 1)


def measured_roi_pct() -> Column:
    """ROI of a campaign at ``measured_effectiveness_pct`` and ``measured_cost`` per customer."""
    a = F.col("active_customers")
    saved = _saved(
        a * F.col("churn_rate"), F.col("measured_effectiveness_pct"), F.col("avg_monthly_bill"), F.col("horizon_months")
    )
    return _roi(saved, a * F.col("measured_cost"))


def roi_scenario(
    campaign: DataFrame,
    effectiveness_pct: Sequence[int] = DEFAULT_EFFECTIVENESS_PCT,
    with_breakeven: bool = False,
) -> DataFrame:
    """ROI of the campaign at each effectiveness on a one-year horizon."""
    e = F.col("expected_churners_per_year")
    c = F.col("campaign_cost")
    bill = F.col("avg_monthly_bill")
    horizon = F.lit(DEFAULT_HORIZON_MONTHS)
    eff = F.col("effectiveness_pct")
    grid = campaign.withColumn(
        "effectiveness_pct", F.explode(F.array(*[F.lit(int(p)) for p in effectiveness_pct]))
    )
    saved = _saved(e, eff, bill, horizon)
    cols = [
        *SEGMENT_DIMS,
        "active_customers",
        round_half_away(F.lit(100.0) * F.col("churn_rate"), 1).alias("historical_churn_rate_pct"),
        round_half_away(e, 0).alias("expected_churners_per_year"),
        round_half_away(c, 2).alias("campaign_cost"),
        eff.cast("int").alias("effectiveness_pct"),
        round_half_away(e * (eff.cast("double") / F.lit(100.0)), 0).alias("customers_retained"),
        round_half_away(saved, 2).alias("revenue_saved_annual"),
        round_half_away(saved - c, 2).alias("net_benefit"),
        _roi(saved, c).alias("roi_pct"),
    ]
    if with_breakeven:
        cols.append(_breakeven(c, e, bill, horizon).alias("breakeven_effectiveness_pct"))
    return grid.select(*cols).orderBy("effectiveness_pct")


def breakeven_effectiveness(campaign: DataFrame) -> DataFrame:
    """Effectiveness at which the campaign pays for itself within a year."""
    c = F.col("campaign_cost")
    return campaign.select(
        *SEGMENT_DIMS,
        round_half_away(c, 2).alias("campaign_cost"),
        _breakeven(c, F.col("expected_churners_per_year"), F.col("avg_monthly_bill"), F.lit(DEFAULT_HORIZON_MONTHS)).alias(
            "breakeven_effectiveness_pct"
        ),
    )


def roi_mart(campaign: DataFrame, effectiveness_pct: Sequence[int] = DEFAULT_EFFECTIVENESS_PCT) -> DataFrame:
    """The exported ROI table: scenario rows with the breakeven on each row."""
    return roi_scenario(campaign, effectiveness_pct, with_breakeven=True)


def _scenario_columns(scenario_cols: list[str]) -> list[Column]:
    a = F.col("active_customers")
    e = a * F.col("churn_rate")
    bill = F.col("avg_monthly_bill")
    horizon = F.col("horizon_months")
    c = a * F.col("cost_per_customer")
    saved = _saved(e, F.col("effectiveness_pct"), bill, horizon)
    return [
        *[F.col(x) for x in scenario_cols],
        round_half_away(c, 2).alias("campaign_cost"),
        round_half_away(e * (F.col("effectiveness_pct").cast("double") / F.lit(100.0)), 0).alias(
            "customers_retained"
        ),
        round_half_away(saved, 2).alias("revenue_saved"),
        round_half_away(saved - c, 2).alias("net_benefit"),
        _roi(saved, c).alias("roi_pct"),
        _breakeven(c, e, bill, horizon).alias("breakeven_effectiveness_pct"),
    ]


def scenario_grid_roi(top: DataFrame, scenarios: DataFrame) -> DataFrame:
    """ROI of the top segment under every row of a scenario table."""
    # The top segment has one row, or none when no segment qualifies.
    grid = attach_one_row(scenarios, top).filter(F.col("active_customers").isNotNull())
    return grid.select(*_scenario_columns(["scenario_id", "scenario_name"])).orderBy("scenario_id")


def _every_pair(df: DataFrame, other: DataFrame) -> DataFrame:
    """Every row of ``df`` next to every row of ``other``, dealt over PAIRING_SLICES tasks or more.

    ``other`` is cut into slices and every row of ``df`` meets each slice once,
    so Spark plans an ordinary join on the slice number for any sizes.
    """
    sliced = other.withColumn("_slice", F.pmod(F.xxhash64(*other.columns), F.lit(PAIRING_SLICES)).cast("int"))
    spread = df.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(PAIRING_SLICES - 1))))
    return spread.join(sliced, "_slice").drop("_slice")


def retention_roi_all_segments(
    facts: DataFrame, scenarios: DataFrame, min_size: int = DEFAULT_MIN_SEGMENT_SIZE
) -> DataFrame:
    """ROI of every qualifying segment under every scenario."""
    grid = _every_pair(_campaign_targets(risk_candidates(facts, min_size)), scenarios)
    return grid.select(
        *_scenario_columns([*SEGMENT_DIMS, "scenario_id", "active_customers"])
    ).orderBy(*[F.col(d).asc_nulls_last() for d in SEGMENT_DIMS], "scenario_id")
