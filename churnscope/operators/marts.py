"""Report marts derived from the segment facts.

Every function here takes the small facts frame of
:func:`churnscope.operators.facts.segment_facts` (or clean rows where a
column outside the facts is needed) and returns a report-ready frame.
Rates are ``100 * events / rows`` rounded half away from zero; money is an
exact decimal sum rounded at the edge. Ordered marts break every tie on the
segment columns so a top-k is the same whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.labels import (
    DEFAULT_TENURE_EDGES,
    currency_label,
    segment_label,
    tenure_bucket_labels,
)
from churnscope.functions.numeric import percent, ratio, round_half_away
from churnscope.operators.facts import FACT_KEYS, SEGMENT_DIMS, rollup
from churnscope.sources.subscribers import is_churned

DEFAULT_MIN_SEGMENT_SIZE = 50
DEFAULT_REPORT_ROWS = 15
DRIVER_DIMS: tuple[str, ...] = SEGMENT_DIMS


def _rate_pct(events: str | Column, rows: str | Column) -> Column:
    events = F.col(events) if isinstance(events, str) else events
    rows = F.col(rows) if isinstance(rows, str) else rows
    return round_half_away(percent(events, rows), 1)


def _money(col: str | Column) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return round_half_away(col.cast("double"), 2)


def _asc_dims(dims: Sequence[str] = SEGMENT_DIMS) -> list[Column]:
    return [F.col(d).asc_nulls_last() for d in dims]


# ---------------------------------------------------------------- overview


def load_summary(clean: DataFrame) -> DataFrame:
    """Rows, churned rows and rows whose parsed lifetime charges are null."""
    return clean.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(is_churned()).alias("churned_customers"),
        F.count_if(F.col("total_charges").isNull()).alias("rows_with_blank_total_charges"),
    )


def _totals(facts: DataFrame) -> DataFrame:
    t = rollup(facts)
    return t.select(
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce(F.col("churned"), F.lit(0)).cast("bigint").alias("churned"),
        "mrr_all",
        "mrr_active",
        "mrr_lost",
    )


def churn_overview(facts: DataFrame) -> DataFrame:
    """Customers, churned customers and churn rate over all rows."""
    t = _totals(facts)
    return t.select(
        F.col("customers").alias("total_customers"),
        F.col("churned").alias("churned_customers"),
        _rate_pct("churned", "customers").alias("churn_rate_pct"),
    )


def mrr_split(facts: DataFrame) -> DataFrame:
    """Recurring revenue still billed vs already lost to churn, and the lost share."""
    t = _totals(facts)
    return t.select(
        _money("mrr_active").alias("current_mrr"),
        _money("mrr_lost").alias("mrr_lost_to_churn"),
        round_half_away(
            F.try_divide(F.lit(100.0) * F.col("mrr_lost").cast("double"), F.col("mrr_all").cast("double")),
            1,
        ).alias("pct_of_total_mrr_already_lost"),
    )


def overview_kpis(facts: DataFrame) -> DataFrame:
    """The exported headline row: counts, churn rate, current and lost MRR."""
    t = _totals(facts)
    return t.select(
        F.col("customers").alias("total_customers"),
        F.col("churned").alias("churned_customers"),
        _rate_pct("churned", "customers").alias("churn_rate_pct"),
        _money("mrr_active").alias("current_mrr"),
        _money("mrr_lost").alias("mrr_lost_to_churn"),
    )


# ------------------------------------------------------------------ tenure


def tenure_curve(facts: DataFrame) -> DataFrame:
    """Churn per tenure bucket with the smallest tenure as display sort key."""
    return (
        rollup(facts, "tenure_bucket")
        .select(
            "tenure_bucket",
            F.col("customers").cast("bigint").alias("customers"),
            F.col("churned").cast("bigint").alias("churned"),
            _rate_pct("churned", "customers").alias("churn_rate_pct"),
            F.col("min_tenure").cast("int").alias("sort_key"),
        )
        .orderBy(F.col("sort_key").asc_nulls_last(), F.col("tenure_bucket").asc_nulls_last())
    )


def tenure_bucket_assign(clean: DataFrame, bucket: Column) -> DataFrame:
    """The bucket of every distinct stored tenure, with its row count."""
    return (
        clean.groupBy("tenure")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("tenure", bucket.alias("tenure_bucket"), "rows")
        .orderBy(F.col("tenure").asc_nulls_last())
    )


# ----------------------------------------------------------------- drivers


def churn_by_dimension(facts: DataFrame, dim: str) -> DataFrame:
    """Single-factor driver over a segment column: customers and churn rate."""
    return (
        rollup(facts, dim)
        .select(
            dim,
            F.col("customers").cast("bigint").alias("customers"),
            _rate_pct("churned", "customers").alias("churn_rate_pct"),
        )
        .orderBy(F.col("churn_rate_pct").desc_nulls_last(), F.col(dim).asc_nulls_last())
    )


def _levels_of(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each row once for every named column, with its ``dimension`` and its value as text in ``level``."""
    levels = [F.struct(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("level")) for c in dict.fromkeys(columns)]
    return rows.select("*", F.inline(F.array(*levels)))


def churn_by_column(clean: DataFrame, *columns: str) -> DataFrame:
    """Single-factor drivers over any clean columns; a column named twice counts once.

    Rows are counted by all named columns together first, so that few of them are repeated for each column.
    """
    counted = clean.groupBy(*dict.fromkeys(columns)).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(is_churned()).alias("churned")
    )
    return (
        _levels_of(counted, columns)
        .groupBy("dimension", "level")
        .agg(F.sum("customers").alias("customers"), F.sum("churned").alias("churned"))
        .select("dimension", "level", "customers", "churned", _rate_pct("churned", "customers").alias("churn_rate_pct"))
        .orderBy("dimension", F.col("churn_rate_pct").desc_nulls_last(), F.col("level").asc_nulls_last())
    )


def drivers_one_pass(facts: DataFrame, dims: Sequence[str] = DRIVER_DIMS) -> DataFrame:
    """All single-factor drivers in one grouping-sets pass, tagged by dimension."""
    keys = [F.col(d) for d in dims]
    agg = facts.groupingSets([[k] for k in keys], *keys).agg(
        F.grouping_id(*keys).alias("_gid"),
        F.sum("customers").alias("customers"),
        F.sum("churned").alias("churned"),
    )
    dimension = None
    level = None
    for i, d in enumerate(dims):
        # Only dimension i is grouped: every other bit of grouping_id is set.
        gid = sum(1 << (len(dims) - 1 - j) for j in range(len(dims)) if j != i)
        cond = F.col("_gid") == F.lit(gid)
        dimension = F.when(cond, F.lit(d)) if dimension is None else dimension.when(cond, F.lit(d))
        value = F.col(d).cast("string")
        level = F.when(cond, value) if level is None else level.when(cond, value)
    return (
        agg.select(
            dimension.alias("dimension"),
            level.alias("level"),
            F.col("customers").cast("bigint").alias("customers"),
            F.col("churned").cast("bigint").alias("churned"),
            _rate_pct("churned", "customers").alias("churn_rate_pct"),
        )
        .orderBy(
            F.col("dimension"),
            F.col("churn_rate_pct").desc_nulls_last(),
            F.col("level").asc_nulls_last(),
        )
    )


def flag_highest_driver(drivers: DataFrame) -> DataFrame:
    """Mark the level(s) with the highest shown churn rate within each dimension."""
    top = F.max("churn_rate_pct").over(Window.partitionBy("dimension"))
    return drivers.select(
        "dimension",
        "level",
        "customers",
        "churn_rate_pct",
        F.when(F.col("churn_rate_pct") == top, F.lit("Highest")).otherwise(F.lit("Other")).alias("highlight"),
    ).orderBy("dimension", F.col("churn_rate_pct").desc_nulls_last(), F.col("level").asc_nulls_last())


# ---------------------------------------------------------------- segments


def segment_totals(facts: DataFrame) -> DataFrame:
    """Additive measures per combined segment (nulls form groups)."""
    return rollup(facts, *SEGMENT_DIMS)


def segment_churn_rate(facts: DataFrame, min_size: int = DEFAULT_MIN_SEGMENT_SIZE) -> DataFrame:
    """Size and unrounded churn fraction of segments with at least ``min_size`` rows."""
    return (
        segment_totals(facts)
        .filter(F.col("customers") >= F.lit(min_size))
        .select(
            *SEGMENT_DIMS,
            F.col("customers").cast("bigint").alias("segment_size"),
            ratio(F.col("churned"), F.col("customers")).alias("churn_rate"),
        )
        .orderBy(*_asc_dims())
    )


def active_segment_mrr(facts: DataFrame) -> DataFrame:
    """Active customers and their rounded MRR per segment with active rows."""
    return (
        segment_totals(facts)
        .filter(F.col("active") > 0)
        .select(
            *SEGMENT_DIMS,
            F.col("active").cast("bigint").alias("active_customers"),
            _money("mrr_active").alias("active_mrr"),
        )
        .orderBy(*_asc_dims())
    )


def _segment_rank_order() -> list[Column]:
    return [F.col("churn_rate_pct").desc_nulls_last(), *_asc_dims()]


def segment_churn_rates_all(facts: DataFrame, min_size: int = DEFAULT_MIN_SEGMENT_SIZE) -> DataFrame:
    """Every segment of at least ``min_size`` rows with size, churned and rate."""
    return (
        segment_totals(facts)
        .filter(F.col("customers") >= F.lit(min_size))
        .select(
            *SEGMENT_DIMS,
            F.col("customers").cast("bigint").alias("customers"),
            F.col("churned").cast("bigint").alias("churned"),
            _rate_pct("churned", "customers").alias("churn_rate_pct"),
        )
        .orderBy(*_segment_rank_order())
    )


def segment_churn_ranking(
    facts: DataFrame,
    min_size: int = DEFAULT_MIN_SEGMENT_SIZE,
    k: int = DEFAULT_REPORT_ROWS,
) -> DataFrame:
    """Top ``k`` segments of at least ``min_size`` rows by churn rate."""
    return (
        segment_churn_rates_all(facts, min_size)
        .select(*SEGMENT_DIMS, "customers", "churn_rate_pct")
        .orderBy(*_segment_rank_order())
        .limit(k)
    )


def segment_tenure_churn(
    facts: DataFrame,
    min_size: int = DEFAULT_MIN_SEGMENT_SIZE,
    edges: Sequence[int] = DEFAULT_TENURE_EDGES,
) -> DataFrame:
    """Churn per tenure bucket inside every segment of at least ``min_size`` rows.

    The facts already have exactly this grain, so the segment totals are a
    window over the segment keys of that small frame: no second scan and
    no join. ``rate_gap_pp`` is the bucket's churn rate minus its segment's,
    in percentage points, showing whether a risky segment is risky only
    for new customers.
    """
    segment = Window.partitionBy(*SEGMENT_DIMS)
    labels = F.array(*[F.lit(label) for label in tenure_bucket_labels(edges)])
    bucket_rate = percent(F.col("churned"), F.col("customers"))
    segment_rate = percent(F.col("segment_churned"), F.col("segment_customers"))
    return (
        facts.select(
            *FACT_KEYS,
            "customers",
            "churned",
            F.sum("customers").over(segment).alias("segment_customers"),
            F.sum("churned").over(segment).alias("segment_churned"),
        )
        .filter(F.col("segment_customers") >= F.lit(min_size))
        .select(
            *SEGMENT_DIMS,
            "tenure_bucket",
            (F.array_position(labels, F.col("tenure_bucket")) - F.lit(1)).cast("int").alias("bucket_order"),
            F.col("customers").cast("bigint").alias("customers"),
            F.col("churned").cast("bigint").alias("churned"),
            round_half_away(bucket_rate, 1).alias("churn_rate_pct"),
            F.col("segment_customers").cast("bigint").alias("segment_customers"),
            round_half_away(segment_rate, 1).alias("segment_churn_rate_pct"),
            round_half_away(bucket_rate - segment_rate, 1).alias("rate_gap_pp"),
        )
        .orderBy(*_asc_dims(), F.col("bucket_order"))
    )


# ---------------------------------------------------------- revenue at risk

REVENUE_AT_RISK_COLUMNS = [
    *SEGMENT_DIMS,
    "active_customers",
    "active_mrr",
    "historical_churn_rate_pct",
    "projected_mrr_at_risk",
    "projected_annual_revenue_at_risk",
]


def risk_candidates(facts: DataFrame, min_size: int = DEFAULT_MIN_SEGMENT_SIZE) -> DataFrame:
    """Segments that qualify for revenue at risk, with unrounded measures.

    A segment qualifies when all three values are non-null, it holds at
    least ``min_size`` rows (any churn value) and has an active row. This is
    the conditional-aggregate form of joining the segment churn rates to
    the active MRR per segment: same rows, no join.
    """
    return (
        segment_totals(facts)
        .filter(
            F.col("contract").isNotNull()
            & F.col("internet_service").isNotNull()
            & F.col("payment_method").isNotNull()
            & (F.col("customers") >= F.lit(min_size))
            & (F.col("active") > 0)
        )
        .select(
            *SEGMENT_DIMS,
            F.col("customers").cast("bigint").alias("segment_size"),
            F.col("churned").cast("bigint").alias("churned"),
            F.col("active").cast("bigint").alias("active_customers"),
            F.col("mrr_active").cast("double").alias("active_mrr_exact"),
            ratio(F.col("churned"), F.col("customers")).alias("churn_rate"),
        )
    )


def _revenue_at_risk_frame(candidates: DataFrame) -> DataFrame:
    mrr = round_half_away(F.col("active_mrr_exact"), 2)
    return candidates.select(
        *SEGMENT_DIMS,
        "active_customers",
        mrr.alias("active_mrr"),
        round_half_away(F.lit(100.0) * F.col("churn_rate"), 1).alias("historical_churn_rate_pct"),
        round_half_away(mrr * F.col("churn_rate"), 2).alias("projected_mrr_at_risk"),
        round_half_away(mrr * F.col("churn_rate") * F.lit(12.0), 2).alias("projected_annual_revenue_at_risk"),
        "churn_rate",
    )


def _dollar_order() -> list[Column]:
    return [F.col("projected_annual_revenue_at_risk").desc_nulls_last(), *_asc_dims()]


def revenue_at_risk_all(facts: DataFrame, min_size: int = DEFAULT_MIN_SEGMENT_SIZE) -> DataFrame:
    """Every qualifying segment's projected monthly and annual revenue at risk.

    Projection = rounded active MRR times the segment's own historical churn
    rate; ranked by annual dollars.
    """
    return (
        _revenue_at_risk_frame(risk_candidates(facts, min_size))
        .select(*REVENUE_AT_RISK_COLUMNS)
        .orderBy(*_dollar_order())
    )


def revenue_at_risk_top(
    facts: DataFrame,
    min_size: int = DEFAULT_MIN_SEGMENT_SIZE,
    k: int = DEFAULT_REPORT_ROWS,
) -> DataFrame:
    """The ``k`` segments with the most projected annual revenue at risk."""
    return revenue_at_risk_all(facts, min_size).limit(k)


def flag_top_segment(facts: DataFrame, min_size: int = DEFAULT_MIN_SEGMENT_SIZE) -> DataFrame:
    """The revenue-at-risk mart with its first row flagged 'Top risk'."""
    mart = revenue_at_risk_all(facts, min_size)
    # The window runs over the mart (one row per segment), not base rows.
    first = F.row_number().over(Window.orderBy(*_dollar_order())) == 1
    return mart.select(
        *SEGMENT_DIMS,
        "projected_annual_revenue_at_risk",
        F.when(first, F.lit("Top risk")).otherwise(F.lit("Other")).alias("risk_flag"),
    ).orderBy(*_dollar_order())


def top_n_revenue_segments(facts: DataFrame, n: int = 10, min_size: int = DEFAULT_MIN_SEGMENT_SIZE) -> DataFrame:
    """The first ``n`` rows of the revenue-at-risk mart with display labels."""
    return (
        revenue_at_risk_all(facts, min_size)
        .limit(n)
        .select(
            *SEGMENT_DIMS,
            "projected_annual_revenue_at_risk",
            segment_label(*SEGMENT_DIMS).alias("segment_label"),
            currency_label(F.col("projected_annual_revenue_at_risk")).alias("annual_label"),
        )
        .orderBy(*_dollar_order())
    )


def rank_divergence(facts: DataFrame, min_size: int = DEFAULT_MIN_SEGMENT_SIZE) -> DataFrame:
    """Rank by dollars at risk vs rank by churn rate, and their gap."""
    frame = _revenue_at_risk_frame(risk_candidates(facts, min_size))
    # Windows over the mart rows (one per segment), never base rows.
    by_dollars = F.rank().over(Window.orderBy(F.col("projected_annual_revenue_at_risk").desc_nulls_last()))
    by_rate = F.rank().over(Window.orderBy(F.col("churn_rate").desc_nulls_last()))
    ranked = frame.select(
        *SEGMENT_DIMS,
        "projected_annual_revenue_at_risk",
        by_dollars.cast("int").alias("rank_by_dollars"),
        by_rate.cast("int").alias("rank_by_rate"),
    )
    return ranked.select(
        *SEGMENT_DIMS,
        "rank_by_dollars",
        "rank_by_rate",
        (F.col("rank_by_rate") - F.col("rank_by_dollars")).cast("int").alias("rank_gap"),
    ).orderBy("rank_by_dollars", *_asc_dims())


# --------------------------------------------------------------------- LTV


def realized_ltv_by_contract(facts: DataFrame) -> DataFrame:
    """Realised lifetime value proxy of churned customers per contract."""
    return (
        rollup(facts, "contract")
        .filter(F.col("churned") > 0)
        .select(
            "contract",
            F.col("churned").cast("bigint").alias("churned_customers"),
            round_half_away(
                F.try_divide(F.col("ltv_sum_churned").cast("double"), F.col("ltv_n_churned")), 2
            ).alias("avg_realized_ltv"),
            round_half_away(
                F.try_divide(F.col("tenure_sum_churned").cast("double"), F.col("tenure_n_churned")), 1
            ).alias("avg_tenure_months"),
        )
        .orderBy(F.col("avg_realized_ltv").asc_nulls_last(), F.col("contract").asc_nulls_last())
    )


# Protective add-on services, and the answers that mean the customer has one
# or has no internet service at all.
PROTECTION_ADDONS: tuple[str, ...] = ("online_security", "online_backup", "device_protection", "tech_support")
HAS_ADDON = "Yes"
NO_INTERNET = "No"


def churn_by_protection_addons(clean: DataFrame, addons: Sequence[str] = PROTECTION_ADDONS) -> DataFrame:
    """Churn of internet customers by how many protective add-ons they have.

    Only rows with a known internet service other than ``No`` count; an
    add-on counts when its stored answer is exactly ``Yes``. The key has at
    most ``len(addons) + 1`` values, so the aggregate is combined map-side
    and the shuffle carries a handful of rows per task.
    """
    count = sum(F.when(F.col(a) == F.lit(HAS_ADDON), F.lit(1)).otherwise(F.lit(0)) for a in addons)
    internet = F.col("internet_service")
    return (
        clean.filter(internet.isNotNull() & (internet != F.lit(NO_INTERNET)))
        .groupBy(count.cast("int").alias("addons"))
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(is_churned()).alias("churned"))
        .select(
            "addons",
            F.col("customers").cast("bigint").alias("customers"),
            F.col("churned").cast("bigint").alias("churned"),
            _rate_pct("churned", "customers").alias("churn_rate_pct"),
        )
        .orderBy("addons")
    )


def realized_ltv_by_column(clean: DataFrame, *columns: str) -> DataFrame:
    """Realised lifetime value proxy of churned customers per value of any clean columns."""
    ltv = F.col("tenure") * F.col("monthly_charges")
    measures = {"_ltv": ltv, "_tenure": F.col("tenure")}
    counted = (
        clean.filter(is_churned())
        .groupBy(*dict.fromkeys(columns))
        .agg(
            F.count(F.lit(1)).alias("churned_customers"),
            *[F.sum(m).alias(f"{name}_sum") for name, m in measures.items()],
            *[F.count(m).alias(f"{name}_n") for name, m in measures.items()],
        )
    )

    def mean(name: str) -> Column:
        return F.try_divide(F.sum(f"{name}_sum").cast("double"), F.sum(f"{name}_n"))

    return (
        _levels_of(counted, columns)
        .groupBy("dimension", "level")
        .agg(
            F.sum("churned_customers").alias("churned_customers"),
            round_half_away(mean("_ltv"), 2).alias("avg_realized_ltv"),
            round_half_away(mean("_tenure"), 1).alias("avg_tenure_months"),
        )
        .orderBy("dimension", F.col("avg_realized_ltv").asc_nulls_last(), F.col("level").asc_nulls_last())
    )


# ------------------------------------------------------- within-group gaps

ELECTRONIC_CHECK = "Electronic check"


def electronic_check_within_contract(facts: DataFrame) -> DataFrame:
    """Electronic-check churn vs other payers inside every contract type."""
    echeck = F.col("payment_method") == F.lit(ELECTRONIC_CHECK)
    agg = facts.groupBy("contract").agg(
        F.sum("customers").alias("_n"),
        F.sum("churned").alias("_c"),
        F.sum(F.when(echeck, F.col("customers")).otherwise(F.lit(0))).alias("_n_e"),
        F.sum(F.when(echeck, F.col("churned")).otherwise(F.lit(0))).alias("_c_e"),
    )
    n_o = F.col("_n") - F.col("_n_e")
    c_o = F.col("_c") - F.col("_c_e")
    rate_e = percent(F.col("_c_e"), F.col("_n_e"))
    rate_o = percent(c_o, n_o)
    return agg.select(
        "contract",
        F.col("_n_e").cast("bigint").alias("echeck_customers"),
        round_half_away(rate_e, 1).alias("echeck_churn_rate_pct"),
        n_o.cast("bigint").alias("other_customers"),
        round_half_away(rate_o, 1).alias("other_churn_rate_pct"),
        round_half_away(rate_e - rate_o, 1).alias("gap_pct_points"),
    ).orderBy(F.col("contract").asc_nulls_last())
