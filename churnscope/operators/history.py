"""Past states of every customer, and reports that need them.

Rows of a customer captured at the same time are one record. Neighbouring
records that agree form one version, valid until the next one begins. Records
are reduced by maxima, which take rows in any order and any number of times, so
late and repeated loads find their place by themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.numeric import money_to_double, round_half_away
from churnscope.operators.marts import DEFAULT_MIN_SEGMENT_SIZE, ELECTRONIC_CHECK
from churnscope.operators.scenario import DEFAULT_COST_PER_CUSTOMER
from churnscope.sources.subscribers import ACTIVE_VALUE, CHURNED_VALUE, SEGMENT_DIMS, is_active, is_churned

STATE = (*SEGMENT_DIMS, "monthly_charges", "churn")
AUTOMATIC_PAYMENTS = ("Bank transfer (automatic)", "Credit card (automatic)")


def customer_records(
    rows: DataFrame, columns: Sequence[str] = STATE, gathered_by: Sequence[str] = ()
) -> DataFrame:
    """One row per customer and capture time; each column takes its largest value that is not null.

    ``gathered_by`` names columns that follow from the customer_id and by which the
    rows are dealt to tasks already; they are kept, and the rows stay where they are.
    """
    known = rows.where(F.col("customer_id").isNotNull())
    return known.groupBy(*gathered_by, "customer_id", "extracted_at").agg(*[F.max(c).alias(c) for c in columns])


def versions(records: DataFrame, gathered_by: Sequence[str] = ()) -> DataFrame:
    """Versions of each customer with their validity, from one record per capture time.

    ``gathered_by`` is that of :func:`customer_records`.
    """
    customer = Window.partitionBy(*gathered_by, "customer_id")
    by_time = customer.orderBy("extracted_at")
    state = F.struct(*STATE)
    numbered = records.select(
        "*",
        F.row_number().over(by_time).alias("_number"),
        F.count("*").over(customer).alias("_all"),
        state.eqNullSafe(F.lag(state).over(by_time)).alias("_same"),
    )
    next_number = F.coalesce(F.lead("_number").over(by_time), F.col("_all") + 1)
    return numbered.where(~F.col("_same")).select(
        "customer_id",
        F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(by_time).alias("valid_to"),
        *STATE,
        (next_number - F.col("_number")).cast("bigint").alias("records"),
        *gathered_by,
    )


def newest_records(rows: DataFrame, columns: Sequence[str] = STATE) -> DataFrame:
    """Each customer's record with the latest capture time: the state that is valid now."""
    record = F.struct("extracted_at", *columns)
    newest = customer_records(rows, columns=columns).groupBy("customer_id").agg(F.max(record).alias("r"))
    return newest.select("customer_id", *[F.col(f"r.{c}").alias(c) for c in columns])


def _utc_month(time: Column) -> Column:
    """First day of the calendar month in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def mrr_movement_by_month(history: DataFrame) -> DataFrame:
    """How monthly recurring revenue moved from month end to month end.

    A customer moves only in months in which a version begins, so each version
    that is a month's last is compared with the one before it. Customers and
    revenue at the ends of quiet months follow from running totals.
    """
    month = F.col("month")
    newest = F.max(F.struct("valid_from", "churn", "monthly_charges")).alias("v")
    ends = history.groupBy("customer_id", _utc_month(F.col("valid_from")).alias("month")).agg(newest)
    active = F.coalesce(F.col("v.churn") == ACTIVE_VALUE, F.lit(False))
    mrr = F.when(active, F.coalesce("v.monthly_charges", F.lit(0))).otherwise(0).cast("decimal(12,2)")
    before = Window.partitionBy("customer_id").orderBy("month")
    moves = ends.select("customer_id", "month", active.alias("now"), mrr.alias("mrr")).select(
        "month", "now", "mrr", F.lag("now").over(before).alias("was"), F.lag("mrr", 1, 0).over(before).alias("former")
    )
    was, now, change = F.coalesce("was", F.lit(False)), F.col("now"), F.col("mrr") - F.col("former")

    def total(condition: Column, amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0)).cast("decimal(38,2)")

    flows = moves.groupBy("month").agg(
        F.count_if(now & ~was).alias("joined"),
        F.count_if(was & ~now).alias("lost_customers"),
        total(now & F.col("was").isNull(), F.col("mrr")).alias("new_mrr"),
        total(now & ~F.col("was"), F.col("mrr")).alias("reactivated_mrr"),
        total(now & was & (change > 0), change).alias("expansion_mrr"),
        total(now & was & (change < 0), -change).alias("contraction_mrr"),
        total(was & ~now, F.col("former")).alias("lost_mrr"),
    )
    span = flows.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    months = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    filled = months.join(flows, "month", "left").fillna(0)
    gained = F.col("new_mrr") + F.col("reactivated_mrr") + F.col("expansion_mrr")
    net = (gained - F.col("contraction_mrr") - F.col("lost_mrr")).cast("decimal(38,2)")
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(net).over(so_far)
    customers = F.sum(F.col("joined") - F.col("lost_customers")).over(so_far)
    return filled.select(
        month,
        (customers - F.col("joined") + F.col("lost_customers")).cast("bigint").alias("opening_customers"),
        F.col("lost_customers").cast("bigint").alias("lost_customers"),
        money_to_double(closing - net).alias("opening_mrr"),
        *[
            money_to_double(F.col(c)).alias(c)
            for c in ("new_mrr", "reactivated_mrr", "expansion_mrr", "contraction_mrr", "lost_mrr")
        ],
        money_to_double(closing).alias("closing_mrr"),
    ).orderBy("month")


def retention_survival_curve(rows: DataFrame) -> DataFrame:
    """Share of customers still there after each month, per contract (product-limit estimate).

    Active customers count as at risk only up to the months observed so far.
    """
    customers = newest_records(rows, ["contract", "tenure", "churn"]).where(
        (F.col("tenure") >= 0) & F.col("churn").isin(CHURNED_VALUE, ACTIVE_VALUE)
    )
    ends = customers.groupBy("contract", F.col("tenure").alias("month")).agg(
        F.count("*").alias("ended"), F.count_if(is_churned()).alias("churned")
    )
    every = ends.groupBy(F.col("contract").alias("c")).agg(F.max("month").alias("last"))
    every = every.select("c", F.explode(F.sequence(F.lit(0), "last")).alias("m"))
    same = every["c"].eqNullSafe(ends["contract"]) & (every["m"] == ends["month"])
    curve = every.join(ends, same, "left").select(
        F.col("c").alias("contract"), F.col("m").alias("month"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("ended", "churned")]
    )
    by_month = Window.partitionBy("contract").orderBy("month")
    at_risk = F.sum("ended").over(by_month.rowsBetween(0, Window.unboundedFollowing))
    rated = curve.withColumn("at_risk", at_risk).withColumn("monthly_churn_rate", F.col("churned") / F.col("at_risk"))
    survival = F.product(1 - F.col("monthly_churn_rate")).over(by_month.rowsBetween(Window.unboundedPreceding, 0))
    return rated.select(
        "contract", "month", "at_risk", "churned", "monthly_churn_rate", survival.alias("survival")
    ).orderBy(F.col("contract").asc_nulls_last(), "month")


def retention_outreach_list(
    current: DataFrame,
    cost_per_customer: float = DEFAULT_COST_PER_CUSTOMER,
    min_size: int = DEFAULT_MIN_SEGMENT_SIZE,
) -> DataFrame:
    """Active customers to contact, riskiest segment first.

    ``current`` has one row per customer. Segments are ranked by what they are
    expected to lose in a year in total; equal losses share a rank.
    """
    known = current.dropna(subset=list(SEGMENT_DIMS))
    segments = known.groupBy(*SEGMENT_DIMS).agg(
        F.count("*").alias("customers"),
        (F.count_if(is_churned()) / F.count("*")).alias("segment_churn_rate"),
        F.coalesce(F.sum(F.when(is_active(), F.col("monthly_charges"))), F.lit(0)).cast("double").alias("active_mrr"),
    )
    loss = F.col("active_mrr") * F.col("segment_churn_rate")
    ranked = segments.where(F.col("customers") >= min_size).select(
        *SEGMENT_DIMS, "segment_churn_rate", F.rank().over(Window.orderBy(loss.desc())).cast("int").alias("segment_rank")
    )
    expected = F.col("monthly_charges").cast("double") * F.col("segment_churn_rate") * 12
    return (
        known.where(is_active())
        .join(ranked, list(SEGMENT_DIMS))
        .withColumn("expected_annual_loss", expected)
        .select(
            "customer_id",
            *SEGMENT_DIMS,
            "monthly_charges",
            "segment_churn_rate",
            "expected_annual_loss",
            F.when(
                F.col("expected_annual_loss") > 0, 100 * F.lit(cost_per_customer) / F.col("expected_annual_loss")
            ).alias("breakeven_effectiveness_pct"),
            "segment_rank",
        )
        .orderBy("segment_rank", F.col("expected_annual_loss").desc_nulls_last(), "customer_id")
    )


def autopay_migration_value(current: DataFrame, min_size: int = DEFAULT_MIN_SEGMENT_SIZE) -> DataFrame:
    """Yearly revenue kept if Electronic check payers churned like automatic payers of the same offer.

    ``current`` has one row per customer. Offers (contract and internet service)
    with fewer than ``min_size`` customers on either side are left out.
    """
    echeck = F.col("payment_method") == ELECTRONIC_CHECK
    automatic = F.col("payment_method").isin(*AUTOMATIC_PAYMENTS)

    def churn_rate(side: Column) -> Column:
        return F.try_divide(F.count_if(side & is_churned()).cast("double"), F.count_if(side))

    pairs = current.dropna(subset=["contract", "internet_service"]).groupBy("contract", "internet_service").agg(
        F.count_if(echeck).alias("_echeck"),
        F.count_if(automatic).alias("_automatic"),
        F.count_if(echeck & is_active()).alias("active_customers"),
        F.coalesce(F.sum(F.when(echeck & is_active(), F.col("monthly_charges"))), F.lit(0)).cast("double").alias("active_mrr"),
        churn_rate(echeck).alias("echeck_churn_rate"),
        churn_rate(automatic).alias("autopay_churn_rate"),
    )
    kept = F.col("active_mrr") * 12 * (F.col("echeck_churn_rate") - F.col("autopay_churn_rate"))
    return (
        pairs.where((F.col("_echeck") >= min_size) & (F.col("_automatic") >= min_size))
        .drop("_echeck", "_automatic")
        .withColumn("annual_revenue_kept", round_half_away(kept, 2))
        .orderBy("contract", "internet_service")
    )
