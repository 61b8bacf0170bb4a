"""Reports that hold segments against the account register, which knows who really left and when.

``register`` has one row per account (``customer_id``, ``opened_on``,
``closed_on``), ``current`` one row per customer with its present segment and
monthly charge. Accounts without a current state are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators.marts import DEFAULT_MIN_SEGMENT_SIZE
from churnscope.sources.subscribers import SEGMENT_DIMS


def _exact_sum(condition: Column, amount: str) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(amount))), F.lit(0)).cast("double")


def revenue_at_risk_backtest(
    register: DataFrame, current: DataFrame, start: dt.date, min_size: int = DEFAULT_MIN_SEGMENT_SIZE
) -> DataFrame:
    """Yearly loss projected per segment on the day ``start``, next to the loss of the year that followed.

    The projection uses closings before ``start`` only. Segments with a null
    part, with fewer than ``min_size`` accounts or without open ones are left out.
    """
    day, closed_on = F.lit(start), F.col("closed_on")
    known = register.where((F.col("opened_on") < day) & (closed_on.isNull() | (closed_on >= F.col("opened_on"))))
    is_open = closed_on.isNull() | (closed_on >= day)
    left_later = (closed_on >= day) & (closed_on < F.add_months(day, 12))
    segments = (
        known.join(current.dropna(subset=list(SEGMENT_DIMS)), "customer_id")
        .groupBy(*SEGMENT_DIMS)
        .agg(
            F.count("*").alias("_accounts"),
            F.count_if(is_open).alias("open_accounts"),
            _exact_sum(is_open, "monthly_charges").alias("open_mrr"),
            (F.count_if(closed_on < day) / F.count("*")).alias("churn_rate"),
            (_exact_sum(left_later, "monthly_charges") * 12).alias("actual_annual_loss"),
        )
        .where((F.col("_accounts") >= min_size) & (F.col("open_accounts") > 0))
        .withColumn("projected_annual_loss", F.col("open_mrr") * F.col("churn_rate") * 12)
    )

    def rank(loss: str) -> Column:
        return F.rank().over(Window.orderBy(F.desc(loss))).cast("int")

    return segments.select(
        *SEGMENT_DIMS,
        "open_accounts",
        "open_mrr",
        "churn_rate",
        "projected_annual_loss",
        "actual_annual_loss",
        rank("projected_annual_loss").alias("projected_rank"),
        rank("actual_annual_loss").alias("actual_rank"),
    ).orderBy("projected_rank", *SEGMENT_DIMS)


def churn_change_by_segment(register: DataFrame, current: DataFrame, later_year: dt.date) -> DataFrame:
    """What each segment adds to the change of yearly churn from one year to the next.

    ``later_year`` is the first day of the later year. A segment adds a rate
    effect if it leaves at another rate than before, and a mix effect if its part
    of all accounts changed. All effects sum to the change of the overall rate.
    A segment without accounts in one year has no rate there and counts with
    that of the other year.
    """
    begins = {"earlier": F.add_months(F.lit(later_year), -12), "later": F.lit(later_year)}
    closed_on = F.col("closed_on")
    measures = []
    for year, begin in begins.items():
        there = (F.col("opened_on") < begin) & (closed_on.isNull() | (closed_on >= begin))
        measures += [
            F.count_if(there).alias(f"{year}_accounts"),
            F.count_if(there & (closed_on < F.add_months(begin, 12))).alias(f"{year}_closed"),
        ]
    segments = register.join(current, "customer_id").groupBy(*SEGMENT_DIMS).agg(*measures)
    for year in begins:
        accounts = F.col(f"{year}_accounts")
        # One row per segment is left, so one task can add them up.
        share = F.coalesce(F.try_divide(accounts, F.sum(accounts).over(Window.partitionBy())), F.lit(0.0))
        rate = F.try_divide(F.col(f"{year}_closed"), accounts)
        segments = segments.withColumns({f"{year}_share": share, f"{year}_churn_rate": rate})
    earlier = F.coalesce("earlier_churn_rate", "later_churn_rate")
    later = F.coalesce("later_churn_rate", "earlier_churn_rate")
    before, after = F.col("earlier_share"), F.col("later_share")
    return (
        segments.where("earlier_accounts > 0 or later_accounts > 0")
        .select(
            *SEGMENT_DIMS,
            "earlier_accounts",
            "later_accounts",
            "earlier_churn_rate",
            "later_churn_rate",
            ((later - earlier) * (before + after) / 2).alias("rate_effect"),
            ((after - before) * (earlier + later) / 2).alias("mix_effect"),
        )
        .orderBy(*[F.col(d).asc_nulls_last() for d in SEGMENT_DIMS])
    )
