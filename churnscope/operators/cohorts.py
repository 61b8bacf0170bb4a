"""Accounts followed by the month in which they were opened."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def cohort_retention(register: DataFrame, first_unobserved: dt.date) -> DataFrame:
    """Accounts closed and still open in every month after opening, per opening month.

    Accounts closed before they were opened are left out, and a closing on or
    after ``first_unobserved`` counts as still open. Only calendar months that
    ended before that day are shown.
    """
    end = F.lit(first_unobserved)
    closed_on = F.when(F.col("closed_on") < end, F.col("closed_on"))
    accounts = register.where((F.col("opened_on") < end) & (F.col("closed_on").isNull() | (F.col("closed_on") >= F.col("opened_on"))))
    counted = accounts.groupBy(
        F.trunc("opened_on", "month").alias("cohort_month"),
        (_month_number(closed_on) - _month_number(F.col("opened_on"))).alias("months_since_opening"),
    ).agg(F.count("*").alias("closed"))
    last = _month_number(end) - 1 - _month_number(F.col("cohort_month"))
    cohorts = counted.groupBy("cohort_month").agg(F.sum("closed").alias("accounts")).where(last >= 0)
    months = cohorts.select("*", F.explode(F.sequence(F.lit(0), last)).alias("months_since_opening"))
    so_far = Window.partitionBy("cohort_month").orderBy("months_since_opening").rowsBetween(Window.unboundedPreceding, 0)
    return (
        months.join(counted, ["cohort_month", "months_since_opening"], "left")
        .withColumn("closed", F.coalesce("closed", F.lit(0)))
        .withColumn("retained", F.col("accounts") - F.sum("closed").over(so_far))
        .select(
            "cohort_month",
            "months_since_opening",
            "accounts",
            "closed",
            "retained",
            (F.col("retained") / F.col("accounts")).alias("retention_rate"),
        )
        .orderBy("cohort_month", "months_since_opening")
    )
