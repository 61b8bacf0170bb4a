"""What past retention campaigns achieved, measured against customers who were left alone on purpose."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.operators.scenario import measured_roi_pct
from churnscope.sources.tables import attach_one_row


def selected_customers(contacts: DataFrame) -> DataFrame:
    """One row per scenario and customer: first selection, total cost, and whether it was contacted.

    Contacts listed twice count once. Customers listed both as control and as
    contacted are left out, as they can stand for neither.
    """
    return (
        contacts.dropDuplicates(["contact_id"])
        .where(F.col("customer_id").isNotNull())
        .groupBy("scenario_id", "customer_id")
        .agg(
            F.min("selected_on").alias("selected_on"),
            F.sum(F.col("cost").cast("decimal(12,2)")).alias("cost"),
            F.bool_or(~F.col("is_control")).alias("contacted"),
            F.bool_or("is_control").alias("control"),
        )
        .where(F.col("contacted") != F.col("control"))
    )


def campaign_results(
    contacts: DataFrame, register: DataFrame, scenarios: DataFrame, top: DataFrame, first_unobserved: dt.date
) -> DataFrame:
    """Measured effectiveness, cost and return of every scenario.

    A customer counts if its account was open on the day of the selection and
    the scenario's horizon ended by ``first_unobserved``. The return is that of a
    campaign for the segment ``top`` (one row or none) at the measured figures.
    Whatever lacks an input or a divisor is null.
    """
    period_end = F.add_months("selected_on", F.col("horizon_months"))
    observed = (
        selected_customers(contacts)
        .join(scenarios.select("scenario_id", "horizon_months"), "scenario_id")
        .join(register.select("customer_id", "opened_on", "closed_on"), "customer_id")
        .where(F.col("opened_on") <= F.col("selected_on"))
        .where(F.col("closed_on").isNull() | (F.col("closed_on") > F.col("selected_on")))
        .where(period_end <= F.lit(first_unobserved))
    )
    contacted, control, lost = F.col("contacted"), F.col("control"), F.col("closed_on") < period_end

    def loss_rate(group: Column) -> Column:
        return F.try_divide(F.count_if(group & lost), F.count_if(group))

    spent = F.coalesce(F.sum(F.when(contacted, F.col("cost"))), F.lit(0)).cast("double")
    outcomes = observed.groupBy("scenario_id").agg(
        F.count_if(contacted).alias("contacted_customers"),
        F.count_if(control).alias("control_customers"),
        loss_rate(contacted).alias("contacted_loss_rate"),
        loss_rate(control).alias("control_loss_rate"),
        F.try_divide(spent, F.count_if(contacted)).alias("measured_cost"),
    )
    measured = scenarios.join(outcomes, "scenario_id", "left").withColumn(
        "measured_effectiveness_pct", 100 * (1 - F.try_divide("contacted_loss_rate", "control_loss_rate"))
    )
    return (
        attach_one_row(measured, top)
        .select(
            "scenario_id",
            F.coalesce("contacted_customers", F.lit(0)).alias("contacted_customers"),
            F.coalesce("control_customers", F.lit(0)).alias("control_customers"),
            "contacted_loss_rate",
            "control_loss_rate",
            F.col("effectiveness_pct").alias("assumed_effectiveness_pct"),
            "measured_effectiveness_pct",
            "measured_cost",
            measured_roi_pct().alias("roi_pct"),
        )
        .orderBy("scenario_id")
    )
