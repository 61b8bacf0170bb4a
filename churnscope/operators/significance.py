"""One-versus-rest chi-square tests of churn.

For a group G and the rest R, with n rows, c churned and r active rows per
group, the statistic is the uncorrected Pearson chi-square of the 2x2 table
(one degree of freedom): the sum over both groups of
``(c - ec)^2 / ec + (r - er)^2 / er`` with ``ec = n * C / N`` and
``er = n * A / N`` (C, A, N the column totals). Rows whose churn is neither
'Yes' nor 'No' count only in n. A zero expected count or an empty group
gives a null statistic and 'Not significant'.

All tests are computed from counts: several tests share one aggregate pass
over the rows, and level-wise tests reuse the segment facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.numeric import percent, round_half_away
from churnscope.operators.facts import SEGMENT_DIMS
from churnscope.operators.marts import DEFAULT_MIN_SEGMENT_SIZE, segment_totals
from churnscope.sources.subscribers import is_active, is_churned

# Chi-square critical value at alpha 0.05, one degree of freedom.
CRITICAL_VALUE_0_05 = 3.841
SIGNIFICANT = "Significant (p < 0.05)"
NOT_SIGNIFICANT = "Not significant"

CHI2_COLUMNS = [
    "comparison",
    "group_n",
    "group_churn_rate_pct",
    "comparison_group_churn_rate_pct",
    "chi2_statistic",
    "critical_value_alpha_0_05",
    "result",
]


def chi2_statistic(
    n_g: Column, c_g: Column, r_g: Column, n_all: Column, c_all: Column, r_all: Column
) -> Column:
    """Unrounded one-vs-rest statistic from group and total counts (null when undefined)."""
    def d(c: Column) -> Column:
        return c.cast("double")

    n_r, c_r, r_r = n_all - n_g, c_all - c_g, r_all - r_g
    big_n, big_c, big_a = d(n_all), d(c_all), d(r_all)
    ec_g = d(n_g) * big_c / big_n
    er_g = d(n_g) * big_a / big_n
    ec_r = d(n_r) * big_c / big_n
    er_r = d(n_r) * big_a / big_n

    def part(obs_c: Column, obs_r: Column, exp_c: Column, exp_r: Column) -> Column:
        return F.pow(d(obs_c) - exp_c, 2) / exp_c + F.pow(d(obs_r) - exp_r, 2) / exp_r

    defined = (
        (n_g > 0)
        & (n_r > 0)
        & (ec_g != 0)
        & (er_g != 0)
        & (ec_r != 0)
        & (er_r != 0)
    )
    return F.when(defined, part(c_g, r_g, ec_g, er_g) + part(c_r, r_r, ec_r, er_r))


def chi2_report_columns(
    n_g: Column, c_g: Column, r_g: Column, n_all: Column, c_all: Column, r_all: Column
) -> list[Column]:
    """group_n, both rates, rounded statistic and result label."""
    stat = chi2_statistic(n_g, c_g, r_g, n_all, c_all, r_all)
    return [
        n_g.cast("bigint").alias("group_n"),
        round_half_away(percent(c_g, n_g), 1).alias("group_churn_rate_pct"),
        round_half_away(percent(c_all - c_g, n_all - n_g), 1).alias("comparison_group_churn_rate_pct"),
        round_half_away(stat, 2).alias("chi2_statistic"),
        F.when(stat > F.lit(CRITICAL_VALUE_0_05), F.lit(SIGNIFICANT))
        .otherwise(F.lit(NOT_SIGNIFICANT))
        .alias("result"),
    ]


def _tests_from_wide(wide: DataFrame, tests: Sequence[tuple[str, Column]]) -> DataFrame:
    """Turn one wide row of group and total counts into one report row per test."""
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("test_order"),
                F.lit(label).alias("comparison"),
                F.col(f"n_{i}").alias("n_g"),
                F.col(f"c_{i}").alias("c_g"),
                F.col(f"r_{i}").alias("r_g"),
            )
            for i, (label, _) in enumerate(tests)
        ]
    )
    long = wide.select("n_all", "c_all", "r_all", F.inline(rows))
    return long.select(
        "test_order",
        "comparison",
        *chi2_report_columns(F.col("n_g"), F.col("c_g"), F.col("r_g"), F.col("n_all"), F.col("c_all"), F.col("r_all")),
    ).select(
        "test_order",
        "comparison",
        "group_n",
        "group_churn_rate_pct",
        "comparison_group_churn_rate_pct",
        "chi2_statistic",
        F.lit(CRITICAL_VALUE_0_05).alias("critical_value_alpha_0_05"),
        "result",
    ).orderBy("test_order").drop("test_order")


def one_vs_rest_tests(clean: DataFrame, tests: Sequence[tuple[str, Column]]) -> DataFrame:
    """Chi-square tests of (comparison label, group predicate) pairs in one pass.

    One aggregate over the rows counts every group and the totals; the one
    wide row is then turned into one row per test, in the given order.
    """
    churned, active = is_churned(), is_active()
    aggs = [
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(churned).alias("c_all"),
        F.count_if(active).alias("r_all"),
    ]
    for i, (_, pred) in enumerate(tests):
        aggs += [
            F.count_if(pred).alias(f"n_{i}"),
            F.count_if(pred & churned).alias(f"c_{i}"),
            F.count_if(pred & active).alias(f"r_{i}"),
        ]
    return _tests_from_wide(clean.agg(*aggs), tests)


def one_vs_rest_tests_from_facts(facts: DataFrame, tests: Sequence[tuple[str, Column]]) -> DataFrame:
    """As :func:`one_vs_rest_tests` for predicates on segment columns, from the facts."""

    def total(measure: str, pred: Column | None = None) -> Column:
        value = F.col(measure) if pred is None else F.when(pred, F.col(measure)).otherwise(F.lit(0))
        return F.coalesce(F.sum(value), F.lit(0))

    aggs = [total("customers").alias("n_all"), total("churned").alias("c_all"), total("active").alias("r_all")]
    for i, (_, pred) in enumerate(tests):
        aggs += [
            total("customers", pred).alias(f"n_{i}"),
            total("churned", pred).alias(f"c_{i}"),
            total("active", pred).alias(f"r_{i}"),
        ]
    return _tests_from_wide(facts.agg(*aggs), tests)


def equals_test(column: str, value: str, label: str) -> tuple[str, Column]:
    """A test whose group is the rows where ``column`` equals ``value`` exactly."""
    return label, F.col(column) == F.lit(value)


# The two published tests and the no-effect control test.
ELECTRONIC_CHECK_TEST = ("payment_method", "Electronic check", "Electronic check vs. all other payment methods")
FIBER_OPTIC_TEST = ("internet_service", "Fiber optic", "Fiber optic vs. all other internet service")
MALE_TEST = ("gender", "Male", "Male vs. all other customers")


def chi2_one_vs_rest(clean: DataFrame, column: str, value: str, label: str) -> DataFrame:
    return one_vs_rest_tests(clean, [equals_test(column, value, label)])


def significance_checks(clean: DataFrame) -> DataFrame:
    """The published pair: Electronic check, then Fiber optic, in one pass."""
    return one_vs_rest_tests(clean, [equals_test(*ELECTRONIC_CHECK_TEST), equals_test(*FIBER_OPTIC_TEST)])


def significance_checks_from_facts(facts: DataFrame) -> DataFrame:
    """The published pair computed from the segment facts (no rescan of rows)."""
    return one_vs_rest_tests_from_facts(
        facts, [equals_test(*ELECTRONIC_CHECK_TEST), equals_test(*FIBER_OPTIC_TEST)]
    )


def _with_totals(counts: DataFrame, *keys: str) -> DataFrame:
    """Add the sums of (``n_g``, ``c_g``, ``r_g``) over all groups that share ``keys``."""
    together = Window.partitionBy(*keys)
    return counts.withColumns({f"{k}_all": F.sum(f"{k}_g").over(together) for k in ("n", "c", "r")})


def chi2_all_levels(
    facts: DataFrame, levels: DataFrame, dims: Sequence[str] = SEGMENT_DIMS
) -> DataFrame:
    """One-vs-rest test for every catalogued level of the segment columns.

    ``levels`` is the level catalog (column_name, level, level_rank, ...).
    Every fact row counts once under each column, so the counts of a column's
    levels, catalogued or not, add up to the totals and one scan serves all.
    """
    by_column = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("level")) for d in dims])
    per_level = (
        facts.select(F.inline(by_column), "customers", "churned", "active")
        .groupBy("dimension", "level")
        .agg(F.sum("customers").alias("n_g"), F.sum("churned").alias("c_g"), F.sum("active").alias("r_g"))
    )
    catalog = (
        levels.filter(F.col("column_name").isin(*dims))
        .select(F.col("column_name").alias("dimension"), "level", "level_rank", F.lit(True).alias("catalogued"))
        .dropDuplicates(["dimension", "level"])
    )
    counts = catalog.join(per_level, ["dimension", "level"], "full_outer").fillna(0, ["n_g", "c_g", "r_g"])
    return _with_totals(counts, "dimension").filter("catalogued").select(
        "dimension",
        "level",
        *chi2_report_columns(F.col("n_g"), F.col("c_g"), F.col("r_g"), F.col("n_all"), F.col("c_all"), F.col("r_all")),
        "level_rank",
    ).orderBy("dimension", "level_rank", "level").drop("level_rank")


def segment_chi2_vs_rest(facts: DataFrame, min_size: int = DEFAULT_MIN_SEGMENT_SIZE) -> DataFrame:
    """Each combined segment of at least ``min_size`` rows against all other rows."""
    counts = segment_totals(facts).select(
        *SEGMENT_DIMS, F.col("customers").alias("n_g"), F.col("churned").alias("c_g"), F.col("active").alias("r_g")
    )
    # The totals run over one row per segment, never over base rows.
    segments = _with_totals(counts).filter(
        F.col("contract").isNotNull()
        & F.col("internet_service").isNotNull()
        & F.col("payment_method").isNotNull()
        & (F.col("n_g") >= F.lit(min_size))
    )
    return segments.select(
        *SEGMENT_DIMS,
        *chi2_report_columns(F.col("n_g"), F.col("c_g"), F.col("r_g"), F.col("n_all"), F.col("c_all"), F.col("r_all")),
    ).orderBy(F.col("chi2_statistic").desc_nulls_last(), *[F.col(d).asc_nulls_last() for d in SEGMENT_DIMS])
