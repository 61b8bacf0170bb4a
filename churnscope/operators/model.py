"""Multivariate churn model on Spark ML.

Two questions, as a churn analyst asks them:

* inference - which factors stay associated with churn once contract,
  internet service, payment method, tenure, monthly charge and senior
  status are all controlled together: an unpenalised logistic regression
  (``GeneralizedLinearRegression``, IRLS) with Wald p-values;
* prediction - does the model rank churners above non-churners on rows it
  has not seen: a ridge logistic classifier on a seeded 75/25 split,
  scored by accuracy, precision, recall and exact ROC-AUC.

Both fits are distributed: each IRLS / L-BFGS step is one aggregate over
the executors and only the coefficient vector reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.numeric import round_half_away
from churnscope.operators.quality import with_level_flags
from churnscope.sources.subscribers import CHURNED_VALUE, SEGMENT_DIMS

# Treatment-coded factor indicators: (design column, factor, level, term
# name). The baselines Two year, DSL and Credit card (automatic) get no
# column; each coefficient reads "versus the baseline level".
FACTOR_INDICATORS: list[tuple[str, str, str, str]] = [
    ("contract_one_year", "contract", "One year", "C(contract)[T.One year]"),
    ("contract_month_to_month", "contract", "Month-to-month", "C(contract)[T.Month-to-month]"),
    ("internet_no", "internet_service", "No", "C(internet_service)[T.No]"),
    ("internet_fiber_optic", "internet_service", "Fiber optic", "C(internet_service)[T.Fiber optic]"),
    ("payment_bank_transfer", "payment_method", "Bank transfer (automatic)", "C(payment_method)[T.Bank transfer (automatic)]"),
    ("payment_mailed_check", "payment_method", "Mailed check", "C(payment_method)[T.Mailed check]"),
    ("payment_electronic_check", "payment_method", "Electronic check", "C(payment_method)[T.Electronic check]"),
]
NUMERIC_PREDICTORS: list[str] = ["tenure", "monthly_charges", "senior_citizen"]
PREDICTORS: list[str] = [c for c, _, _, _ in FACTOR_INDICATORS] + NUMERIC_PREDICTORS
TERM_NAMES: dict[str, str] = {c: term for c, _, _, term in FACTOR_INDICATORS} | {c: c for c in NUMERIC_PREDICTORS}

DESIGN_COLUMNS = ["customer_id", "churn", *PREDICTORS]

# Holdout split: test share and seed.
TEST_FRACTION = 0.25
SPLIT_SEED = 42
_SPLIT_BUCKETS = 1_000_000_000

SIGNIFICANCE_LEVEL = 0.05
LOGIT_MAX_ITER = 100
LOGIT_TOL = 1e-10


class ModelFitError(RuntimeError):
    """Raised when a model fit does not converge."""


def design_matrix(clean: DataFrame, levels: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Model rows: label, treatment-coded factors and numeric predictors, then the columns ``more``.

    A row is kept only when each factor holds one of its catalogued levels
    and tenure, monthly charge and senior flag are present.
    """
    flagged = with_level_flags(clean, levels, SEGMENT_DIMS)
    keep = F.lit(True)
    for d in SEGMENT_DIMS:
        keep = keep & F.col(f"{d}__known")
    for c in NUMERIC_PREDICTORS:
        keep = keep & F.col(c).isNotNull()
    indicators = [
        F.when(F.col(factor) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0)).alias(col)
        for col, factor, level, _ in FACTOR_INDICATORS
    ]
    label = F.when(F.col("churn") == F.lit(CHURNED_VALUE), F.lit(1)).otherwise(F.lit(0))
    return flagged.filter(keep).select(
        "customer_id",
        label.cast("int").alias("churn"),
        *indicators,
        F.col("tenure").cast("int"),
        F.col("monthly_charges").cast("double"),
        F.col("senior_citizen").cast("int"),
        *more,
    )


def model_level_exclusions(clean: DataFrame, levels: DataFrame) -> DataFrame:
    """Rows left out of the model, per reason and in total ('any')."""
    flagged = with_level_flags(clean, levels, SEGMENT_DIMS)
    reasons = [(d, ~F.col(f"{d}__known")) for d in SEGMENT_DIMS]
    reasons += [(c, F.col(c).isNull()) for c in NUMERIC_PREDICTORS]
    any_reason = F.lit(False)
    for _, cond in reasons:
        any_reason = any_reason | cond
    wide = flagged.agg(
        *[F.count_if(cond).alias(f"x{i}") for i, (_, cond) in enumerate(reasons)],
        F.count_if(any_reason).alias("x_any"),
    )
    rows = [F.struct(F.lit(i).alias("o"), F.lit(name).alias("column_name"), F.col(f"x{i}").alias("excluded_rows"))
            for i, (name, _) in enumerate(reasons)]
    rows.append(F.struct(F.lit(len(reasons)).alias("o"), F.lit("any").alias("column_name"), F.col("x_any").alias("excluded_rows")))
    return wide.select(F.inline(F.array(*rows))).orderBy("o").select(
        "column_name", F.col("excluded_rows").cast("bigint")
    )


def assemble(design: DataFrame, predictors: Sequence[str] = PREDICTORS) -> DataFrame:
    """Design rows with a ``features`` vector and a double ``label``."""
    assembler = VectorAssembler(inputCols=list(predictors), outputCol="features", handleInvalid="error")
    return assembler.transform(design).withColumn("label", F.col("churn").cast("double"))


# ------------------------------------------------------------------ logit


def fit_logit(design: DataFrame):
    """Unpenalised maximum-likelihood logit (IRLS); fails when not converged."""
    data = assemble(design).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        glr = GeneralizedLinearRegression(
            family="binomial",
            link="logit",
            featuresCol="features",
            labelCol="label",
            maxIter=LOGIT_MAX_ITER,
            tol=LOGIT_TOL,
            regParam=0.0,
        )
        model = glr.fit(data)
        if model.summary.numIterations >= LOGIT_MAX_ITER:
            raise ModelFitError(f"logit fit did not converge in {LOGIT_MAX_ITER} iterations")
        return model
    finally:
        data.unpersist()


def coefficient_table(model, predictors: Sequence[str] = PREDICTORS) -> DataFrame:
    """Coefficients, odds ratios and Wald p-values; intercept omitted.

    Ordered by p-value, ties (p-values that underflow to 0) by |z| descending.
    """
    summary = model.summary
    coefs = list(model.coefficients)
    z = list(summary.tValues)
    p = list(summary.pValues)
    rows = [
        (TERM_NAMES[name], float(coefs[i]), float(p[i]), abs(float(z[i])))
        for i, name in enumerate(predictors)
    ]
    spark = model.summary.predictions.sparkSession
    df = spark.createDataFrame(rows, "variable string, coefficient double, p_value double, abs_z double")
    return df.select(
        "variable",
        round_half_away(F.col("coefficient"), 4).alias("coefficient"),
        round_half_away(F.exp("coefficient"), 4).alias("odds_ratio"),
        round_half_away(F.col("p_value"), 4).alias("p_value"),
        (F.col("p_value") < F.lit(SIGNIFICANCE_LEVEL)).alias("significant_at_0_05"),
        F.col("p_value").alias("_p"),
        "abs_z",
    ).orderBy(F.col("_p").asc(), F.col("abs_z").desc()).drop("_p", "abs_z")


def logit_coefficients(design: DataFrame) -> DataFrame:
    return coefficient_table(fit_logit(design))


# ------------------------------------------------------------------ split


def split_flag(design: DataFrame, fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    """Design rows with ``is_test``, decided by a seeded hash of the row's values.

    The hash of (seed, row values) is uniform, so each churn class sends
    ``fraction`` of its rows to test in expectation: stratified without a
    shuffle or a per-class sort, identical on every rerun and partitioning.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in DESIGN_COLUMNS])
    bucket = F.pmod(h, F.lit(_SPLIT_BUCKETS))
    return design.withColumn("is_test", bucket < F.lit(int(round(fraction * _SPLIT_BUCKETS))))


def split_summary(flagged: DataFrame) -> DataFrame:
    """Rows and test rows per churn class."""
    return (
        flagged.groupBy("churn")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_test").alias("test_rows"))
        .select(F.col("churn").cast("int"), F.col("rows").cast("bigint"), F.col("test_rows").cast("bigint"))
        .orderBy("churn")
    )


# ------------------------------------------------------------- classifier


def fit_classifier(train: DataFrame, l2: float = 1.0) -> LogisticRegressionModel:
    """Ridge logistic classifier: summed log-loss + ``l2``/2 * |w|^2, intercept free.

    Spark averages the loss over rows, so the penalty is ``l2 / n``; the
    features are used as given (no standardisation of the penalty).
    """
    data = assemble(train).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = data.count()
        if n == 0:
            raise ModelFitError("no training rows")
        lr = LogisticRegression(
            featuresCol="features",
            labelCol="label",
            regParam=l2 / n,
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=1000,
            tol=1e-12,
            family="binomial",
        )
        return lr.fit(data)
    finally:
        data.unpersist()


def classifier_coefficients(model: LogisticRegressionModel, predictors: Sequence[str] = PREDICTORS) -> DataFrame:
    rows = [(name, float(w)) for name, w in zip(predictors, model.coefficients)]
    rows.append(("intercept", float(model.intercept)))
    spark = model.summary.predictions.sparkSession
    return spark.createDataFrame(rows, "feature string, coefficient double")


def score(model: LogisticRegressionModel, test: DataFrame) -> DataFrame:
    """Churn probability and predicted label (probability above 0.5) per row."""
    scored = model.transform(assemble(test))
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "customer_id",
        F.col("churn").cast("int"),
        prob.alias("probability"),
        F.when(prob > F.lit(0.5), F.lit(1)).otherwise(F.lit(0)).alias("predicted"),
    )


def holdout_metrics(scores: DataFrame) -> DataFrame:
    """Accuracy, precision, recall, exact ROC-AUC and majority baseline.

    ROC-AUC is computed without binning by Spark ML's distributed sort of
    the scores (ties counted half), so it equals the pairwise probability.
    The scores are persisted for the two passes (counts, then the sort), and
    the result is built from the one aggregate row, so scoring runs once.
    """
    pos = F.col("churn") == 1
    pred = F.col("predicted") == 1
    scored = scores.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = scored.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("predicted") == F.col("churn")).alias("correct"),
            F.count_if(pred & pos).alias("tp"),
            F.count_if(pred).alias("pp"),
            F.count_if(pos).alias("ap"),
        )
        row = counts.first()
        auc = None
        if row["n"] and 0 < row["ap"] < row["n"]:
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0
            )
            auc = float(evaluator.evaluate(scored.withColumn("label", F.col("churn").cast("double"))))
    finally:
        scored.unpersist()
    counts = scores.sparkSession.createDataFrame([tuple(row)], counts.schema)
    return counts.select(
        F.col("n").cast("bigint").alias("test_rows"),
        F.try_divide(F.col("correct").cast("double"), F.col("n")).alias("accuracy"),
        F.try_divide(F.col("tp").cast("double"), F.col("pp")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("ap")).alias("recall"),
        F.lit(auc).cast("double").alias("roc_auc"),
        F.try_divide((F.col("n") - F.col("ap")).cast("double"), F.col("n")).alias("majority_baseline"),
    )


def majority_baseline(test: DataFrame) -> DataFrame:
    """Accuracy of always predicting no churn, and of the more common class."""
    share = F.avg(F.when(F.col("churn") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    agg = test.agg(F.count(F.lit(1)).alias("test_rows"), share.alias("share_no_churn"))
    return agg.select(
        F.col("test_rows").cast("bigint"),
        "share_no_churn",
        F.greatest(F.col("share_no_churn"), F.lit(1.0) - F.col("share_no_churn")).alias("majority_share"),
    )


def split_tolerance(rows: int, fraction: float = TEST_FRACTION) -> float:
    """Four standard deviations of a per-class test share over ``rows`` rows."""
    return 4.0 * math.sqrt(fraction * (1 - fraction) / rows) if rows else 1.0


def split_by_landing(design: DataFrame, batches: DataFrame, new_share: float = 0.25) -> tuple[DataFrame, DataFrame]:
    """Training rows, and rows of customers that landed only after them.

    ``design`` has ``batch_id``; ``batches`` has ``batch_id`` and its first
    ``loaded_at``. The latest ``new_share`` of the batches, rounded up, is new.
    Customers without an id, or known from training rows, are no new customers.
    """
    order = Window.orderBy("loaded_at", "batch_id")
    numbered = batches.select("batch_id", F.row_number().over(order).alias("n"), F.count("*").over(Window.partitionBy()).alias("all"))
    new = numbered.where(F.col("n") > F.col("all") - F.ceil(F.col("all") * new_share)).select("batch_id")
    training = design.join(new, "batch_id", "left_anti")
    later = design.join(new, "batch_id", "left_semi").where(F.col("customer_id").isNotNull())
    return training, later.join(training.select("customer_id"), "customer_id", "left_anti")


def new_data_check(training: DataFrame, new: DataFrame) -> DataFrame:
    """Metrics of the classifier on its training rows and on new customers, one row each."""
    if training.select("churn").distinct().count() < 2:
        raise ModelFitError("training rows of both classes are needed")
    model = fit_classifier(training)
    samples = []
    for name, rows in (("training", training), ("new", new)):
        metrics = holdout_metrics(score(model, rows)).withColumnRenamed("test_rows", "rows")
        samples.append(metrics.select(F.lit(name).alias("sample"), "*"))
    return samples[0].unionByName(samples[1])
