"""Churn model: Spark ML fits against independent numpy fits, split and metrics."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.operators import model
from churnscope.plans import model_jobs, reports
from churnscope.sources.tables import read_table
from conftest import tables_dir

FOLDER = tables_dir("sf0.01")


@pytest.fixture(scope="module")
def design(spark):
    rows = reports.clean_rows(spark, FOLDER)
    d = model.design_matrix(rows, read_table(spark, FOLDER, "level_catalog")).cache()
    d.count()
    yield d
    d.unpersist()


def to_numpy(df):
    pdf = df.select("churn", *model.PREDICTORS).toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf[model.PREDICTORS].to_numpy(dtype=float)])
    return x, pdf["churn"].to_numpy(dtype=float)


def newton_logit(x, y, ridge=0.0, iters=50):
    """Maximise the log-likelihood minus ridge/2 * |w|^2 (intercept free) by Newton steps."""
    beta = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-x @ beta))
        grad = x.T @ (y - p) - penalty * beta
        hess = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta, hess


def test_logit_matches_newton_fit(spark, design):
    fitted = model.fit_logit(design)
    x, y = to_numpy(design)
    beta, hess = newton_logit(x, y)
    spark_beta = np.array([fitted.intercept, *fitted.coefficients])
    assert np.allclose(spark_beta, beta, rtol=1e-6, atol=1e-8)
    se = np.sqrt(np.diag(np.linalg.inv(hess)))
    p_numpy = [math.erfc(abs(b / s) / math.sqrt(2)) for b, s in zip(beta[1:], se[1:])]
    p_spark = list(fitted.summary.pValues)[: len(model.PREDICTORS)]
    assert np.allclose(p_spark, p_numpy, atol=1e-9)


def test_coefficient_table_shape_and_order(spark, design):
    table = model.coefficient_table(model.fit_logit(design)).collect()
    assert [r["variable"] for r in table if r["variable"].startswith("C(contract)")]
    assert len(table) == 10
    p = [r["p_value"] for r in table]
    assert p == sorted(p)
    for r in table:
        # Odds ratios come from the unrounded coefficient.
        assert r["odds_ratio"] == pytest.approx(math.exp(r["coefficient"]), rel=1e-4, abs=1e-4)
        if r["p_value"] != 0.05:
            assert r["significant_at_0_05"] == (r["p_value"] < 0.05)


def test_split_is_stratified_and_deterministic(spark, design):
    flagged = model.split_flag(design)
    summary = {r["churn"]: (r["rows"], r["test_rows"]) for r in model.split_summary(flagged).collect()}
    for rows, test_rows in summary.values():
        assert abs(test_rows / rows - 0.25) <= model.split_tolerance(rows)
    again = model.split_flag(design.repartition(13)).filter("is_test").select("customer_id", "churn", "tenure")
    first = flagged.filter("is_test").select("customer_id", "churn", "tenure")
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    assert sorted(map(tuple, again.collect()), key=key) == sorted(map(tuple, first.collect()), key=key)


def test_classifier_matches_ridge_newton_fit(spark, design):
    train = model.split_flag(design).filter(~F.col("is_test")).cache()
    fitted = model.fit_classifier(train)
    x, y = to_numpy(train)
    beta, _ = newton_logit(x, y, ridge=1.0)
    spark_beta = np.array([fitted.intercept, *fitted.coefficients])
    assert np.allclose(spark_beta, beta, rtol=1e-6, atol=1e-6)
    train.unpersist()


def test_holdout_metrics_match_direct_computation(spark, design):
    flagged = model.split_flag(design)
    fitted = model.fit_classifier(flagged.filter(~F.col("is_test")))
    scores = model.score(fitted, flagged.filter(F.col("is_test"))).cache()
    metrics = model.holdout_metrics(scores).collect()[0]
    pdf = scores.toPandas()
    y = pdf["churn"].to_numpy()
    s = pdf["probability"].to_numpy()
    pred = pdf["predicted"].to_numpy()
    assert (pred == (s > 0.5)).all()
    tp = int(((pred == 1) & (y == 1)).sum())
    assert metrics["test_rows"] == len(y)
    assert metrics["accuracy"] == pytest.approx((pred == y).mean(), abs=1e-12)
    assert metrics["precision"] == pytest.approx(tp / (pred == 1).sum(), abs=1e-12)
    assert metrics["recall"] == pytest.approx(tp / (y == 1).sum(), abs=1e-12)
    neg = np.sort(s[y == 0])
    pos = s[y == 1]
    below = np.searchsorted(neg, pos, side="left")
    ties = np.searchsorted(neg, pos, side="right") - below
    auc = (below.sum() + 0.5 * ties.sum()) / (len(pos) * len(neg))
    assert metrics["roc_auc"] == pytest.approx(auc, abs=1e-12)
    assert metrics["majority_baseline"] == pytest.approx((y == 0).mean(), abs=1e-12)
    scores.unpersist()


def test_exclusions_law(spark):
    exclusions = {r["column_name"]: r["excluded_rows"] for r in model_jobs.model_level_exclusions(spark, FOLDER).collect()}
    clean_rows = reports.clean_rows(spark, FOLDER).count()
    assert exclusions["any"] == clean_rows - model_jobs.design_matrix(spark, FOLDER).count()


def test_majority_baseline(spark):
    row = model_jobs.majority_baseline(spark, FOLDER).collect()[0]
    assert row["majority_share"] == max(row["share_no_churn"], 1 - row["share_no_churn"])
    everyone = model_jobs.design_matrix(spark, FOLDER).agg(F.avg((F.col("churn") == 0).cast("double"))).collect()[0][0]
    assert abs(row["share_no_churn"] - everyone) <= 4 * math.sqrt(0.25 / row["test_rows"])
