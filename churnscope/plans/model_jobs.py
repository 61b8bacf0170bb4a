"""Churn-model jobs over the tables in a folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import model
from churnscope.sources.sinks import write_csv_file
from churnscope.sources.subscribers import clean
from churnscope.sources.tables import LEVELS_TABLE, new_run_dir, read_subscriber_extract, read_table


def design_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = clean(read_subscriber_extract(spark, tables_dir))
    return model.design_matrix(rows, read_table(spark, tables_dir, LEVELS_TABLE))


def model_level_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = clean(read_subscriber_extract(spark, tables_dir))
    return model.model_level_exclusions(rows, read_table(spark, tables_dir, LEVELS_TABLE))


def logit_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multivariate logit: coefficients, odds ratios and Wald p-values."""
    return model.logit_coefficients(design_matrix(spark, tables_dir))


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.split_flag(design_matrix(spark, tables_dir))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.split_summary(_split(spark, tables_dir))


def _fit(flagged: DataFrame):
    return model.fit_classifier(flagged.filter(~F.col("is_test")))


def holdout_classifier_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.classifier_coefficients(_fit(_split(spark, tables_dir)))


def holdout_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = _split(spark, tables_dir)
    return model.score(_fit(flagged), flagged.filter(F.col("is_test")))


def holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.holdout_metrics(holdout_scores(spark, tables_dir))


def majority_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.majority_baseline(_split(spark, tables_dir).filter(F.col("is_test")))


def new_data_model_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does the churn pattern hold for customers that landed after the training data?"""
    raw = read_subscriber_extract(spark, tables_dir)
    batches = raw.groupBy("batch_id").agg(F.min("loaded_at").alias("loaded_at"))
    design = model.design_matrix(clean(raw), read_table(spark, tables_dir, LEVELS_TABLE), ["batch_id"])
    design = design.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return model.new_data_check(*model.split_by_landing(design, batches))
    finally:
        design.unpersist()


def run_churn_model(spark: SparkSession, rows: DataFrame, levels: DataFrame, out_dir: str) -> dict:
    """Fit both models once over shared design rows and write their tables.

    Writes ``model_coefficients.csv``, ``holdout_metrics.csv`` and
    ``model_level_exclusions.csv`` into ``out_dir``; returns the frames.
    """
    design = model.split_flag(model.design_matrix(rows, levels)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        coefficients = model.logit_coefficients(design.drop("is_test"))
        classifier = model.fit_classifier(design.filter(~F.col("is_test")))
        scores = model.score(classifier, design.filter(F.col("is_test")))
        metrics = model.holdout_metrics(scores)
        exclusions = model.model_level_exclusions(rows, levels)
        write_csv_file(coefficients, out_dir, "model_coefficients.csv")
        write_csv_file(metrics, out_dir, "holdout_metrics.csv")
        write_csv_file(exclusions, out_dir, "model_level_exclusions.csv")
        return {
            "coefficients": spark.read.option("header", True).schema(coefficients.schema).csv(
                f"{out_dir}/model_coefficients.csv"
            ),
            "metrics": metrics,
            "exclusions": exclusions,
        }
    finally:
        design.unpersist()


def churn_model_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the churn model, write its tables, return the coefficient table."""
    rows = clean(read_subscriber_extract(spark, tables_dir))
    levels = read_table(spark, tables_dir, LEVELS_TABLE)
    result = run_churn_model(spark, rows, levels, new_run_dir(spark, "churn_model"))
    return result["coefficients"]
