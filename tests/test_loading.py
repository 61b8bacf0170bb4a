"""CSV loads, category repair, the new-data check and the export's status row."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from churnscope.operators import model, quality
from churnscope.plans import model_jobs, quality_jobs
from churnscope.plans.pipeline import export_marts
from churnscope.operators.facts import segment_facts
from churnscope.sources.csv_records import csv_records, steady_blocks
from churnscope.sources.subscribers import CSV_TEXT, RAW_TO_CLEAN, clean, read_subscriber_csv
from churnscope.sources.tables import new_run_dir, read_subscriber_extract
from conftest import tables_dir
from rows import extract_rows

# Made-up text that a careless reader or writer would change.
TEXTS = ['a,b', 'say "yes"', '"', "back\\slash\\", "two\nlines", "dos\r\nlines", " outer ", "Électronic", "#", "\\N", "null"]


@pytest.fixture
def table(spark):
    name = "loaded_customers"
    yield name
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def deliver(spark, rows, files: int = 1) -> str:
    path = f"{new_run_dir(spark, 'csv-test')}/files"
    rows.select(*RAW_TO_CLEAN).repartition(files).write.options(**CSV_TEXT, emptyValue="").csv(path)
    return path


def as_rows(df) -> list:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_csv_text_survives_and_a_second_load_replaces_the_first(spark, table):
    given = [{"customerID": t, "PaymentMethod": t, "TotalCharges": " 7.5 "} for t in TEXTS]
    given += [{"customerID": None, "Contract": "", "MonthlyCharges": None}] * 2
    raw = extract_rows(spark, *given)
    expected = as_rows(clean(raw).withColumn("contract", F.nullif("contract", F.lit(""))).select(*RAW_TO_CLEAN.values()))
    assert as_rows(quality_jobs.load_subscriber_csv(spark, deliver(spark, raw), table)) == expected
    assert as_rows(quality_jobs.load_subscriber_csv(spark, deliver(spark, raw, 4), table)) == expected
    assert as_rows(spark.sql(f"SELECT * FROM {table}")) == expected


def test_many_tasks_share_a_csv_file_with_line_breaks_in_quotes(spark, table):
    # Made-up text: line breaks, quotes and commas fall on all sides of the cuts, one text spans several.
    texts = [f"{t}{i}" for i in range(12) for t in (*TEXTS, '5" wide', "\n", '"\n"",\n')] + ['long\n,"' * 300]
    raw = extract_rows(spark, *[{"customerID": t, "PaymentMethod": t} for t in texts])
    path = deliver(spark, raw)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        with steady_blocks(spark):
            rows = read_subscriber_csv(spark, path)
            tasks = rows.select(F.spark_partition_id()).distinct().count()
        loaded = as_rows(quality_jobs.load_subscriber_csv(spark, path, table))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert tasks > 20
    assert loaded == as_rows(clean(raw).select(*RAW_TO_CLEAN.values()))


def test_csv_records_keep_odd_bytes(spark, tmp_path):
    # Made-up text with zero bytes, a byte that is not UTF-8, and empty lines.
    (tmp_path / "odd.csv").write_bytes(b'a,b\r\n\n1\x00,2\x00\n\r\n"\xc3\x89\n\x00",\xff\r\n,')
    records = csv_records(spark, str(tmp_path), ["a", "b"])
    assert sorted(r.record for r in records.collect()) == ['"É\n\x00",\ufffd', ",", "1\x00,2\x00"]


def test_a_csv_file_cut_in_two_ways_is_refused(spark):
    path = deliver(spark, extract_rows(spark, *[{"customerID": f"{i},\n"} for i in range(9)]))
    rows = read_subscriber_csv(spark, path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500b")
    try:
        with pytest.raises(Exception, match="(?s)other blocks than before"):
            rows.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_wrong_delivery_leaves_the_table_as_it_was(spark, table):
    quality_jobs.load_subscriber_csv(spark, deliver(spark, extract_rows(spark, {"customerID": "kept"})), table)
    with pytest.raises(FileNotFoundError, match="no-such-file"):
        quality_jobs.load_subscriber_csv(spark, "/no-such-file.csv", table)
    other = f"{new_run_dir(spark, 'csv-test')}/files"
    renamed = extract_rows(spark, {}).select(*RAW_TO_CLEAN).withColumnRenamed("Churn", "Left")
    renamed.write.options(**CSV_TEXT).csv(other)
    with pytest.raises(Exception, match="(?s)Left"):
        quality_jobs.load_subscriber_csv(spark, other, table)
    assert [r.customer_id for r in spark.table(table).collect()] == ["kept"]


def test_category_repair_accepts_one_fitting_level_only(spark):
    catalog = [("contract", "One year"), ("contract", "One year"), ("churn", "No"), ("gender", "Male"), ("gender", "MALE")]
    levels = spark.createDataFrame(catalog, "column_name string, level string")
    values = [" one YEAR ", "One year", "One  year", "One year\t", None, "Öne year", ""]
    rows = clean(extract_rows(spark, *[{"Contract": v, "gender": "male", "Churn": "no"} for v in values], {"gender": "Male"}))
    once = quality.repair_category_values(rows, levels)
    got = [(r.contract, r.gender, r.churn, r.repaired) for r in once.collect()]
    kept = ["One year\t" if v == "One year\t" else v for v in values]
    kept[0] = "One year"
    assert got[:-1] == [
        (v, "male", "No", ["churn", "contract"] if i == 0 else ["churn"]) for i, v in enumerate(kept)
    ]
    assert got[-1][1:] == ("Male", "No", [])
    again = quality.repair_category_values(once.drop("repaired"), levels)
    assert {len(r.repaired) for r in again.collect()} == {0}
    assert as_rows(again.drop("repaired")) == as_rows(once.drop("repaired"))


def test_new_data_check_equals_a_direct_computation(spark):
    folder = tables_dir("odd")
    got = {r["sample"]: r for r in model_jobs.new_data_model_check(spark, folder).collect()}
    raw = read_subscriber_extract(spark, folder)
    first = sorted((r[1], r[0]) for r in raw.groupBy("batch_id").agg(F.min("loaded_at")).collect())
    latest = {b for _, b in first[len(first) - math.ceil(len(first) / 4) :]}
    levels = spark.read.parquet(f"{folder}/level_catalog.parquet")
    design = model.design_matrix(clean(raw), levels, ["batch_id"]).toPandas()
    old, new = design[~design.batch_id.isin(latest)], design[design.batch_id.isin(latest)]
    new = new[new.customer_id.notna() & ~new.customer_id.isin(set(old.customer_id.dropna()))]
    assert (got["training"]["rows"], got["new"]["rows"]) == (len(old), len(new))
    fitted = model.fit_classifier(spark.createDataFrame(old))
    weights, churned = fitted.coefficients.toArray(), new.churn.to_numpy() == 1
    said = new[list(model.PREDICTORS)].to_numpy(dtype=float) @ weights + fitted.intercept > 0
    assert math.isclose(got["new"]["accuracy"], (said == churned).mean())
    assert math.isclose(got["new"]["recall"], (said & churned).sum() / churned.sum())
    assert math.isclose(got["new"]["majority_baseline"], 1 - churned.mean())


def test_new_data_check_without_new_customers_or_classes(spark):
    day = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    given = [{"customerID": f"c{i}", "Churn": "Yes" if i % 2 else "No", "tenure": i} for i in range(8)]
    rows = [{**r, "batch_id": b, "loaded_at": day + dt.timedelta(b)} for r in given for b in (1, 2)]
    levels = spark.read.parquet(f"{tables_dir('odd')}/level_catalog.parquet")
    raw = extract_rows(spark, *rows)
    design = model.design_matrix(clean(raw), levels, ["batch_id"])
    training, new = model.split_by_landing(design, raw.select("batch_id", "loaded_at").distinct())
    result = {r["sample"]: r for r in model.new_data_check(training, new).collect()}
    assert (result["training"]["rows"], result["new"]["rows"], result["new"]["accuracy"]) == (8, 0, None)
    with pytest.raises(model.ModelFitError):
        model.new_data_check(training.where("churn = 0"), new)


def test_the_status_row_follows_the_last_mart(spark):
    out = new_run_dir(spark, "marts-test")
    for _ in range(2):
        export_marts(spark, segment_facts(clean(extract_rows(spark, {}))), out)
        assert [tuple(r) for r in spark.read.parquet(f"{out}/export_status").collect()] == [("export complete", 8)]
