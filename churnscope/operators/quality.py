"""Data-quality checks, quarantine and load audits on subscriber rows.

Checks are aggregates: all seven checks of the report come from one
aggregate pass over the clean rows and are then turned into report rows,
so adding a check never adds a scan. The only large shuffle is the exact
distinct count of customer ids, keyed by the id and combined map-side.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.numeric import parse_number_text, percent, round_half_away
from churnscope.operators.current_state import gathered_latest
from churnscope.sources.subscribers import (
    ACTIVE_VALUE,
    CHURNED_VALUE,
    CLEAN_COLUMNS,
    SEGMENT_DIMS,
)
from churnscope.sources.tables import attach_one_row

PASS, FAIL, UNKNOWN = "PASS", "FAIL", "UNKNOWN"

# Report check names, in report order.
CHECK_NAMES: list[str] = [
    "row_count_matches_expected",
    "no_duplicate_customer_id",
    "churn_is_yes_or_no",
    "monthly_charges_non_negative_and_not_null",
    "tenure_non_negative_and_not_null",
    "senior_citizen_is_0_or_1",
    "total_charges_null_only_for_new_signups",
]


class DataQualityError(RuntimeError):
    """Raised in fail-on-failure mode when a check does not pass."""


def additive_check_counts() -> list[Column]:
    """Aggregates of every check except duplicates: sums that merge across batches."""
    churn = F.col("churn")
    charge = F.col("monthly_charges")
    tenure = F.col("tenure")
    senior = F.col("senior_citizen")
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(churn.isNotNull() & ~churn.isin(CHURNED_VALUE, ACTIVE_VALUE)).alias("bad_churn"),
        F.count_if(charge.isNull() | (charge < 0)).alias("bad_charge"),
        F.count_if(tenure.isNull() | (tenure < 0)).alias("bad_tenure"),
        F.count_if(senior.isNotNull() & ~senior.isin(0, 1)).alias("bad_senior"),
        F.count_if(F.col("total_charges").isNull() & tenure.isNotNull() & (tenure != 0)).alias("bad_total"),
    ]


def _check_counts() -> list[Column]:
    """Aggregate columns of the seven checks' actual values (one pass).

    Null ids count as duplicates: rows minus distinct non-null ids.
    """
    duplicates = F.count(F.lit(1)) - F.count_distinct(F.col("customer_id"))
    return [*additive_check_counts(), duplicates.alias("duplicate_ids")]


_ACTUAL_COLUMNS = ["rows", "duplicate_ids", "bad_churn", "bad_charge", "bad_tenure", "bad_senior", "bad_total"]


def _to_report_rows(wide: DataFrame, keys: Sequence[str], expected_rows: Column) -> DataFrame:
    """Turn one wide row of actual values into one row per check."""
    checks = []
    for i, (name, actual) in enumerate(zip(CHECK_NAMES, _ACTUAL_COLUMNS)):
        expected = expected_rows if i == 0 else F.lit(0).cast("bigint")
        checks.append(
            F.struct(
                F.lit(i).alias("check_order"),
                F.lit(name).alias("check_name"),
                expected.cast("bigint").alias("expected"),
                F.col(actual).cast("bigint").alias("actual"),
            )
        )
    long = wide.select(*keys, F.inline(F.array(*checks)))
    result = (
        F.when(F.col("expected").isNull(), F.lit(UNKNOWN))
        .when(F.col("actual") == F.col("expected"), F.lit(PASS))
        .otherwise(F.lit(FAIL))
    )
    return long.select(*keys, "check_order", "check_name", "expected", "actual", result.alias("result"))


def quality_report(clean: DataFrame, batches: DataFrame) -> DataFrame:
    """Seven pass/fail checks over the clean rows, one report row each.

    The expected row count is the sum of the rows the extract files
    declared (missing declarations skipped). Failures are reported, never
    raised; see :func:`raise_on_failure`.
    """
    return report_from_counts(clean.agg(*_check_counts()), batches)


def report_from_counts(wide: DataFrame, batches: DataFrame) -> DataFrame:
    """The seven report rows from one row of check counts."""
    declared = batches.agg(F.sum("declared_rows").alias("declared_rows"))
    wide = attach_one_row(wide, declared)
    report = _to_report_rows(wide, [], F.col("declared_rows"))
    # Without a declaration the row count is simply not equal: FAIL, not UNKNOWN.
    report = report.withColumn(
        "result",
        F.when(F.col("result") == F.lit(UNKNOWN), F.lit(FAIL)).otherwise(F.col("result")),
    )
    return report.orderBy("check_order").drop("check_order")


def current_state_quality_report(clean: DataFrame) -> DataFrame:
    """The seven checks over the newest record per customer instead of every row.

    Shows which bad values are still current after later extracts superseded
    the rows that carried them. The row-count check expects one record per
    distinct non-null customer id of the landed rows, and the duplicate check
    confirms that the state holds every id once.
    """
    wide = gathered_latest(clean).agg(*_check_counts())
    expected = clean.agg(F.count_distinct(F.col("customer_id")).alias("expected_rows"))
    wide = attach_one_row(wide, expected)
    report = _to_report_rows(wide, [], F.col("expected_rows"))
    return report.orderBy("check_order").drop("check_order")


def raise_on_failure(report: DataFrame) -> DataFrame:
    """Fail the run when any check of a (seven-row) report did not pass."""
    failed = [r["check_name"] for r in report.filter(F.col("result") != F.lit(PASS)).select("check_name").collect()]
    if failed:
        raise DataQualityError(f"data-quality checks failed: {', '.join(failed)}")
    return report


def quality_report_by_batch(clean: DataFrame, batches: DataFrame) -> DataFrame:
    """The seven checks per landed batch, against that file's declared rows."""
    wide = clean.groupBy("batch_id").agg(*_check_counts())
    manifest = batches.select("batch_id", "declared_rows").dropDuplicates(["batch_id"])
    wide = wide.join(manifest, "batch_id", "left")
    return (
        _to_report_rows(wide, ["batch_id"], F.col("declared_rows"))
        .orderBy("batch_id", "check_order")
        .drop("check_order")
    )


# ------------------------------------------------------------- quarantine

def catalog_levels(levels: DataFrame, column: str) -> DataFrame:
    """Allowed levels of one clean column from the level catalog."""
    return (
        levels.filter(F.col("column_name") == F.lit(column))
        .select(F.col("level").alias(f"__level_{column}"))
        .dropDuplicates()
    )


def with_level_flags(df: DataFrame, levels: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>__known``: true when the value is one of its catalogued levels.

    The join carries no hint: Spark broadcasts the catalog while its size in
    bytes allows that.
    """
    out = df
    for c in columns:
        lv = catalog_levels(levels, c).withColumn(f"{c}__known", F.lit(True))
        out = out.join(lv, out[c] == lv[f"__level_{c}"], "left").drop(f"__level_{c}")
        out = out.withColumn(f"{c}__known", F.coalesce(F.col(f"{c}__known"), F.lit(False)))
    return out


def rejection_reasons(flagged: DataFrame) -> Column:
    """Sorted distinct codes of every rule a row breaks (empty when none)."""
    churn = F.col("churn")
    charge = F.col("monthly_charges")
    tenure = F.col("tenure")
    senior = F.col("senior_citizen")
    rules = [
        ("null_customer_id", F.col("customer_id").isNull()),
        ("bad_churn", churn.isNull() | ~churn.isin(CHURNED_VALUE, ACTIVE_VALUE)),
        ("bad_monthly_charges", charge.isNull() | (charge < 0)),
        ("bad_tenure", tenure.isNull() | (tenure < 0)),
        ("bad_senior_citizen", senior.isNull() | ~senior.isin(0, 1)),
        ("bad_total_charges", F.col("total_charges").isNull() & tenure.isNotNull() & (tenure != 0)),
    ]
    rules += [(f"bad_{c}", ~F.col(f"{c}__known")) for c in SEGMENT_DIMS]
    codes = [F.when(cond, F.lit(code)) for code, cond in rules]
    return F.array_sort(F.array_compact(F.array(*codes)))


def classify_rows(clean: DataFrame, levels: DataFrame) -> DataFrame:
    """Clean rows with ``reasons`` (array) and ``status`` accepted / quarantined."""
    flagged = with_level_flags(clean, levels, SEGMENT_DIMS)
    with_reasons = flagged.withColumn("reasons", rejection_reasons(flagged))
    status = F.when(F.size("reasons") > 0, F.lit("quarantined")).otherwise(F.lit("accepted"))
    return with_reasons.select(*CLEAN_COLUMNS, "reasons", status.alias("status"))


QUARANTINE_COLUMNS = ["customer_id", "batch_id", "loaded_at", "reasons"]


# ------------------------------------------------------------ duplicates


def duplicate_customer_ids(clean: DataFrame) -> DataFrame:
    """Ids found in two or more rows, with how many of those rows differ.

    Two aggregations, both map-side combined: first per distinct record
    (identical copies collapse where they sit), then per id. A hot id
    holding a third of all rows never lands whole in one task. Records travel
    as the id and 128 bits of hashes instead of all their columns.
    """
    # Hashing skips nulls, so which columns are null is hashed as well.
    values = [*map(F.col, CLEAN_COLUMNS), *[F.col(c).isNull() for c in CLEAN_COLUMNS]]
    hashes = [F.xxhash64(F.lit(seed), *values).alias(f"hash_{seed}") for seed in (1, 2)]
    records = (
        clean.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", *hashes)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        records.groupBy("customer_id")
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_records"))
        .filter(F.col("rows") >= 2)
        .select("customer_id", F.col("rows").cast("bigint"), F.col("distinct_records").cast("bigint"))
    )


# Distinct-id estimate: ids are hashed into disjoint buckets, each bucket
# gets its own HyperLogLog++ sketch, and the bucket estimates are summed.
# Independent bucket errors shrink the relative error of the sum by about
# sqrt(buckets): 2 % per bucket over 64 buckets gives about 0.25 %.
APPROX_DISTINCT_BUCKETS = 64
APPROX_DISTINCT_RSD = 0.02


def approx_distinct_customers(
    raw: DataFrame, buckets: int = APPROX_DISTINCT_BUCKETS, rsd: float = APPROX_DISTINCT_RSD
) -> DataFrame:
    """Exact row count and an estimate of distinct non-null customer ids.

    Small sketches merge in parallel, one reducer per bucket, instead of
    one large sketch merged in a single task.
    """
    ids = F.col("customerID")
    bucket = F.pmod(F.xxhash64(ids), F.lit(buckets))
    per_bucket = raw.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(ids, rsd).alias("ids"),
    )
    return per_bucket.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("ids"), F.lit(0)).cast("bigint").alias("approx_distinct_ids"),
    )


# ------------------------------------------------------------- categories


def invalid_category_values(clean: DataFrame, levels: DataFrame) -> DataFrame:
    """Stored values of catalogued columns that are not an allowed level.

    Each row is unpivoted to (column, value) pairs for the columns that the
    catalog names and counted with a map-side combined aggregate; the small
    result is then matched against the catalog.
    """
    named = levels.filter(F.col("column_name").isin(clean.columns)).select("column_name").distinct().collect()
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in sorted(r["column_name"] for r in named)
        ]
    )
    counts = (
        clean.select(F.inline(pairs.cast("array<struct<column_name:string,value:string>>")))
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    allowed = levels.select("column_name", F.col("level").alias("value")).dropDuplicates()
    return (
        counts.join(allowed, ["column_name", "value"], "left_anti")
        .select("column_name", "value", F.col("rows").cast("bigint"))
        .orderBy("column_name", F.col("rows").desc(), "value")
    )


# ------------------------------------------------------------ load audits


def batch_manifest_reconciliation(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Declared vs arrived rows for every batch in the manifest or the extract."""
    arrived = raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("actual_rows"))
    manifest = batches.select("batch_id", "file_name", "declared_rows")
    joined = manifest.join(arrived, "batch_id", "full_outer")
    actual = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("bigint")
    difference = actual - F.col("declared_rows")
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("UNDECLARED"))
        .when(difference == 0, F.lit("MATCH"))
        .otherwise(F.lit("MISMATCH"))
    )
    return joined.select(
        "batch_id",
        "file_name",
        F.col("declared_rows").cast("bigint").alias("declared_rows"),
        actual.alias("actual_rows"),
        difference.cast("bigint").alias("difference"),
        status.alias("status"),
    ).orderBy("batch_id")


# Rows captured more than this many days before they landed count as late.
LATE_AFTER_DAYS = 7

_MICROS_PER_DAY = 86_400 * 1_000_000


def late_record_audit(
    clean: DataFrame, batches: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Per landed batch: late rows, and late rows already behind a newer capture.

    A row is late when it landed more than ``late_after_days`` after it was
    captured. It is behind a newer capture when an earlier batch (batches in
    order of their first landed row, then id) already held a later capture of
    the same customer: a load-order upsert would let such a row overwrite
    newer data, and the newest-capture merge of the current state ignores it.

    Rows collapse to one per (customer, batch) before the per-customer window,
    so a customer found in many rows still has only one row per batch there.
    The late rows then meet those per-(customer, batch) values in an
    equi-join on (customer_id, batch_id).
    """
    lag = F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("extracted_at"))
    is_late = lag > F.lit(late_after_days * _MICROS_PER_DAY)
    starts = clean.groupBy("batch_id").agg(F.min("loaded_at").alias("batch_start"))
    per_batch = (
        clean.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "batch_id")
        .agg(F.max("extracted_at").alias("batch_newest"))
        .join(starts, "batch_id")
    )
    earlier = (
        Window.partitionBy("customer_id")
        .orderBy("batch_start", "batch_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior = per_batch.select(
        "customer_id", "batch_id", F.max("batch_newest").over(earlier).alias("earlier_newest")
    )
    behind = (
        clean.filter(is_late & F.col("customer_id").isNotNull())
        .join(prior, ["customer_id", "batch_id"])
        .groupBy("batch_id")
        .agg(F.count_if(F.col("earlier_newest") > F.col("extracted_at")).alias("late_rows_behind_newer"))
    )
    counts = clean.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_late).alias("late_rows"),
        F.max(lag).alias("max_lag_micros"),
    )
    manifest = batches.select("batch_id", "file_name")
    return (
        counts.join(behind, "batch_id", "left")
        .join(manifest, "batch_id", "left")
        .select(
            "batch_id",
            "file_name",
            F.col("rows").cast("bigint").alias("rows"),
            F.col("late_rows").cast("bigint").alias("late_rows"),
            round_half_away(percent(F.col("late_rows"), F.col("rows")), 1).alias("late_pct"),
            F.coalesce(F.col("late_rows_behind_newer"), F.lit(0)).cast("bigint").alias("late_rows_behind_newer"),
            round_half_away(F.col("max_lag_micros") / F.lit(float(_MICROS_PER_DAY)), 2).alias("max_lag_days"),
        )
        .orderBy("batch_id")
    )


def safe_cast_audit(raw: DataFrame, column: str = "TotalCharges") -> DataFrame:
    """How every distinct raw text of ``column`` parses, with its row count."""
    return (
        raw.groupBy(F.col(column).alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_value", parse_number_text(F.col("raw_value")).alias("parsed"), "rows")
        .orderBy(F.col("rows").desc(), F.col("raw_value").asc_nulls_first())
    )


REPAIRED_COLUMNS = (
    "contract", "internet_service", "payment_method", "churn", "gender", "multiple_lines", "online_security",
)


def _folded(value: Column) -> Column:
    """Without outer spaces, and with A-Z in lower case."""
    return F.translate(F.trim(value), string.ascii_uppercase, string.ascii_lowercase)


def repair_category_values(clean: DataFrame, levels: DataFrame, columns: Sequence[str] = REPAIRED_COLUMNS) -> DataFrame:
    """Bring stray spellings in ``columns`` back to their catalogued level.

    A value becomes a level if it differs from exactly one of them in outer
    spaces and letter case only. Levels, nulls and all other values stay.
    ``repaired`` names the columns that changed.
    """
    known = levels.select("column_name", "level").distinct()
    folds = known.groupBy("column_name", _folded(F.col("level")).alias("fold")).agg(
        F.min("level").alias("level"), F.count("*").alias("levels")
    )
    # The catalogue as one row: for each column its levels, and the level that each unambiguous fold stands for.
    entry = F.struct("fold", "level")
    one_row = folds.agg(
        *[
            F.map_from_entries(
                F.collect_list(F.when((F.col("column_name") == c) & (F.col("levels") == 1), entry))
            ).alias(f"_{c}_folds")
            for c in columns
        ]
    )
    exact = known.agg(*[F.collect_set(F.when(F.col("column_name") == c, F.col("level"))).alias(f"_{c}_levels") for c in columns])
    rows = attach_one_row(attach_one_row(clean, one_row), exact)
    repaired = {}
    for c in columns:
        level = F.try_element_at(f"_{c}_folds", _folded(F.col(c)))
        repaired[c] = F.when(F.array_contains(f"_{c}_levels", F.col(c)), F.col(c)).otherwise(F.coalesce(level, F.col(c)))
    changed = [F.when(repaired[c] != F.col(c), F.lit(c)) for c in sorted(columns)]
    others = [F.col(c) for c in clean.columns if c not in columns]
    return rows.select(
        *others, *[value.alias(c) for c, value in repaired.items()], F.array_compact(F.array(*changed)).alias("repaired")
    )
