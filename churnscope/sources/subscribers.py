"""Reading and cleaning the raw subscriber extract.

The extract is always read with a declared schema (no inference: a sniffer
can type the lifetime-charges text as a number on one file and as text on
the next). Cleaning renames the raw headers, types the monthly charge as an
exact ``decimal(12,2)`` and parses the lifetime-charges text; every other
value is kept exactly as stored, so variant spellings stay visible to the
quality checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.numeric import parse_number_text
from churnscope.sources.csv_records import csv_records

# Raw header -> clean column name, in the extract's column order.
RAW_TO_CLEAN: dict[str, str] = {
    "customerID": "customer_id",
    "gender": "gender",
    "SeniorCitizen": "senior_citizen",
    "Partner": "has_partner",
    "Dependents": "has_dependents",
    "tenure": "tenure",
    "PhoneService": "phone_service",
    "MultipleLines": "multiple_lines",
    "InternetService": "internet_service",
    "OnlineSecurity": "online_security",
    "OnlineBackup": "online_backup",
    "DeviceProtection": "device_protection",
    "TechSupport": "tech_support",
    "StreamingTV": "streaming_tv",
    "StreamingMovies": "streaming_movies",
    "Contract": "contract",
    "PaperlessBilling": "paperless_billing",
    "PaymentMethod": "payment_method",
    "MonthlyCharges": "monthly_charges",
    "TotalCharges": "total_charges",
    "Churn": "churn",
}

_INT_RAW = {"SeniorCitizen", "tenure"}

# The 21 subscriber columns as a CSV export carries them.
SUBSCRIBER_CSV_SCHEMA = T.StructType(
    [
        T.StructField(
            raw,
            T.IntegerType()
            if raw in _INT_RAW
            else T.DoubleType()
            if raw == "MonthlyCharges"
            else T.StringType(),
        )
        for raw in RAW_TO_CLEAN
    ]
)

# Load lineage carried by landed extract files.
LINEAGE_FIELDS = [
    T.StructField("batch_id", T.LongType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
]

# Full schema of a landed extract file.
EXTRACT_SCHEMA = T.StructType(list(SUBSCRIBER_CSV_SCHEMA.fields) + LINEAGE_FIELDS)

MONEY_TYPE = T.DecimalType(12, 2)

# Clean base-row columns, in order, as every analysis reads them.
CLEAN_COLUMNS: list[str] = [*RAW_TO_CLEAN.values(), "batch_id", "loaded_at"]

# The combined segment every segment report groups by.
SEGMENT_DIMS: tuple[str, str, str] = ("contract", "internet_service", "payment_method")

# Churn flag values: only these exact texts count as churned or active.
CHURNED_VALUE = "Yes"
ACTIVE_VALUE = "No"


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read landed extract Parquet file(s) with the declared schema."""
    return spark.read.schema(EXTRACT_SCHEMA).parquet(path)


# Quoted text keeps commas, line breaks, backslashes and outer spaces; quotes in it are doubled.
CSV_TEXT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_subscriber_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed subscriber CSV files with the declared schema; empty text is null.

    The header must match the declared columns, and malformed lines fail the
    read instead of turning into nulls. Many tasks share a large file. See
    :func:`csv_records` for how to use the result.
    """
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SUBSCRIBER_CSV_SCHEMA)
    options = {k: str(v) for k, v in CSV_TEXT.items() if k != "header"} | {"multiLine": "true", "mode": "FAILFAST"}
    records = csv_records(spark, path, SUBSCRIBER_CSV_SCHEMA.names)
    rows = records.select(F.from_csv("record", schema, options).alias("row")).select("row.*")
    texts = {f.name for f in SUBSCRIBER_CSV_SCHEMA if isinstance(f.dataType, T.StringType)}
    return rows.select(*[F.nullif(c, F.lit("")).alias(c) if c in texts else c for c in rows.columns])


def clean(raw: DataFrame) -> DataFrame:
    """Clean base rows from raw extract rows, one output row per input row.

    Keeps ``extracted_at`` next to the clean columns for current-state jobs;
    select :data:`CLEAN_COLUMNS` for the published clean table. Inputs
    without load lineage (a plain CSV export) get null lineage columns.
    """
    cols: list[Column] = []
    for raw_name, clean_name in RAW_TO_CLEAN.items():
        if raw_name == "MonthlyCharges":
            col = F.col(raw_name).try_cast(MONEY_TYPE)
        elif raw_name == "TotalCharges":
            col = parse_number_text(F.col(raw_name))
        else:
            col = F.col(raw_name)
        cols.append(col.alias(clean_name))
    present = set(raw.columns)
    for field in LINEAGE_FIELDS:
        if field.name in present:
            cols.append(F.col(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def load_clean_subscribers(raw: DataFrame) -> DataFrame:
    """The published clean table: :func:`clean` restricted to CLEAN_COLUMNS."""
    return clean(raw).select(*CLEAN_COLUMNS)


def is_churned(churn: Column | None = None) -> Column:
    """True only for churn exactly 'Yes'; null churn gives null (not counted)."""
    churn = F.col("churn") if churn is None else churn
    return churn == F.lit(CHURNED_VALUE)


def is_active(churn: Column | None = None) -> Column:
    """True only for churn exactly 'No'."""
    churn = F.col("churn") if churn is None else churn
    return churn == F.lit(ACTIVE_VALUE)
