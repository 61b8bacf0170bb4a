"""Small extract rows built by the tests (made up for the tests, not real subscribers)."""

from __future__ import annotations

import datetime as dt

from churnscope.sources.subscribers import EXTRACT_SCHEMA

BASE = {
    "customerID": "0001-AAAAA",
    "gender": "Male",
    "SeniorCitizen": 0,
    "Partner": "No",
    "Dependents": "No",
    "tenure": 10,
    "PhoneService": "Yes",
    "MultipleLines": "No",
    "InternetService": "Fiber optic",
    "OnlineSecurity": "No",
    "OnlineBackup": "No",
    "DeviceProtection": "No",
    "TechSupport": "No",
    "StreamingTV": "No",
    "StreamingMovies": "No",
    "Contract": "Month-to-month",
    "PaperlessBilling": "Yes",
    "PaymentMethod": "Electronic check",
    "MonthlyCharges": 70.0,
    "TotalCharges": "700.00",
    "Churn": "No",
    "batch_id": 1,
    "extracted_at": dt.datetime(2026, 1, 1, 8, 0, tzinfo=dt.timezone.utc),
    "loaded_at": dt.datetime(2026, 1, 1, 9, 0, tzinfo=dt.timezone.utc),
}


def extract_rows(spark, *overrides: dict):
    """A raw extract frame with one row per override dict (defaults from BASE)."""
    names = EXTRACT_SCHEMA.fieldNames()
    data = [tuple({**BASE, **o}.get(n) for n in names) for o in overrides]
    return spark.createDataFrame(data, EXTRACT_SCHEMA)


def segment_rows(n: int, prefix: str, churned: int, **values) -> list[dict]:
    """``n`` rows of one segment, the first ``churned`` of them churned."""
    return [
        {"customerID": f"{prefix}-{i:05d}", "Churn": "Yes" if i < churned else "No", **values}
        for i in range(n)
    ]


def counted(rows):
    """``rows``, and a counter of how many of them were read so far."""
    spark = rows.sparkSession
    seen = spark.sparkContext.accumulator(0)

    def count(row):
        seen.add(1)
        return row

    return spark.createDataFrame(rows.rdd.map(count), rows.schema), seen
