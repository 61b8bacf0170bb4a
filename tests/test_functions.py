"""Column expressions: rounding parity, number parsing, buckets and labels."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from churnscope.functions import (
    currency_label,
    parse_number_text,
    percent,
    round_half_away,
    segment_label,
    tenure_bucket,
    tenure_bucket_labels,
)


def scaled_round(x: float, n: int) -> float:
    """Half away from zero of the scaled double, as SQL engines round doubles."""
    scaled = x * 10.0**n
    return math.copysign(math.floor(abs(scaled) + 0.5), scaled) / 10.0**n


def test_round_half_away_known_cases(spark):
    values = [0.5, 1.5, 2.5, -2.5, -0.5, 0.05, 0.15, 1.005, 2.675, 12.35, 330812.055, 99.95, -1.25, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for n in (0, 1, 2):
        got = [r[0] for r in df.select(round_half_away(F.col("x"), n)).collect()]
        assert got == [scaled_round(v, n) for v in values]


def test_round_half_away_matches_duckdb_round(spark):
    import duckdb

    rng = random.Random(7)
    values = [rng.choice([-1, 1]) * rng.randint(0, 10**7) / rng.choice([8, 16, 40, 200, 1000, 3]) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    con = duckdb.connect()
    for n in (0, 1, 2):
        got = [r[0] for r in df.select(round_half_away(F.col("x"), n)).collect()]
        expected = [r[0] for r in con.execute(f"SELECT ROUND(x, {n}) FROM (SELECT UNNEST(?) AS x)", [values]).fetchall()]
        assert got == expected


def test_percent_is_null_on_zero_rows(spark):
    df = spark.createDataFrame([(3, 0), (1, 4), (None, 4)], "k bigint, n bigint")
    got = [r[0] for r in df.select(percent(F.col("k"), F.col("n"))).collect()]
    assert got == [None, 25.0, None]


# Lifetime-charges texts as they arrive in extracts, with the expected parse.
PARSE_CASES = [
    (" ", None),
    ("", None),
    ("   ", None),
    (None, None),
    ("abc", None),
    ("n/a", None),
    ("NaN", None),
    ("-", None),
    ("#VALUE!", None),
    ("1,000", None),
    ("1,204.50", None),
    ("1_000", None),
    ("1d", None),
    ("12d", None),
    ("Infinity", None),
    (" 2.5 ", 2.5),
    (" 88.6 ", 88.6),
    ("1e3", 1000.0),
    ("-2.5E-1", -0.25),
    (".5", 0.5),
    ("5.", 5.0),
    ("+3", 3.0),
    ("0", 0.0),
]


def test_parse_number_text(spark):
    df = spark.createDataFrame([(t,) for t, _ in PARSE_CASES], "t string")
    got = [r[0] for r in df.select(parse_number_text(F.col("t"))).collect()]
    assert got == [e for _, e in PARSE_CASES]


def test_tenure_bucket_edges(spark):
    tenures = [-1, 0, 3, 4, 12, 13, 24, 25, 72, None]
    df = spark.createDataFrame([(t,) for t in tenures], "t int")
    got = [r[0] for r in df.select(tenure_bucket(F.col("t"))).collect()]
    assert got == [
        "0-3 months",
        "0-3 months",
        "0-3 months",
        "4-12 months",
        "4-12 months",
        "13-24 months",
        "13-24 months",
        "25+ months",
        "25+ months",
        "25+ months",
    ]


def test_custom_bucket_labels():
    assert tenure_bucket_labels((6, 12, 24, 48)) == [
        "0-6 months",
        "7-12 months",
        "13-24 months",
        "25-48 months",
        "49+ months",
    ]
    with pytest.raises(ValueError):
        tenure_bucket_labels((12, 6))


def test_labels(spark):
    df = spark.createDataFrame(
        [("Month-to-month", "Fiber optic", "Electronic check", 330812.06), ("A", "B", "C", None), ("A", "B", "C", 0.5)],
        "a string, b string, c string, x double",
    )
    rows = df.select(segment_label("a", "b", "c"), currency_label(F.col("x"))).collect()
    assert rows[0][0] == "Month-to-month · Fiber optic · Electronic check"
    assert rows[0][1] == "$330812"
    assert rows[1][1] is None
    assert rows[2][1] == "$1"
