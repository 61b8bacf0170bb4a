"""Positions of rows in an ordered group without gathering the group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.storage import stored


def seeded_fraction(seed: int, *cols: str) -> Column:
    """Reproducible pseudo-random number in [0, 1) from the values of ``cols``."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(2**52)) / F.lit(float(2**52))


def packed_columns(df: DataFrame, *added: str) -> Column:
    """All columns of ``df`` but those named like ``added`` ones, as the struct ``_row``.

    So no name of the caller can clash with those that an operator uses inside.
    """
    return F.struct(*[df[f"`{c}`"] for c in df.columns if c.lower() not in added]).alias("_row")


def with_rank(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``rank`` (from 0, by ``order``) within ``group`` and the group's ``group_rows``.

    The whole table is sorted by ranges, so a large group spreads over many
    tasks. A row's rank is its place in its part of the sorted table plus the
    rows of its group in earlier parts. ``group`` columns must not be null.
    Rows equal in all ``order`` columns take any order among themselves.
    """
    # The id counts up within a part and begins with the part's number.
    placed = stored(df.orderBy(*group, *order).withColumn("_at", F.monotonically_increasing_id()), "sorted-rows")
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    parts = placed.groupBy(*group, "_part").agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    of_group = Window.partitionBy(*group)
    before = of_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        *group,
        "_part",
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_offset"),
        F.sum("_rows").over(of_group).alias("group_rows"),
    )
    ranked = placed.join(offsets, [*group, "_part"]).withColumn("rank", F.col("_at") + F.col("_offset"))
    return ranked.drop("_at", "_part", "_offset")
