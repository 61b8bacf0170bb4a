"""Integer vectors, and the comparison of many queries with all rows block by block."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows and queries that one task compares at a time.
BLOCK = 4096
MOST_PARTITIONS = 10_000
# Sums of products below this are exact as floating-point numbers.
EXACT = 2**53


def _usable(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: float, others: Sequence[str] = ()) -> DataFrame:
    """(``id``, ``vector``, ``others``) with every component x as floor(scale * x).

    Rows without an id or vector, or with a null or non-finite component, are
    left out. Of rows with the same id the one with the smallest vector stays.
    """
    x = F.col(vector_col)
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * F.lit(float(scale))).cast("long"))
    rows = vectors.where(F.col(id_col).isNotNull() & F.coalesce(F.forall(x, _usable), F.lit(False)))
    record = F.struct(whole.alias("vector"), *[F.col(c) for c in others])
    return rows.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(record).alias("r")).select("id", "r.*")


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors of an Arrow column as rows; shorter ones are filled up with zeros."""
    lengths = column.combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = column.combine_chunks().flatten().to_numpy()
    return out


def _width(column: pa.ChunkedArray) -> int:
    return max(column.combine_chunks().value_lengths().to_pylist(), default=0)


def comparable(rows: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as floating-point numbers where every inner product stays exact, else as they are."""
    longest = [np.sqrt((m.astype(float) ** 2).sum(axis=1).max(initial=0)) for m in (rows, queries)]
    return (rows.astype(float), queries.astype(float)) if longest[0] * longest[1] < EXACT else (rows, queries)


def compare_blocks(
    rows: DataFrame,
    queries: DataFrame,
    compare: Callable[[pa.Table, np.ndarray, pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to every block of ``rows`` with every block of ``queries``.

    Both have ``id`` and ``vector``; ``compare`` gets each block with its
    vectors as a matrix. Blocks are dealt by a hash of the id and hold about
    BLOCK rows, so memory is bounded at any size of either side. Both tables
    are counted first: give stored ones.
    """
    row_blocks, query_blocks = (max(1, math.ceil(side.count() / BLOCK)) for side in (rows, queries))
    keys = ["row_block", "query_block"]
    partitions = min(row_blocks * query_blocks, MOST_PARTITIONS)

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        each = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        placed = side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int")).withColumn(other, each)
        return placed.repartition(partitions, *keys)

    def pair(left: pa.Table, right: pa.Table) -> pa.Table:
        width = max(_width(left["vector"]), _width(right["vector"]))
        return compare(left, matrix(left["vector"], width), right, matrix(right["vector"], width))

    left = dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(*keys)
    right = dealt(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys)
    return left.cogroup(right).applyInArrow(pair, schema)
