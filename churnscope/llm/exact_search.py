"""Exact nearest rows by inner product, with Fagin's threshold algorithm.

For every block of rows each dimension has a list of the rows sorted by their
value in it. A query reads all its lists from the end that favours it, the same
depth in each, and scores every row it meets. No row further down can score
more than the values at that depth would together, so the query stops once
this bound falls below its k-th best score. The best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.storage import stored
from churnscope.llm.vectors import compare_blocks, comparable, integer_vectors
from churnscope.sources.tables import read_table

SCALE = 256  # integer steps for each unit of a component
FIRST_DEPTH = 16  # entries read from each list before the bound is looked at; doubles from then on


class SortedLists:
    """The rows of a block, sorted by each dimension."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        rising = np.argsort(rows, axis=0, kind="stable").T
        # Two lists for each dimension: largest values first, then smallest first.
        self.lists = np.concatenate([rising[:, ::-1], rising])
        self.values = np.concatenate([rows.T, rows.T])[np.arange(len(self.lists))[:, None], self.lists]

    def best(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and scores of the ``k`` best rows, ties to the smaller id, and how many rows were scored."""
        dimensions = np.flatnonzero(query)
        lists = dimensions + len(query) * (query[dimensions] < 0)
        unseen = self.ids != own_id
        ids, scores = self.ids[:0], query[:0]
        start, depth, scored = 0, FIRST_DEPTH, 0
        while unseen.any():
            met = np.zeros(len(unseen), dtype=bool)
            met[self.lists[lists, start:depth]] = True
            if not len(dimensions):
                met[:] = True
            new = np.flatnonzero(met & unseen)
            unseen[new] = False
            scored += len(new)
            ids, scores = np.concatenate([ids, self.ids[new]]), np.concatenate([scores, self.rows[new] @ query])
            first = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[first], scores[first]
            last = min(depth, len(unseen)) - 1
            if len(ids) == k and self.values[lists, last] @ query[dimensions] < scores[-1]:
                break
            start, depth = depth, 2 * depth
        return ids, scores, scored


def nearest(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(``query_id``, ``rank``, ``id``, ``score``): the ``k`` rows with the largest inner product for each query.

    Both tables have ``id`` and an integer ``vector``. A row with the query's
    own id is no result. Ties go to the smaller id, and vectors of different
    lengths compare as if zeros followed the shorter one. Scores must fit 64
    bits. Without other rows a query has no result.
    """

    def compare(left: pa.Table, left_vectors: np.ndarray, right: pa.Table, right_vectors: np.ndarray) -> pa.Table:
        left_vectors, right_vectors = comparable(left_vectors, right_vectors)
        lists = SortedLists(left["id"].to_numpy(), left_vectors)
        query_ids = right["id"].to_numpy()
        found = [lists.best(query, own, k)[:2] for query, own in zip(right_vectors, query_ids)]
        ids, scores = ([pair[i].astype(np.int64) for pair in found] for i in (0, 1))
        nothing = [np.zeros(0, dtype=np.int64)]
        return pa.table(
            {
                "query_id": np.repeat(query_ids, [len(x) for x in ids]),
                "id": np.concatenate(nothing + ids),
                "score": np.concatenate(nothing + scores),
            }
        )

    found = compare_blocks(rows, queries, compare, "query_id long, id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors of every vector whose id is divisible by ``every``."""
    vectors = read_table(spark, tables_dir, "embeddings")
    rows = stored(integer_vectors(vectors, "vec_id", "embedding", SCALE), "vectors")
    found = nearest(rows, rows.where(F.col("id") % every == 0), k)
    return found.withColumnRenamed("id", "vec_id")
