"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.storage import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(ends: DataFrame, own: bool) -> DataFrame:
    """Link the neighbours ``b`` of ``a`` with the smallest of them and ``a``.

    With ``own`` that is all neighbours and ``a`` itself, else those larger than ``a``.
    """
    smallest = ends.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    neighbours = ends.join(smallest, "a")
    if own:
        neighbours = neighbours.select("b", "root").unionByName(smallest.select(F.col("a").alias("b"), "root"))
    else:
        neighbours = neighbours.where("b > a")
    return neighbours.where("b != root").select(F.col("root").alias("a"), "b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` (``a``, ``b``): the smallest node that links lead to.

    Each round hangs larger neighbours, then smaller ones, under the smallest
    one around, until every component is a star. Rounds grow with the
    logarithm of the longest path. Each is written, so a lost executor costs one.
    """
    stars = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    state = None
    while True:
        larger = _to_smallest(_both_ways(stars), own=False)
        # Smaller neighbours: each link seen from its larger end.
        stars = stored(_to_smallest(larger.select(F.col("b").alias("a"), F.col("a").alias("b")), own=True), "links")
        before, state = state, stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
                stars.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
            )
