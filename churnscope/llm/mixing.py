"""Repeat or thin out sources until each takes its target share of words.

Every document of a source expects the same number of copies, target / size of
the source. The copies are drawn by systematic sampling: along the source's
documents, ordered by size, the expected copies add up, one random offset is
added, and a document is taken once for each whole number its stretch crosses.
Neighbours have like sizes, so the words taken stay within about one document
of the target.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.ranks import packed_columns, seeded_fraction, with_rank
from churnscope.llm.storage import stored
from churnscope.llm.words import count_words
from churnscope.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)  # in turn for the sources in code point order, null last


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    The targets add up to ``share`` of all sizes, in proportion to WEIGHTS. No
    target exceeds ``most`` times its source; what is over goes to the others
    by weight. With the sources in order of cap per weight, the capped ones
    come first, and the first uncapped one fixes the level of all that follow.
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    by_ratio = everything.orderBy("_ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS)))
    weighed = (
        sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), turn + 1))
        .withColumn("_cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("_ratio", F.col("_cap") / F.col("_weight"))
    )
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    levels = weighed.withColumn("_level", left / weight_left)
    first_open = F.min_by("_level", F.when(F.col("_ratio") > F.col("_level"), F.col("_ratio"))).over(everything)
    return levels.withColumn("_open", first_open).select(
        *sizes.columns, F.least("_cap", F.col("_open") * F.col("_weight")).alias("target")
    )


def mix_sources(df: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows of (``doc_id``, ``source``, ``size``).

    ``df`` should hold ids and sizes, not texts: it is stored once and ranked
    by size within each source. A document is taken at most ``most`` times,
    rounded up. A source without words gets target 0 and no copies. Null is a
    source like any other. Reruns give the same copies. Columns that ``df`` has
    under the names of the added ones are replaced.
    """
    rows = stored(
        df.select(
            packed_columns(df, "source_size", "target", "copies"),
            "doc_id",
            "source",
            "size",
            F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"),
            seeded_fraction(seed, "doc_id").alias("_tie"),
        ),
        "mix-rows",
    )
    sizes = rows.groupBy("_source", "source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, share, most).drop("source")
    ranked = with_rank(rows, ["_source"], ["size", "_tie", "doc_id"])
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.lit(random.Random(seed).random())
    copies = F.floor(expected * (F.col("rank") + 1) + offset) - F.floor(expected * F.col("rank") + offset)
    return ranked.join(targets, "_source").select("_row.*", "source_size", "target", copies.alias("copies"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150 % of all words takes from every document."""
    documents = read_table(spark, tables_dir, "documents")
    sized = documents.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    return mix_sources(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def mixed_documents(documents: DataFrame, **options: float) -> DataFrame:
    """Every row of ``documents`` (``doc_id``, ``text``, ``source``, others) as often as the mix takes it.

    Rows equal in these three columns are all taken as often as the first of them.
    """
    key = F.xxhash64("doc_id", "text", "source")
    sized = documents.select(key.alias("doc_id"), "source", count_words(F.col("text")).alias("size"))
    copies = mix_sources(sized, **options).groupBy(F.col("doc_id").alias("_key")).agg(F.max("copies").alias("_copies"))
    taken = documents.withColumn("_key", key).join(copies.where("_copies > 0"), "_key")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*documents.columns)
