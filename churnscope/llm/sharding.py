"""Shards of equal row count that all hold the sources in the corpus' own mixture.

Rows are shuffled by a seeded hash within their source and take the fraction
(position + 1/2) / (rows of the source). Sorted by that fraction the sources
interleave in proportion, so any stretch of the order, and thus every shard
cut from it, has nearly the mixture of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.ranks import packed_columns, seeded_fraction, with_rank
from churnscope.llm.storage import stored
from churnscope.sources.tables import read_table


def assign_shards(df: DataFrame, stratum: str, identity: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by at most one row. ``identity`` names the columns that
    tell rows apart; rows equal in all of them are interchangeable. A null
    stratum is a stratum of its own. ``df`` should hold ids, not texts: it is
    stored once and sorted twice. Columns that it has under the names of the
    added ones are replaced.
    """
    rows = stored(
        df.select(
            packed_columns(df, "shard", "slot"),
            F.struct(*identity).alias("_identity"),
            F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("")).alias("_stratum"),
            seeded_fraction(seed, *identity).alias("_shuffle"),
        ),
        "shard-rows",
    )
    total = rows.count()
    within = with_rank(rows, ["_stratum"], ["_shuffle", "_identity"])
    fraction = ((F.col("rank") + 0.5) / F.col("group_rows")).alias("_fraction")
    fractions = stored(within.select("_row", "_identity", "_stratum", "_shuffle", fraction), "shard-fractions")
    ranked = with_rank(fractions, [], ["_fraction", "_shuffle", "_stratum", "_identity"])
    first = F.expr(f"(_shard * {total} + {shards - 1}) div {shards}")
    return ranked.withColumn("_shard", F.expr(f"rank * {shards} div {max(total, 1)}")).select(
        "_row.*", F.col("_shard").cast("int").alias("shard"), (F.col("rank") - first).alias("slot")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards whose row counts are at most one apart."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(documents, "source", ["doc_id", "text_crc32"], shards=24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
