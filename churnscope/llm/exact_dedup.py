"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by the SHA-256 digest of the
text with A-Z lower-cased. New rows collapse to one per digest, a sort-merge
anti-join drops digests the index already holds, and the rest is appended.
Running the same batch again adds nothing and gives the same answer.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.llm.storage import stored
from churnscope.sources.tables import new_run_dir, read_table

BUCKETS = 64


@F.pandas_udf(T.BinaryType())
def text_digest(texts: pd.Series) -> pd.Series:
    """SHA-256 of the UTF-8 text with A-Z lower-cased; null counts as empty."""
    return pd.Series([hashlib.sha256((t or "").encode("utf-8").lower()).digest() for t in texts], dtype=object)


class DigestIndex:
    """Digests seen so far, each with the id of the row that stays.

    ``folder`` must be shared by all executors. It may hold an index written
    earlier with the same number of ``buckets``, which is part of its path.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark, self.buckets = spark, buckets
        location = f"{folder.rstrip('/')}/digests-{buckets}"
        self.table = f"text_digests_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append_new(self, groups: DataFrame) -> None:
        """Add the rows of (``digest``, ``keep_id``) whose digest is not in the index yet."""
        unseen = groups.select("digest", "keep_id").join(self.rows().hint("merge"), "digest", "left_anti")
        # One writer, and so one file, for each bucket.
        unseen.repartition(self.buckets, "digest").write.insertInto(self.table)


def mark_copies(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to rows of (``doc_id``, ``digest``).

    Of equal texts the row with the largest ``doc_id`` stays, unless the index
    knows the text from an earlier batch; then that batch's row stays. Of rows
    repeated with the same id one stays. Null ids count as smallest.
    """
    groups = stored(
        rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "text-groups"
    )
    index.append_new(groups)
    repeat = F.row_number().over(Window.partitionBy("digest", "doc_id").orderBy("digest"))
    return (
        rows.withColumn("_repeat", repeat)
        .join(groups.select("digest", "group_size").join(index.rows(), "digest"), "digest")
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_repeat") == 1))
        .drop("_repeat")
    )


def keep_one_copy(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``documents`` (``doc_id``, ``text``, others) that stay, with their own columns."""
    digested = documents.withColumn("_digest", text_digest("text"))
    rows = stored(digested.select("doc_id", F.col("_digest").alias("digest")), "text-digests")
    kept = mark_copies(rows, index).where("kept").select(
        F.col("digest").alias("_digest"), F.col("doc_id").alias("_id")
    )
    same_row = digested["_digest"].eqNullSafe(kept["_digest"]) & digested["doc_id"].eqNullSafe(kept["_id"])
    repeat = F.row_number().over(Window.partitionBy("_digest", "doc_id").orderBy("_digest"))
    return digested.join(kept, same_row, "left_semi").withColumn("_repeat", repeat).where("_repeat = 1").select(
        *documents.columns
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the copy that stays, the number of copies and whether it is the one."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", text_digest("text").alias("digest"))
    index = DigestIndex(spark, new_run_dir(spark, "digest-index"))
    return mark_copies(stored(documents, "text-digests"), index).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
