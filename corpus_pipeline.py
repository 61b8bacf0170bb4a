"""Turns a table of raw documents into the token ids of a training mix.

Toxic documents go, then copies and near copies, then sources are repeated or
thinned out to their target shares, and the rest is encoded. Every stage reads
what the one before it wrote, so a failed run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import exact_dedup, jaccard, mixing, sentencepiece, toxicity
from churnscope.llm.storage import stored
from churnscope.sources.tables import new_run_dir, read_table

TOXIC = 0.5  # score from which a document is rejected


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a lexicon learned from the folder's labels scores below TOXIC."""
    lexicon = toxicity.corpus_lexicon(docs, spark, sf_dir)
    return toxicity.with_toxicity(docs, lexicon, out="_toxicity").where(F.col("_toxicity") < TOXIC).drop("_toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text, the one with the largest id."""
    return exact_dedup.keep_one_copy(docs, exact_dedup.DigestIndex(spark, new_run_dir(spark, "digest-index")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near copies, the one with the smallest id."""
    return jaccard.keep_one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, by the 32k-piece model of the tokenizer folder."""
    return sentencepiece.encoded_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
