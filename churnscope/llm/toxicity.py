"""Toxicity of texts by a weighted lexicon learned from labelled ones.

Texts are folded first: look-alike letters, digits written for letters, case
and punctuation no longer matter. An Aho-Corasick automaton then finds lexicon
entries at word starts; a word's longest match counts, and exceptions (longer words
or phrases that are harmless) are entries of weight zero. The sum of weights,
set against the length of the text, becomes a score from 0 to 1.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.ranks import seeded_fraction
from churnscope.llm.storage import stored
from churnscope.sources.tables import read_table

# Greek and Cyrillic letters that look like Latin ones.
LOOK_ALIKES = str.maketrans("αβεικνορτυχаеіјкмнорсԁѕтухѵ", "abeiknoptuxaeijkmhopcdstyxv")
OTHER_SCRIPTS = re.compile("[Ͱ-ԯ]")
# Digits and signs written for letters.
WRITTEN_FOR = (("0", "o"), ("1", "i"), ("3", "e"), ("4", "a"), ("5", "s"), ("7", "t"), ("@", "a"), ("$", "s"))
NO_LETTERS = re.compile(r"[\W\d_]+")

LABELLED_TEXTS = 4_000  # about so many of either label are learned from
ENTRY_LENGTHS = range(4, 11)  # letters of a word start
LEAST_TEXTS, LEAST_SHARE = 3, 0.002  # toxic texts that have an entry, as a number and as part of the sample
LEAST_WEIGHT = 2.0  # of an entry: log of how much likelier toxic texts have it
HARMLESS = 0.7  # an exception's weight stays below this


def fold(text: str | None) -> str:
    """Lower-case Latin words of ``text`` between single spaces, one in front."""
    text = text or ""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
        if OTHER_SCRIPTS.search(text):
            text = text.lower().translate(LOOK_ALIKES)
    text = text.lower()
    for sign, letter in WRITTEN_FOR:
        text = text.replace(sign, letter)
    return f" {NO_LETTERS.sub(' ', text).strip()} "


@dataclass(frozen=True)
class Lexicon:
    """Folded word starts with their weights, and how sum and length make a score."""

    weights: dict[str, float]
    scale: tuple[float, ...] = (-2.0, 1.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(f" {entry}", (len(entry), weight))
        found.make_automaton()
        return found


def matches(folded: str, automaton: ahocorasick.Automaton) -> dict[int, tuple[int, float]]:
    """For each word that begins with an entry: its start, and the longest entry's end and weight."""
    found = automaton.iter(folded) if len(automaton) else ()
    return {end - length + 1: (end, weight) for end, (length, weight) in found}


def measures(folded: str, automaton: ahocorasick.Automaton) -> tuple[float, ...]:
    """1, the log of the summed weights, and the log of their sum per 100 words."""
    total = sum(weight for _, weight in matches(folded, automaton).values())
    return 1.0, math.log1p(total), math.log1p(100 * total / folded.count(" "))


def with_toxicity(df: DataFrame, lexicon: Lexicon, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add the score of the column ``text``; null counts as an empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            found = np.array([measures(fold(t), automaton) for t in texts]).reshape(-1, 3)
            yield pd.Series(1 / (1 + np.exp(-np.clip(found @ np.array(lexicon.scale), -30, 30))))

    return df.withColumn(out, score(F.col(text)))


def _starts(folded: str) -> set[str]:
    """Beginnings of words, and whole words with the space behind them."""
    own = set(folded.split())
    return {word[:n] for word in own for n in ENTRY_LENGTHS if n <= len(word)}.union(f"{word} " for word in own)


def _counts(texts: DataFrame, features) -> DataFrame:
    """In how many toxic and other texts each of ``features`` (a function of the folded text) is."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_label = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.text, batch.toxic):
                by_label[toxic].update(features(fold(text)))
        for toxic, found in enumerate(by_label):
            names = pd.Series(list(found), dtype=object)
            yield pd.DataFrame({"feature": names, "toxic": toxic, "texts": list(found.values())})

    return (
        texts.select("text", "toxic")
        .mapInPandas(count, "feature string, toxic int, texts long")
        .groupBy("feature")
        .agg(*[F.sum(F.when(F.col("toxic") == k, F.col("texts")).otherwise(0)).alias(f"n{k}") for k in (0, 1)])
    )


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps, slightly drawn towards zero."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.01 * np.eye(len(w)), x.T @ (y - p) - 0.01 * w)
    return tuple(w.tolist())


def learn_lexicon(documents: DataFrame, labels: DataFrame, per_label: int = LABELLED_TEXTS) -> Lexicon:
    """Learn from ``documents`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    A seeded sample of about ``per_label`` texts of either label is used, so
    the lexicon and what the driver holds do not grow with the corpus. Without
    labelled texts of both kinds the lexicon is empty.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon({})
    share = F.when(F.col("toxic") == 1, per_label / sizes[1]).otherwise(per_label / sizes[0])
    chosen = labels.where(seeded_fraction(1, "doc_id") < share)
    texts = stored(
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int")),
        "labelled-texts",
    )
    drawn = {k: min(sizes[k], per_label) for k in sizes}

    def weight(n1, n0):
        return F.log((n1 + 0.5) / (drawn[1] + 1)) - F.log((n0 + 0.5) / (drawn[0] + 1))

    starts = _counts(texts, _starts).withColumn("weight", weight(F.col("n1"), F.col("n0")))
    least = max(LEAST_TEXTS, LEAST_SHARE * drawn[1])
    found = starts.where((F.col("n1") >= least) & (F.col("weight") >= LEAST_WEIGHT)).toPandas()
    texts_with = dict(zip(found.feature, found.n1))
    # A start that nearly always goes on in the same way is too short.
    vague = {
        entry[:-1]
        for entry, n in texts_with.items()
        if entry[-1] != " " and n >= 0.9 * texts_with.get(entry[:-1], math.inf)
    }
    weights: dict[str, float] = {}
    for entry, value in sorted(zip(found.feature, found.weight), key=lambda e: (len(e[0]), e[0])):
        # A longer start is an entry of its own only if it says more than the shorter one.
        shorter = max(weights.get(entry[:n], 0.0) for n in range(len(entry)))
        if entry not in vague and value > shorter + 0.5:
            weights[entry] = value

    lexicon, entries = Lexicon(weights), Lexicon(weights).automaton()

    def around(folded: str) -> set[str]:
        """Words that begin with an entry, alone and with the word that follows."""
        phrases = set()
        for begin, (end, _) in matches(folded, entries).items():
            stop = folded.index(" ", end)
            phrases |= {folded[begin:stop], folded[begin : folded.find(" ", stop + 1)]}
        return phrases

    usual = _counts(texts, around).withColumn("weight", weight(F.col("n1"), F.col("n0")))
    harmless = usual.where((F.col("n0") >= LEAST_TEXTS) & (F.col("weight") < HARMLESS)).toPandas()
    lexicon = Lexicon(weights | dict.fromkeys(harmless.feature, 0.0))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            rows = [(*measures(fold(t), automaton), toxic) for t, toxic in zip(batch.text, batch.toxic)]
            yield pd.DataFrame(rows, columns=["one", "weight", "density", "toxic"])

    sample = texts.mapInPandas(measured, "one double, weight double, density double, toxic double").toPandas()
    scale = list(_fit(sample.iloc[:, :3].to_numpy(), sample.toxic.to_numpy()))
    # The sample holds more toxic texts than the corpus: move the threshold back.
    scale[0] += math.log(sizes[1] / drawn[1]) - math.log(sizes[0] / drawn[0])
    return Lexicon(lexicon.weights, tuple(scale))


def is_held_out(doc_id: str = "doc_id"):
    """One document in five, by id, that no lexicon is learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def corpus_lexicon(documents: DataFrame, spark: SparkSession, tables_dir: str) -> Lexicon:
    """Lexicon from the labels of a table folder, without the held-out documents."""
    return learn_lexicon(documents, read_table(spark, tables_dir, "labels").where(~is_held_out()))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document, and whether it counts as toxic."""
    documents = read_table(spark, tables_dir, "documents")
    scored = with_toxicity(documents.select("doc_id", "text"), corpus_lexicon(documents, spark, tables_dir), out="score")
    return scored.select(
        "doc_id",
        F.coalesce(is_held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
