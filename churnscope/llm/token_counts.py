"""Token counts under a byte-level BPE vocabulary.

The words of many texts are held together as one flat array of symbol ids
with an owner per symbol. In each round every word applies its own
lowest-ranked pair, all words at once, until no pair is left; the symbols that
survive are the tokens. Words already seen by the Python worker are looked up.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.sources.tables import read_table

# Split pattern of byte-level BPE vocabularies of this family.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for texts below U+0250, with the classes spelled out for the faster ``re``.
LATIN = re.compile(r"[\x00-\u024f]*")
_L, _N, _S = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f", r"0-9\xb2\xb3\xb9\xbc-\xbe", r"\t-\r \x85\xa0"
LATIN_SPLIT = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+"
)
# Words whose token count a Python worker remembers, and words split off at a time.
REMEMBERED_WORDS = 500_000
WORDS_AT_ONCE = 200_000
NO_PAIR = np.iinfo(np.int64).max


def byte_characters() -> dict[int, str]:
    """Printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others follow from 256 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class MergeRanks:
    """The merges of a ``tokenizers`` JSON file as sorted arrays."""

    def __init__(self, definition: dict):
        model = definition["model"]
        splitter = definition["pre_tokenizer"] or {}
        if (model.get("type"), splitter.get("type")) != ("BPE", "ByteLevel") or definition["normalizer"]:
            raise ValueError("a byte-level BPE tokenizer without normalizer is needed")
        if splitter["add_prefix_space"] or not splitter["use_regex"] or model.get("ignore_merges"):
            raise ValueError("prefix spaces, unsplit text and ignored merges are not supported")
        vocabulary = model["vocab"]
        self.byte_ids = np.array([vocabulary[c] for _, c in sorted(byte_characters().items())], dtype=np.int64)
        self.size = max(vocabulary.values()) + 1
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order.astype(np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        self.special = [t["content"] for t in definition["added_tokens"]]

    def _pair_ranks(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Merge rank of the pairs that begin at ``places``, or NO_PAIR."""
        pair = symbols[places] * self.size + symbols[np.minimum(places + 1, len(symbols) - 1)]
        slot = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[slot] == pair, self.ranks[slot], NO_PAIR)

    def token_counts(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each word."""
        counts = np.array([len(w) for w in words], dtype=np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), counts)
        changed, rank = np.ones(len(symbols), dtype=bool), np.zeros(len(symbols), dtype=np.int64)
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(symbols)])
            # Only pairs with a new symbol on either side need another look.
            looked_up = np.flatnonzero(changed | np.r_[changed[1:], False])
            rank[looked_up] = self._pair_ranks(symbols, looked_up)
            rank[starts + sizes - 1] = NO_PAIR  # a word's last symbol has no right neighbour
            lowest = np.minimum.reduceat(rank, starts)
            counts[owner[starts]] = sizes
            lowest = np.repeat(lowest, sizes)
            # In a run such as "aaaa" the same pair overlaps itself: every second one merges.
            chosen = (rank == lowest) & (rank != NO_PAIR)
            place = np.arange(len(symbols))
            run_start = np.maximum.accumulate(np.where(chosen & ~np.r_[False, chosen[:-1]], place, 0))
            chosen &= (place - run_start) % 2 == 0
            symbols[chosen] = self.merged[rank[chosen]]
            stays = (lowest != NO_PAIR) & ~np.r_[False, chosen[:-1]]  # words without a pair are done
            symbols, owner, rank, changed = symbols[stays], owner[stays], rank[stays], chosen[stays]
        return counts


class WordCounter:
    """Counts tokens of batches of texts; remembers words it has merged before."""

    def __init__(self, ranks: MergeRanks):
        self.ranks, self.split, self.known = ranks, regex.compile(SPLIT), {}
        self.special = regex.compile("|".join(map(regex.escape, ranks.special)) or r"(?!)")

    def _word_lists(self, texts: Iterable[str | None]) -> Iterator[tuple[int, list[str]]]:
        """Row number and words, a long text in several lists of bounded length."""
        for row, text in enumerate(texts):
            for part in self.special.split(text or ""):
                split = LATIN_SPLIT if LATIN.fullmatch(part) else self.split
                if len(part) <= WORDS_AT_ONCE:
                    yield row, split.findall(part)
                else:
                    found = split.finditer(part)
                    while words := [m.group() for m in islice(found, WORDS_AT_ONCE)]:
                        yield row, words

    def count(self, texts: Sequence[str | None]) -> np.ndarray:
        totals = np.array([len(self.special.findall(t or "")) for t in texts], dtype=np.int64)
        held, size = [], 0
        for row, words in self._word_lists(texts):
            held.append((row, words))
            size += len(words)
            if size >= WORDS_AT_ONCE:
                self._add(held, totals)
                held, size = [], 0
        self._add(held, totals)
        return totals

    def _add(self, held: list[tuple[int, list[str]]], totals: np.ndarray) -> None:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list(set().union(*(words for _, words in held)).difference(self.known))
        merged = self.ranks.token_counts([w.encode("utf-8") for w in new])
        self.known.update(zip(new, merged.tolist()))
        for row, words in held:
            totals[row] += sum(map(self.known.__getitem__, words))


def with_token_counts(df: DataFrame, tokenizer_json: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of the column ``text``, as the ``tokenizers`` library gives it.

    ``tokenizer_json`` is a byte-level BPE file, read here and sent to the
    tasks. No begin or end token is added; a special token's string inside a
    text counts as that one token. Null and empty texts have 0 tokens.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        ranks = MergeRanks(json.load(file))
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = WordCounter(shared.value)
        for texts in batches:
            yield pd.Series(counter.count(texts))

    return df.withColumn(out, count(F.col(text)))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds a 512-token window."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return with_token_counts(documents, path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 512).alias("over_limit"),
    )
