"""Phrases whose words occur together more often than their parts would by chance.

Words are counted first. Then every place in the texts gives one window of up to
five frequent words, as every part of a frequent phrase is frequent too. Sorted
windows that begin with the same phrase are neighbours, so one walk counts all
phrases, and work grows with the texts, not with how many phrases are frequent.

The phrases are then sorted twice, once by the first word, the second and so on,
and once from the last word backwards. In the first order a phrase follows its
beginnings, in the second its endings. So one walk along each order gives every
phrase the counts of its parts on that side, and its most frequent extension on
the other, without any lookup table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.ranks import with_rank
from churnscope.llm.storage import stored
from churnscope.llm.words import window_hashes
from churnscope.sources.tables import read_table

LONGEST = 5  # words in a phrase
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
GAP = b"\xff"  # stands between pieces; no UTF-8 text holds this byte
GAPS = bytes.maketrans(PIECE_ENDS, GAP * len(PIECE_ENDS))
BYTES_AT_ONCE = 3_000_000  # of text, which bounds the memory of a task; a longer text is read alone
# So many bits (16 MB) tell most rare words apart before frequent ones are looked up in their list.
# When most bits are set, more rare words are looked up in vain, and results stay the same.
SIEVE_BITS = 2**27

Words = list[bytes]


def _runs_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """A language and its next words, with GAP between pieces and around texts."""
    for batch in batches:
        held: dict[str, list[bytes]] = {}
        sizes = Counter()
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            data = (text.as_py() or "").encode("utf-8").lower().translate(GAPS)
            held.setdefault(lang, []).append(data)
            sizes[lang] += len(data)
            if sizes[lang] >= BYTES_AT_ONCE:
                yield lang, _split(held.pop(lang))
                del sizes[lang]
        for lang, texts in held.items():
            yield lang, _split(texts)


def _split(texts: list[bytes]) -> Words:
    return (GAP + GAP.join(texts) + GAP).replace(GAP, b" " + GAP + b" ").split()


def _keys(lang: str, words: Words, size: int) -> np.ndarray:
    """One number for every run of ``size`` words in a language."""
    return window_hashes(words, size).view(np.int64) ^ np.int64(xxhash.xxh3_64_intdigest(lang) - 2**63)


def _counted(texts: DataFrame, count: Callable[[str, Words], dict[str, pa.Array]], schema: str) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _runs_of_words(batches):
            yield pa.RecordBatch.from_pydict(count(lang, words))

    return texts.mapInArrow(each, schema)


def _sieve(keys: DataFrame) -> np.ndarray:
    """Bits that are set for every ``key``; the aggregate has at most SIEVE_BITS / 64 rows."""
    place = F.pmod("key", F.lit(SIEVE_BITS))
    bits = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))).alias("bits")
    )
    table = bits.toArrow()
    sieve = np.zeros(SIEVE_BITS // 64, dtype=np.int64)
    sieve[table["word"].to_numpy()] = table["bits"].to_numpy()
    return sieve.view(np.uint8)


def _passes(sieve: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & (8 * len(sieve) - 1)
    return (sieve[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def word_counts(texts: DataFrame) -> DataFrame:
    """(``lang``, ``phrase``, ``key``, ``count``) of every word."""

    def count(lang: str, words: Words) -> dict[str, pa.Array]:
        found = Counter(words)
        del found[GAP]
        own = list(found)
        return {
            "lang": pa.array([lang] * len(own), pa.string()),
            "phrase": pa.array(own, pa.binary()).cast(pa.string()),
            "key": pa.array(_keys(lang, own, 1) if own else [], pa.int64()),
            "count": pa.array(found.values(), pa.int64()),
        }

    counted = _counted(texts, count, "lang string, phrase string, key long, count long")
    return counted.groupBy("lang", "phrase", "key").agg(F.sum("count").alias("count"))


def _places(known: int) -> list[list[tuple[int, int]]]:
    """For each long of a window its words and their shifts, for numbers up to ``known``.

    Few and full longs shuffle best. They sort like the windows.
    """
    bits = max(known.bit_length(), 1)
    longs = -(-LONGEST // (63 // bits))
    size = -(-LONGEST // longs)
    ends = range(LONGEST - size * (longs - 1), LONGEST + 1, size)
    return [[(at, bits * (end - 1 - at)) for at in range(max(end - size, 0), end)] for end in ends]


def _packed(window: list[np.ndarray], known: int) -> list[np.ndarray]:
    return [sum(window[at] << shift for at, shift in places) for places in _places(known)]


def _unpacked(longs: list[np.ndarray], known: int) -> list[np.ndarray]:
    mask = 2 ** max(known.bit_length(), 1) - 1
    return [long >> shift & mask for long, places in zip(longs, _places(known)) for _, shift in places]


def _prefix_counts(batches: Iterator[pa.RecordBatch], known: np.ndarray, least: int) -> Iterator[pa.RecordBatch]:
    """Counts of the beginnings of sorted windows, as far as they can matter.

    Equal beginnings are neighbours. So one found fewer than ``least`` times is
    rare, unless it reaches an end of the batch and may go on in the next one.
    """
    for batch in batches:
        *longs, count = (column.to_numpy() for column in batch.columns)
        ids = np.stack(_unpacked(longs, len(known)), axis=1)
        differs = np.ones(len(ids), dtype=bool)
        differs[1:] = False
        keys, sizes, counts = [], [], []
        for size in range(1, LONGEST + 1) if len(ids) else ():
            differs[1:] |= ids[1:, size - 1] != ids[:-1, size - 1]
            starts = np.flatnonzero(differs)
            found = np.add.reduceat(count, starts)
            matters = found >= least
            matters[[0, -1]] = True
            matters &= ids[starts, size - 1] > 0
            if size > 1:
                keys.append(known[ids[starts[matters], :size] - 1].ravel())
                sizes.append(np.full(np.count_nonzero(matters), size))
                counts.append(found[matters])
        if keys:
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys)))
            yield pa.RecordBatch.from_pydict({"keys": lists, "count": pa.array(np.concatenate(counts))})


def frequent_phrases(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """(``lang``, ``phrase``, ``count``) of all runs of 2 to LONGEST words found ``least`` times or more.

    ``words`` has the ``lang``, ``phrase`` and ``key`` of every word that is so frequent.
    """
    context = texts.sparkSession.sparkContext
    frequent_words = context.broadcast(_sieve(words))
    # 8 bytes for each frequent word; a number is a word's place in this list, from 1.
    known_words = context.broadcast(np.sort(words.select("key").toArrow()["key"].to_numpy()))
    order = [f"words{i}" for i in range(len(_places(len(known_words.value))))]

    def windows(lang: str, words: Words) -> dict[str, pa.Array]:
        # A rare word or a gap is 0 and ends the window.
        keys, known = _keys(lang, words, 1), known_words.value
        ids = np.zeros(len(words) + LONGEST - 1, dtype=np.int64)
        maybe = np.flatnonzero(_passes(frequent_words.value, keys)) if len(known) else np.zeros(0, dtype=np.int64)
        at = np.searchsorted(known, keys[maybe])
        found = known[np.minimum(at, len(known) - 1)] == keys[maybe]
        ids[maybe[found]] = at[found] + 1
        starts = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        window = [ids[starts], ids[starts + 1]]
        for ahead in range(2, LONGEST):
            window.append(np.where(window[-1] > 0, ids[np.minimum(starts + ahead, len(ids) - 1)], 0))
        longs = _packed(window, len(known))
        by_window = np.lexsort(longs[::-1])
        longs = [long[by_window] for long in longs]
        differs = np.ones(len(starts), dtype=bool)
        differs[1:] = np.logical_or.reduce([long[1:] != long[:-1] for long in longs])
        distinct = np.flatnonzero(differs)
        columns = [long[distinct] for long in longs] + [np.diff(distinct, append=len(starts))]
        return dict(zip([*order, "count"], map(pa.array, columns)))

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _prefix_counts(batches, known_words.value, least)

    found = _counted(texts, windows, ", ".join(f"{c} long" for c in [*order, "count"]))
    found = found.repartitionByRange(*order).sortWithinPartitions(*order)
    phrases = found.mapInArrow(count_prefixes, "keys array<long>, count long")
    phrases = phrases.groupBy("keys").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    spelled = phrases.select("keys", "count", F.posexplode("keys").alias("at", "key")).join(
        words.select("lang", "key", F.col("phrase").alias("word")), "key"
    )
    in_order = F.array_sort(F.collect_list(F.struct("at", "word")))["word"]
    return spelled.groupBy("keys").agg(
        F.first("lang").alias("lang"), F.array_join(in_order, " ").alias("phrase"), F.first("count").alias("count")
    ).drop("keys")


def _along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk along sorted phrases; each one's beginnings are those still open when it comes."""
    open_phrases: list[list] = []  # part, language, words, count, counts of the beginnings, most frequent extension

    def closed(down_to: int) -> Iterator[tuple]:
        while len(open_phrases) > down_to:
            yield tuple(open_phrases.pop()[1:])

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.list_(pa.string()), pa.int64(), pa.list_(pa.int64()), pa.int64()]
        columns = [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [[]] * 5, kinds)]
        return pa.RecordBatch.from_arrays(columns, ["lang", "words", "count", "parts", "extended"])

    for batch in batches:
        done = []
        for part, lang, words, count in zip(*(batch[c].to_pylist() for c in ("part", "lang", "words", "count"))):
            depth = len(open_phrases)
            while depth and [part, lang, words[: len(open_phrases[depth - 1][2])]] != open_phrases[depth - 1][:3]:
                depth -= 1
            done += closed(depth)
            if open_phrases:
                open_phrases[-1][5] = max(open_phrases[-1][5], count)
            open_phrases.append([part, lang, words, count, [p[3] for p in open_phrases], 0])
        yield packed(done)
    yield packed(list(closed(0)))


def with_parts(phrases: DataFrame) -> DataFrame:
    """Add ``parts`` and ``extended`` to ``phrases`` (``lang``, ``words``, ``count``).

    ``parts`` has the counts of the phrase's first word, first two words and so
    on, ``extended`` the count of its most frequent extension by one more word.
    The sorted table is cut into parts of equal size, wherever that falls. The
    beginnings of a part's first phrase are copied into it, so some phrases
    appear more than once, and the largest ``extended`` is the right one.
    """
    placed = stored(phrases.orderBy("lang", "words").withColumn("part", F.spark_partition_id()), "sorted-phrases")
    heads = placed.groupBy("part").agg(F.min(F.struct("lang", "words")).alias("head")).where("size(head.words) > 1")
    beginnings = F.expr("transform(sequence(1, size(head.words) - 1), k -> slice(head.words, 1, k))")
    copied = heads.select("part", "head.lang", F.explode(beginnings).alias("words")).join(
        placed.drop("part"), ["lang", "words"]
    )
    return (
        placed.unionByName(copied)
        .repartition("part")
        .sortWithinPartitions("part", "lang", "words")
        .mapInArrow(_along, "lang string, words array<string>, count long, parts array<long>, extended long")
    )


def collocations(documents: DataFrame, least: int = 100, most: int = 2000, absorbed_pct: int = 100) -> DataFrame:
    """The ``most`` best phrases of each language of ``documents`` (``lang``, ``text``).

    Words are split at spaces and tabs, with A-Z lower-cased, and phrases do not
    cross punctuation or line ends. A phrase of 2 to LONGEST words counts if it
    occurs ``least`` times or more. For every cut in two, its ``score`` is 1000
    times its count over the count expected if both parts (``l`` and ``r``
    times) were spread at random over the ``n`` words; the lowest one holds, at
    ties the earliest. Phrases are left out if a longer one that contains them
    has ``absorbed_pct`` percent of their count or more. A null ``lang`` is
    ``und``, a null text is empty.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(word_counts(texts), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    frequent = words.where(F.col("count") >= least)
    phrases = frequent_phrases(texts, frequent, least).unionByName(frequent.drop("key"))
    phrases = stored(phrases.select("lang", F.split("phrase", " ").alias("words"), "count"), "phrase-counts")

    backwards = F.reverse("words").alias("words")
    forward = with_parts(phrases).withColumnsRenamed({"parts": "lefts"}).withColumn("rights", F.lit(None).cast("array<long>"))
    backward = with_parts(phrases.select("lang", backwards, "count")).withColumnsRenamed({"parts": "rights"})
    backward = backward.withColumns({"words": F.reverse("words"), "lefts": F.lit(None).cast("array<long>")})
    known = forward.unionByName(backward).where("size(words) > 1").groupBy("lang", "words").agg(
        *[F.max(c).alias(c) for c in ("count", "lefts", "rights", "extended")]
    )
    kept = known.where(100 * F.col("extended") < absorbed_pct * F.col("count")).join(totals, "lang")
    # Decimals of 38 digits hold the products exactly.
    cuts = F.expr(
        """transform(sequence(1, size(words) - 1), k -> named_struct(
            'score', (1000BD * cast(count as decimal(17)) * cast(n as decimal(17)))
                div (cast(lefts[k - 1] as decimal(19)) * cast(rights[size(words) - k - 1] as decimal(19))),
            'cut', k, 'l', lefts[k - 1], 'r', rights[size(words) - k - 1]))"""
    )
    scored = kept.select(
        "lang", F.array_join("words", " ").alias("phrase"), F.col("count").alias("a"), "n", F.array_min(cuts).alias("best")
    ).select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    ranked = with_rank(scored, ["lang"], [F.desc("score"), F.desc("a"), "phrase"]).where(F.col("rank") < most)
    return ranked.select("lang", (F.col("rank") + 1).alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
