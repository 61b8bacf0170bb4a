"""Groups of near-duplicate texts: word shingles that overlap by three quarters or more.

The join is exact and works on vertical fragments of the shingle sets, in one
global order of all shingles:

1. One fragment is enough to drop most texts: more than a quarter of a text's
   shingles found nowhere else rule out a partner.
2. Of the texts left, the rarest of each one's lowest shingles become search
   keys; two similar texts share at least one.
3. Texts under a key are compared with one of them, the leader, and grouped.
   Only pairs from different groups are compared after that, so a group of
   near copies costs a comparison for each copy and not for each pair.
4. A comparison counts the overlap in each fragment separately and adds up.

Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.components import component_roots
from churnscope.llm.storage import stored
from churnscope.llm.words import shingle_hashes
from churnscope.sources.tables import read_table

SHINGLE = 5  # words
SIMILARITY = 75  # percent of the union
FRAGMENTS = 4  # of equal width, in which overlaps are counted
# Part of the hash range that is searched for shingles found nowhere else.
FIRST_RANGE = 0.4
# Share of a text's shingles that its keys are chosen from, beyond those that two similar texts may differ in.
SPARE = 0.15
LEADER_ROUNDS = 2
# A set's parity: for each of so many groups of 64 shingle values, which ones it holds an odd number of.
PARITY_WORDS = 8


def _parity(hashes: np.ndarray) -> np.ndarray:
    """Where two sets' parities differ, at least one shingle is in one set only."""
    odd = np.bincount(hashes & (64 * PARITY_WORDS - 1), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _parity_words(shingle: str) -> list[Column]:
    """The words of :func:`_parity` as aggregates over rows that hold one ``shingle`` each."""
    place = F.col(shingle).bitwiseAND(F.lit(64 * PARITY_WORDS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    return [F.bit_xor(F.when(F.shiftright(place, 6) == k, bit)) for k in range(PARITY_WORDS)]


def shingle_sets(documents: DataFrame, size: int, part: str) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``set_key``, ``shingles``, ``parity``) of rows with ``doc_id`` and ``text``.

    ``part`` says which shingles to return: none, first (those in FIRST_RANGE)
    or all. Equal sets have equal keys; an empty set has none.
    """
    below = {"none": -(2**63), "first": int(2**64 * FIRST_RANGE) - 2**63, "all": 2**63 - 1}[part]

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, keys, kept, parities = [], [], [], []
            for text in batch.column("text"):
                hashes = shingle_hashes(text.as_py(), size)
                numbers.append(len(hashes))
                keys.append(xxhash.xxh3_64_intdigest(hashes.tobytes()) - 2**63 if len(hashes) else None)
                kept.append(hashes[: np.searchsorted(hashes, below, side="right")])
                parities.append(_parity(hashes) if part == "all" else None)
            ends = np.cumsum([0, *map(len, kept)], dtype=np.int32)
            shingles = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, dtype=np.int64), *kept]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(numbers, pa.int64()),
                    pa.array(keys, pa.int64()),
                    shingles,
                    pa.array(parities, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "shingles", "parity"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sets, "doc_id long, n_shingles long, set_key long, shingles array<long>, parity array<long>"
    )


def _may_differ(n: Column) -> Column:
    """Most shingles of a set of ``n`` that a similar set can lack."""
    return F.floor(n * (100 - SIMILARITY) / 100)


def _lowest(n: Column) -> Column:
    """How many of the lowest shingles of a set of ``n`` its keys are chosen from."""
    return F.least(n, _may_differ(n) + 1 + F.floor(n * SPARE))


def _shared_at_least(n: Column) -> Column:
    """Shingles that are among the lowest both of a set of ``n`` and of any similar set."""
    return F.floor(F.ceil(n * SIMILARITY / 100) * SPARE) + 1


def possible_partners(documents: DataFrame, classes: DataFrame, size: int) -> DataFrame:
    """One row of ``documents`` for each of the ``classes`` of equal sets that can have a similar one.

    ``classes`` has ``set_key``, ``n`` and ``first_id``. Some rows that can't
    have a partner stay too, and so do all rows without an id.
    """
    found = shingle_sets(documents, size, "first").select("set_key", F.explode("shingles").alias("shingle"))
    alone = (
        found.groupBy("shingle")
        .agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("last"))
        .where("set_key = last")
        .groupBy("set_key")
        .agg(F.count("*").alias("alone"))
    )
    ruled_out = F.coalesce("alone", F.lit(0)) > _may_differ(F.col("n"))
    partners = classes.join(alone, "set_key", "left").where(~ruled_out).select(F.col("first_id").alias("doc_id"))
    partners = stored(partners, "possible-partners")
    return documents.join(partners, "doc_id", "left_semi").unionByName(documents.where("doc_id is null"))


def search_keys(sets: DataFrame) -> DataFrame:
    """(``key``, ``node``, ``n``, ``parity``, ``place``, ``common``): the rarest of each set's lowest shingles.

    ``place`` is the position among the lowest in order of rarity, ``common``
    the number of the set's shingles that other sets hold too, and ``parity``
    the parity of these.
    """
    n = F.col("n")
    found = sets.select("node", F.explode("shingles").alias("key")).groupBy("key").agg(
        F.count("*").alias("found"), F.min("node").alias("node")
    )
    lowest = sets.select("node", "n", F.explode(F.slice("shingles", F.lit(1), _lowest(n).cast("int"))).alias("key"))
    ranked = (
        lowest.join(found.where("found > 1").drop("node"), "key")
        .groupBy("node", "n")
        .agg(F.sort_array(F.collect_list(F.struct("found", "key"))).alias("keys"))
    )
    alone = found.where("found = 1").groupBy("node").agg(
        F.count("*").alias("alone"), F.array(*_parity_words("key")).alias("alone_parity")
    )
    common = n - F.coalesce("alone", F.lit(0))
    known = ranked.join(alone, "node", "left").withColumn("common", common).where(n - common <= _may_differ(n))
    parity = F.array(
        *[F.col("parity")[k].bitwiseXOR(F.coalesce(F.col("alone_parity")[k], F.lit(0))) for k in range(PARITY_WORDS)]
    )
    known = known.join(sets.select("node", "parity"), "node").withColumn("parity", parity)
    places = known.select("node", "n", "common", "parity", (_lowest(n) - F.size("keys")).alias("first"), F.posexplode("keys"))
    place = F.col("first") + F.col("pos")
    return places.where(place <= _lowest(n) - _shared_at_least(n)).select(
        "col.key", "node", "n", place.alias("place"), "common", "parity"
    )


def _can_be_similar(a: str, b: str) -> Column:
    """Whether two sets can be similar if the key is the rarest shingle they share."""
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    overlap = F.ceil((n_a + n_b) * SIMILARITY / (100 + SIMILARITY))
    needed = F.least(_lowest(n_a) - n_a, _lowest(n_b) - n_b) + overlap
    left = F.least(_lowest(n_a) - F.col(f"{a}.place"), _lowest(n_b) - F.col(f"{b}.place"))
    return (overlap <= F.least(F.col(f"{a}.common"), F.col(f"{b}.common"))) & (left >= needed)


def _differ_little(a: str, b: str) -> Column:
    """Whether two sets can be similar, by the shingles that are certainly in one of them only.

    Those are the ones found nowhere else, and one more wherever the parities of the others differ.
    """
    differences = [
        F.bit_count(F.col(f"{a}.parity")[k].bitwiseXOR(F.col(f"{b}.parity")[k])) for k in range(PARITY_WORDS)
    ]
    n = F.col(f"{a}.n") + F.col(f"{b}.n")
    alone = n - F.col(f"{a}.common") - F.col(f"{b}.common")
    return reduce(operator.add, differences, alone) <= F.floor(n * (100 - SIMILARITY) / (100 + SIMILARITY))


def _pairs(rows: DataFrame) -> DataFrame:
    a, b = F.col("a.node"), F.col("b.node")
    return rows.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def leader_pairs(keys: DataFrame, turn: int) -> DataFrame:
    """Pairs of each set with the leader under its key, unless they are in one group already.

    The first leaders are the sets with the least of their own: copies differ
    less from their source than from each other.
    """
    order = F.xxhash64(F.lit(turn), "node") if turn else (F.col("n") - F.col("common")) / F.col("n")
    leader = F.min(F.struct(order.alias("order"), "node", "n", "place", "common", "root"))
    leaders = keys.groupBy("key").agg(leader.alias("leader"))
    joined = keys.alias("a").join(leaders.select("key", "leader.*").alias("b"), "key")
    return _pairs(joined.where((F.col("a.root") != F.col("b.root")) & _can_be_similar("a", "b")))


def remaining_pairs(keys: DataFrame) -> DataFrame:
    """All pairs under a key that can be similar and are in different groups.

    One side is never from the key's largest group, so that group is not paired
    with itself. Two sets that are both outside of it meet in one order only.
    """
    largest = (
        keys.groupBy("key", "root")
        .agg(F.count("*").alias("rows"))
        .groupBy("key")
        .agg(F.max(F.struct("rows", "root")).alias("most"), F.count("*").alias("groups"))
        .where("groups > 1")
        .select("key", F.col("most.root").alias("largest"))
    )
    mixed = keys.join(largest, "key")
    other_group = (F.col("a.key") == F.col("b.key")) & (F.col("a.root") != F.col("b.root"))
    once = (F.col("b.root") == F.col("b.largest")) | (F.col("a.node") < F.col("b.node"))
    return _pairs(
        mixed.where("root != largest")
        .alias("a")
        .join(mixed.alias("b"), other_group & once & _can_be_similar("a", "b") & _differ_little("a", "b"))
    )


def similar_pairs(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that reach the similarity, by overlaps summed over the fragments."""
    left = fragments.select(F.col("node").alias("a"), "fragment", F.col("n").alias("n_a"), F.col("part").alias("part_a"))
    right = fragments.select(F.col("node").alias("b"), "fragment", F.col("n").alias("n_b"), F.col("part").alias("part_b"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select(
        "a", "b", "n_a", "n_b", F.size(F.array_intersect("part_a", "part_b")).alias("overlap")
    )
    overlap = F.col("overlap")
    return (
        partial.groupBy("a", "b", "n_a", "n_b")
        .agg(F.sum("overlap").alias("overlap"))
        .where(100 * overlap >= SIMILARITY * (F.col("n_a") + F.col("n_b") - overlap))
        .select("a", "b")
    )


def _grouped(keys: DataFrame, links: DataFrame) -> DataFrame:
    roots = component_roots(links)
    return keys.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _in_fragment(k: int) -> Callable[[Column], Column]:
    return lambda shingle: F.shiftrightunsigned(shingle, 62) == k


def similar_sets(sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join all similar ones of the sets (``node``, ``n``, ``shingles``, ``parity``)."""
    keys = stored(search_keys(sets), "shingle-keys")
    # The two highest bits of a hash name its fragment.
    parts = [F.filter("shingles", _in_fragment(k)) for k in range(FRAGMENTS)]
    fragments = sets.select("node", "n", F.posexplode(F.array(*parts)).alias("fragment", "part"))
    links, grouped = None, keys.withColumn("root", F.col("node"))
    for turn in range(LEADER_ROUNDS + 1):
        pairs = leader_pairs(grouped, turn) if turn < LEADER_ROUNDS else remaining_pairs(grouped)
        found = stored(similar_pairs(pairs, fragments), "shingle-links")
        links = found if links is None else links.unionByName(found)
        if turn < LEADER_ROUNDS:
            grouped = _grouped(keys, links)
    return links


def near_duplicate_groups(documents: DataFrame, size: int = SHINGLE) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``) for every row of ``documents`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id that links lead to, the row's own
    included. Texts without words are linked with nothing. Rows that share an
    id are told apart by their texts; null ids count as largest.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    sized = stored(shingle_sets(documents, size, "none").drop("shingles", "parity"), "shingle-sizes")
    classes = sized.where("set_key is not null").groupBy("set_key")
    classes = stored(classes.agg(F.max("n_shingles").alias("n"), F.min("doc_id").alias("first_id")), "shingle-classes")
    candidates = shingle_sets(possible_partners(documents, classes, size), size, "all")
    sets = stored(
        candidates.where("set_key is not null")
        .select(F.col("set_key").alias("node"), F.col("n_shingles").alias("n"), "shingles", "parity")
        .dropDuplicates(["node"]),
        "shingle-sets",
    )
    # Sets are numbered by their smallest id, so the smallest set of a group names it. Null ids come last.
    numbered = F.struct(F.coalesce("first_id", F.lit(2**63 - 1)).alias("id"), "set_key")
    links = similar_sets(sets)
    for end in ("a", "b"):
        names = classes.select(F.col("set_key").alias(end), numbered.alias("name"))
        links = links.join(names, end).drop(end).withColumnRenamed("name", end)
    roots = component_roots(stored(links, "numbered-links")).select("node.set_key", F.col("root.id").alias("root_id"))
    components = classes.join(roots, "set_key", "left").select(
        "set_key", F.coalesce(F.nullif("root_id", F.lit(2**63 - 1)), "first_id").alias("component_id")
    )
    return sized.join(components, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """``documents`` without near copies: of each group the smallest ``doc_id`` stays.

    Rows without an id stay, and rows that share an id stay or go together.
    """
    groups = near_duplicate_groups(documents)
    gone = groups.groupBy("doc_id").agg(F.min("component_id").alias("first"), F.max("component_id").alias("last"))
    gone = gone.where("first != doc_id and last != doc_id").select("doc_id")
    return documents.join(gone, "doc_id", "left_anti").select(*documents.columns)
