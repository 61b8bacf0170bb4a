"""Hard negatives: rows of another label that look almost as close to an anchor as its positives.

Every vector is rotated at random into more dimensions, and the signs there
are its one-bit code. Stored next to the code are the length of the vector it
stands for and how well the two align. The inner product of an anchor with that
vector comes from counting common bits, and by Cauchy-Schwarz the part that the
code misses moves the true score by a known amount at most. Only rows whose
interval reaches into the wanted range are scored in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.storage import stored
from churnscope.llm.vectors import comparable, compare_blocks, integer_vectors, matrix

SCALE = 256  # integer steps for each unit of a component
BITS_PER_DIMENSION = 8  # of the code; more of them narrow the intervals
ANCHOR_BITS = 6  # to which a rotated anchor is rounded
ANCHORS_AT_ONCE = 32
FIRST_SCORED = 64  # rows with the best estimates, scored first to learn what is worth scoring
SLACK = 1e-9  # of both lengths, for floating-point rounding


def rotation(width: int, seed: int = 11) -> np.ndarray:
    """Random matrix with orthonormal columns that turns ``width`` dimensions into those of the code."""
    bits = -(-max(width, 1) * BITS_PER_DIMENSION // 64) * 64
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, max(width, 1))))[0]


def with_codes(rows: DataFrame, turned: np.ndarray) -> DataFrame:
    """Add ``code``, ``length``, ``code_length`` and ``alignment`` to rows with ``id``, ``vector`` and ``label``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(pa.chunked_array([batch["vector"]]), turned.shape[1]).astype(float)
            positive = vectors @ turned.T >= 0
            meant = np.where(positive, 1.0, -1.0) @ turned  # the vector that the code stands for
            length, code_length = np.linalg.norm(vectors, axis=1), np.linalg.norm(meant, axis=1)
            both = length * code_length
            alignment = np.divide((vectors * meant).sum(axis=1), both, out=np.zeros_like(both), where=both > 0)
            code = np.packbits(positive, axis=1, bitorder="little").view(np.int64)
            added = {
                "code": pa.ListArray.from_arrays(np.arange(len(code) + 1, dtype=np.int32) * code.shape[1], code.ravel()),
                "length": pa.array(length),
                "code_length": pa.array(code_length),
                "alignment": pa.array(alignment),
            }
            columns = [batch[c] for c in ("id", "vector", "label")]
            yield pa.RecordBatch.from_arrays([*columns, *added.values()], ["id", "vector", "label", *added])

    return rows.select("id", "vector", "label").mapInArrow(
        encode,
        "id long, vector array<long>, label long, code array<long>, length double, code_length double, alignment double",
    )


class CodedRows:
    """A block of rows with their codes."""

    def __init__(self, table: pa.Table, vectors: np.ndarray, turned: np.ndarray):
        self.ids, self.labels = table["id"].to_numpy(), table["label"].to_numpy()
        self.vectors, self.turned = vectors, turned
        self.codes = matrix(table["code"], turned.shape[0] // 64).view(np.uint64)
        self.length, self.alignment = table["length"].to_numpy(), table["alignment"].to_numpy()
        self.code_length = np.maximum(table["code_length"].to_numpy(), np.finfo(float).tiny)

    def score_bounds(self, rows: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible inner product of every anchor with each of ``rows``."""
        bits, codes, alignment = len(self.turned), self.codes[rows], self.alignment[rows]
        anchors = np.pad(anchors.astype(float), [(0, 0), (0, self.turned.shape[1] - anchors.shape[1])])
        rotated = anchors @ self.turned.T
        lowest = rotated.min(axis=1, keepdims=True)
        step = (rotated.max(axis=1, keepdims=True) - lowest) / (2**ANCHOR_BITS - 1)
        step[step == 0] = 1
        whole = np.rint((rotated - lowest) / step).astype(np.int64)
        # Sum of the anchor's whole values where the code has a one: common bits, counted for each binary digit.
        common = np.zeros((len(anchors), len(rows)), dtype=np.int64)
        for digit in range(ANCHOR_BITS):
            plane = np.packbits((whole >> digit & 1).astype(np.uint8), axis=1, bitorder="little").view(np.uint64)
            counts = np.zeros(common.shape, dtype=np.uint32)
            for word in range(plane.shape[1]):
                counts += np.bitwise_count(plane[:, word, None] & codes[:, word])
            common += counts.astype(np.int64) << digit
        ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
        along = lowest * (2 * ones - bits) + step * (2 * common - whole.sum(axis=1, keepdims=True))
        rounding = np.linalg.norm(rotated - lowest - step * whole, axis=1, keepdims=True) * np.sqrt(bits)
        along, rounding = along / self.code_length[rows], rounding / self.code_length[rows]
        anchor_length = np.linalg.norm(anchors, axis=1, keepdims=True)
        across = np.sqrt(np.maximum(anchor_length**2 - np.maximum(np.abs(along) - rounding, 0) ** 2, 0))
        missed = np.sqrt(np.maximum(1 - alignment**2, 0))
        spread = np.abs(alignment) * rounding + missed * across + SLACK * anchor_length
        return self.length[rows] * (alignment * along - spread), self.length[rows] * (alignment * along + spread)

    def best_between(
        self, rows: np.ndarray, low: np.ndarray, high: np.ndarray, anchor: np.ndarray, ranges: list[tuple], k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each of ``ranges`` (lowest and highest score) ids and scores of the ``k`` best of ``rows`` in it."""
        first = np.argsort(-(low + high))[:FIRST_SCORED]
        scores = self.vectors[rows[first]] @ anchor
        wanted = np.zeros(len(rows), dtype=bool)
        for lowest, highest in ranges:
            inside = np.sort(scores[(scores >= lowest) & (scores <= highest)])
            wanted |= (high >= (inside[-k] if len(inside) >= k else lowest)) & (low <= highest)
        wanted[first] = False
        ids = self.ids[np.concatenate([rows[first], rows[wanted]])]
        scores = np.concatenate([scores, self.vectors[rows[wanted]] @ anchor])
        for lowest, highest in ranges:
            inside = np.flatnonzero((scores >= lowest) & (scores <= highest))
            inside = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
            yield ids[inside], scores[inside].astype(np.int64)


def best_in_ranges(rows: DataFrame, anchors: DataFrame, turned: np.ndarray, same_label: bool, k: int) -> DataFrame:
    """(``anchor_id``, ``range``, ``rank``, ``id``, ``score``): the ``k`` best rows in each of an anchor's ranges.

    ``rows`` have codes; ``anchors`` have ``id``, ``vector``, ``label`` and
    ``ranges``, an array of (``lowest``, ``highest``) scores. Only rows with the
    anchor's label count, or only the others. The anchor itself never does.
    """

    def compare(left: pa.Table, left_vectors: np.ndarray, right: pa.Table, right_vectors: np.ndarray) -> pa.Table:
        left_vectors, anchor_vectors = comparable(left_vectors, right_vectors)
        block = CodedRows(left, left_vectors, turned)
        anchor_ids, labels, ranges = right["id"].to_numpy(), right["label"].to_numpy(), right["ranges"].to_pylist()
        found = [np.zeros((4, 0), dtype=np.int64)]
        for label in np.unique(labels):
            candidates = np.flatnonzero((block.labels == label) == same_label)
            those = np.flatnonzero(labels == label)
            for some in np.split(those, range(ANCHORS_AT_ONCE, len(those), ANCHORS_AT_ONCE)):
                for a, low, high in zip(some, *block.score_bounds(candidates, anchor_vectors[some])):
                    other = block.ids[candidates] != anchor_ids[a]
                    limits = [(r["lowest"], r["highest"]) for r in ranges[a]]
                    best = block.best_between(candidates[other], low[other], high[other], anchor_vectors[a], limits, k)
                    for number, (ids, scores) in enumerate(best):
                        found.append(np.stack([np.full(len(ids), anchor_ids[a]), np.full(len(ids), number), ids, scores]))
        return pa.table(dict(zip(["anchor_id", "range", "id", "score"], np.concatenate(found, axis=1))))

    found = compare_blocks(rows, anchors, compare, "anchor_id long, range long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, every: int, positives: int = 5, negatives: int = 3, least_pct: int = 50, most_pct: int = 95
) -> DataFrame:
    """Hard negatives of every row of ``vectors`` whose ``vec_id`` is divisible by ``every``.

    ``vectors`` has ``vec_id``, ``embedding`` and an integer ``label``. An
    anchor's positives are the best other rows with its label. For each of them
    the best rows of other labels are returned whose score is between
    ``least_pct`` and ``most_pct`` percent of the positive's. Scores are inner
    products of the components in steps of 1/SCALE, and must fit 64 bits. Ties go to the smaller id. Rows
    with a null label, null vector, or null or non-finite component take no
    part, and of rows with one id the smallest counts. An anchor without
    positives or negatives has no result.
    """
    labelled = vectors.where("label is not null").withColumn("label", F.col("label").cast("long"))
    rows = stored(integer_vectors(labelled, "vec_id", "embedding", SCALE, ["label"]), "labelled-vectors")
    turned = rotation(rows.agg(F.max(F.size("vector"))).first()[0] or 1)
    coded = stored(with_codes(rows, turned), "vector-codes")
    anchors = rows.where(F.col("id") % every == 0)
    anything = F.struct(F.lit(-(2**63)).alias("lowest"), F.lit(2**63 - 1).alias("highest"))
    best = best_in_ranges(coded, anchors.withColumn("ranges", F.array(anything)), turned, True, positives)
    best = best.select("anchor_id", F.struct("rank", F.col("id").alias("positive_id"), "score").alias("positive"))
    best = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list("positive")).alias("positives"))
    best = stored(best, "positives")
    range_of = F.transform(
        "positives",
        lambda p: F.struct(
            F.ceil(p["score"].cast("decimal(20)") * least_pct / 100).cast("long").alias("lowest"),
            F.floor(p["score"].cast("decimal(20)") * most_pct / 100).cast("long").alias("highest"),
        ),
    )
    with_ranges = anchors.join(best.select(F.col("anchor_id").alias("id"), range_of.alias("ranges")), "id")
    found = best_in_ranges(coded, stored(with_ranges, "anchors"), turned, False, negatives)
    positive = F.element_at("positives", (F.col("range") + 1).cast("int"))
    return found.join(best, "anchor_id").select(
        "anchor_id",
        positive["positive_id"].alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
