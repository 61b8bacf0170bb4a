"""Vector search and hard negatives against brute force on small made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnscope.llm import exact_search, hard_negatives
from churnscope.llm.vectors import integer_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, score int, rank string, id int"
NAN, INF = float("nan"), float("inf")


def vector_rows(n: int, width: int, seed: int) -> list:
    """Random vectors with ties, copies, zeros and rows that take no part."""
    rng = random.Random(seed)
    rows = [(i, [rng.randrange(-4, 5) / 4 for _ in range(width)], rng.randrange(3)) for i in range(n)]
    rows += [(n + i, rows[7][1], 1) for i in range(9)] + [(n + 10, [0.0] * width, 0), (n + 11, [0.5], 1), (n + 12, [], 2)]
    rows += [(n + 20, None, 1), (n + 21, [NAN] * width, 1), (n + 22, [INF, 0.0], 1), (n + 23, [None, 1.0], 1)]
    rows += [rows[10], (None, [1.0] * width, 1), (n + 25, [1.0] * width, None)]
    return [(*r, 1, "x", 2) for r in rows]


def usable(rows: list) -> dict[int, tuple]:
    """Whole-numbered vectors and labels by id."""
    return {
        i: ([math.floor(x * 256) for x in vector], label)
        for i, vector, label, *_ in rows
        if i is not None and vector is not None and all(x is not None and abs(x) < INF for x in vector)
    }


def dot(a: list, b: list) -> int:
    return sum(x * y for x, y in zip(a, b))


@pytest.mark.parametrize("width", [1, 3, 20])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr("churnscope.llm.vectors.BLOCK", 60)
    given = vector_rows(200, width, width)
    rows = integer_vectors(spark.createDataFrame(given, SCHEMA), "vec_id", "embedding", 256)
    got = exact_search.nearest(rows, rows.where("id % 5 = 0"), 4).collect()
    known, expected = usable(given), set()
    for q in (i for i in known if i % 5 == 0):
        best = sorted((-dot(known[q][0], v), i) for i, (v, _) in known.items() if i != q)[:4]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_threshold_search_stops_early_on_lists_that_fall_fast():
    rows = np.zeros((1000, 2))
    rows[:, 0] = 1000 - np.arange(1000)
    lists = exact_search.SortedLists(np.arange(1000), rows)
    ids, scores, scored = lists.best(np.array([2.0, 0.0]), -1, 3)
    assert ids.tolist() == [0, 1, 2] and scores.tolist() == [2000, 1998, 1996] and scored < 50


def test_nearest_of_few_rows_and_of_large_numbers(spark):
    one = integer_vectors(spark.createDataFrame([(0, [1.0])], "vec_id long, embedding array<double>"), "vec_id", "embedding", 256)
    assert exact_search.nearest(one, one, 5).collect() == []
    assert exact_search.nearest(one.limit(0), one.limit(0), 5).collect() == []
    large = spark.createDataFrame([(0, [2**28 + 1]), (1, [2**28 + 3])], "id long, vector array<long>")
    assert {r.score for r in exact_search.nearest(large, large, 5).collect()} == {(2**28 + 1) * (2**28 + 3)}


@pytest.mark.parametrize(("width", "block"), [(2, 60), (20, 4096)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, width, block):
    monkeypatch.setattr("churnscope.llm.vectors.BLOCK", block)
    given = vector_rows(200, width, 40 + width)
    got = hard_negatives.hard_negatives(spark.createDataFrame(given, SCHEMA), every=4).collect()
    known, expected = {i: r for i, r in usable(given).items() if r[1] is not None}, set()
    for a, (anchor, label) in known.items():
        if a % 4:
            continue
        ranked = sorted((-dot(anchor, v), i) for i, (v, _) in known.items() if i != a)
        for positive, p in [x for x in ranked if known[x[1]][1] == label][:5]:
            inside = [x for x in ranked if known[x[1]][1] != label and 50 * positive >= 100 * x[0] >= 95 * positive]
            expected |= {(a, p, rank + 1, i, -positive, -score) for rank, (score, i) in enumerate(inside[:3])}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 0


def test_score_intervals_hold_the_true_scores(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    vectors = rng.integers(-300, 300, (300, 24))
    vectors[5] = 0
    turned = hard_negatives.rotation(24)
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "id long, vector array<long>, label long")
    coded = pa.table(hard_negatives.with_codes(rows, turned).toArrow())
    block = hard_negatives.CodedRows(coded, vectors[coded["id"].to_numpy()], turned)
    low, high = block.score_bounds(np.arange(300), vectors[:50])
    scores = vectors[:50] @ block.vectors.T
    assert (low <= scores).all() and (scores <= high).all()
    lengths = np.linalg.norm(vectors[:50], axis=1)[:, None] * np.linalg.norm(block.vectors, axis=1)
    assert np.median((high - low)[lengths > 0] / lengths[lengths > 0]) < 1


def test_hard_negatives_of_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA).withColumn("extra", F.lit(1))
    assert hard_negatives.hard_negatives(empty, every=4).collect() == []
