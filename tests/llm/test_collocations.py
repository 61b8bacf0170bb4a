"""Phrase mining against a brute-force count on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from churnscope.llm import collocations

SCHEMA = "lang string, text string, phrase string, n int, rank int, key string, count int"


def text_rows(seed: int) -> list:
    """Repeated phrases, punctuation, odd white space, capitals, nulls and repeated rows."""
    rng = random.Random(seed)
    phrases = ["New York City", "new york", "a\x01 b", "ÉCOLE normale", "in the end of the day", "x x x x x x", "<a>\x1c b"]
    rows = []
    for _ in range(150):
        words = [rng.choice([*phrases, "the", "of", "Day", f"w{rng.randrange(300)}"]) for _ in range(rng.randrange(30))]
        text = "".join(w + rng.choice([" ", " ", "\t", "  ", ", ", ".\n", "!", "\r\n"]) for w in words)
        rows.append((rng.choice(["en", "en", "fr", None, "und"]), text, "p", 1, 2, "k", 3))
    return [*rows, *rows[:9], ("en", None, "p", 1, 2, "k", 3), ("xx", "", "p", 1, 2, "k", 3), ("yy", " .,\n", "p", 1, 2, "k", 3)]


def expected_rows(rows: list, least: int, most: int, share: int) -> list:
    found, totals = Counter(), Counter()
    for lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            found.update((lang, *words[i : i + k]) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    frequent = {g: a for g, a in found.items() if len(g) > 2 and a >= least}
    held = set()
    for (lang, *words), a in frequent.items():
        inner = {(lang, *words[i:j]) for i in range(len(words)) for j in range(i + 2, len(words) + 1)} - {(lang, *words)}
        held |= {g for g in inner if 100 * a >= share * frequent[g]}
    by_lang: dict[str, list] = {}
    for (lang, *words), a in frequent.items():
        if (lang, *words) in held:
            continue
        cuts = [(found[(lang, *words[:k])], found[(lang, *words[k:])]) for k in range(1, len(words))]
        score, k = min((1000 * a * totals[lang] // (left * right), k) for k, (left, right) in enumerate(cuts))
        by_lang.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return sorted(
        (lang, i + 1, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, phrases in by_lang.items()
        for i, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:most])
    )


@pytest.mark.parametrize(("least", "most", "share"), [(5, 2000, 100), (3, 7, 100), (4, 2000, 60)])
def test_collocations_equal_brute_force(spark, least, most, share):
    rows = text_rows(least)
    got = collocations.collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), least, most, share).collect()
    assert sorted(map(tuple, got)) == expected_rows(rows, least, most, share) != []


def test_a_full_sieve_changes_no_result(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SIEVE_BITS", 64)
    rows = text_rows(1)
    got = collocations.collocations(spark.createDataFrame(rows, SCHEMA), 5).collect()
    assert sorted(map(tuple, got)) == expected_rows(rows, 5, 2000, 100)


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations.collocations(spark.createDataFrame([("en", "one word", "p", 1, 2, "k", 3)], SCHEMA)).collect() == []


@pytest.mark.parametrize("known", [0, 1, 4000, 40_000, 2**21 - 1, 2**21, 2**31 - 1])
def test_packed_windows_sort_like_their_words(known):
    rng = np.random.default_rng(known)
    window = [rng.integers(0, known, 500, endpoint=True) for _ in range(5)]
    window[0][:400] = window[1][:300] = window[2][:200] = known
    longs = collocations._packed(window, known)
    assert all(map(np.array_equal, collocations._unpacked(longs, known), window))
    assert sorted(zip(*window)) == [w for _, w in sorted(zip(zip(*longs), zip(*window)))]


def test_rare_phrases_are_dropped_and_frequent_ones_are_reported_once():
    """However many texts hold a phrase, its count leaves a sorted batch as one row."""
    known = np.array([10, 20, 30])
    windows = [(1, 1, 0, 0, 0)] + [(1, 2, 3, i % 3 + 1, 0) for i in range(300)] + [(2, 1, 0, 0, 0), (3, 3, 0, 0, 0)]
    longs = collocations._packed(list(np.array(sorted(windows)).T), len(known))
    batch = pa.RecordBatch.from_arrays([*map(pa.array, longs), pa.array([1] * len(windows))], [*"abcdef"][: len(longs) + 1])
    found = [row for out in collocations._prefix_counts(iter([batch]), known, 100) for row in out.to_pylist()]
    at_ends = [([10, 10], 1), ([30, 30], 1)]  # these may go on in a neighbouring batch
    frequent = [([10, 20], 300), ([10, 20, 30], 300), *[([10, 20, 30, k], 100) for k in (10, 20, 30)]]
    assert sorted((r["keys"], r["count"]) for r in found) == sorted(at_ends + frequent)
