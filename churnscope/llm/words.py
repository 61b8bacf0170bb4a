"""Words of a text: maximal runs of anything but ASCII white space."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# A shingle's hash is the sum of byte value * MULTIPLIER ** position, modulo 2 ** 64.
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 2**64)
BYTE_VALUES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Long texts are hashed in blocks of so many words, which bounds the memory of a task.
WORDS_AT_ONCE = 100_000
_powers = {m: np.ones(1, dtype=np.uint64) for m in (MULTIPLIER, INVERSE)}


def count_words(text: Column) -> Column:
    """Words in ``text`` as long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def lower_ascii_words(text: str | None) -> list[bytes]:
    """UTF-8 words with A-Z lower-cased; ``bytes`` splits on exactly the ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _powers_of(multiplier: int, length: int) -> np.ndarray:
    """``multiplier`` to the powers 0 to ``length`` at least; grows with the longest block seen."""
    if len(_powers[multiplier]) <= length:
        steps = np.full(2 * length + 1, multiplier, dtype=np.uint64)
        steps[0] = 1
        _powers[multiplier] = np.cumprod(steps, dtype=np.uint64)
    return _powers[multiplier]


def window_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring words, from differences of one running sum."""
    data = np.frombuffer(b" ".join(words), dtype=np.uint8)
    spaces = np.flatnonzero(data == 0x20)
    bounds = np.empty(len(words) + 1, dtype=np.int64)
    bounds[0], bounds[1:-1], bounds[-1] = 0, spaces + 1, len(data) + 1
    starts, ends = bounds[: len(words) - size + 1], bounds[size:] - 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers_of(MULTIPLIER, len(data))[: len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers_of(INVERSE, len(data))[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(MULTIPLIER)
    return hashes ^ (hashes >> np.uint64(29))


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's ``size``-word shingles, as signed numbers.

    A text with fewer words is one shingle, a text without words has none.
    """
    words = lower_ascii_words(text)
    if not words:
        return np.zeros(0, dtype=np.int64)
    size = min(size, len(words))
    blocks = [
        window_hashes(words[at : at + WORDS_AT_ONCE + size - 1], size)
        for at in range(0, len(words) - size + 1, WORDS_AT_ONCE)
    ]
    hashes = np.sort(np.concatenate(blocks).view(np.int64))
    return hashes[np.flatnonzero(np.diff(hashes, prepend=~hashes[0]))]
