"""Row comparison with float tolerance, for checking jobs against SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def normalize(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def values_equal(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_rows_equal(actual, expected, ordered: bool, rel: float = 1e-9) -> None:
    actual = [tuple(normalize(v) for v in r) for r in actual]
    expected = [tuple(normalize(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)} expected"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {a} vs {e}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert values_equal(x, y, rel), f"row {i} col {j}: {x!r} != {y!r}\n  actual:   {a}\n  expected: {e}"
