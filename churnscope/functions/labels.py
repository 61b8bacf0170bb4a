"""Bucketing and display-label expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnscope.functions.numeric import round_half_away

# Tenure bucket upper edges in months: 0-3, 4-12, 13-24, 25+.
DEFAULT_TENURE_EDGES: tuple[int, ...] = (3, 12, 24)

# Separator between segment values in a display label: space, middle dot, space.
SEGMENT_LABEL_SEPARATOR = " · "


def tenure_bucket_labels(edges: Sequence[int] = DEFAULT_TENURE_EDGES) -> list[str]:
    """Labels of the buckets cut at ``edges``, in display order."""
    edges = _check_edges(edges)
    labels = [f"0-{edges[0]} months"]
    for low, high in zip(edges, edges[1:]):
        labels.append(f"{low + 1}-{high} months")
    labels.append(f"{edges[-1] + 1}+ months")
    return labels


def tenure_bucket(tenure: Column, edges: Sequence[int] = DEFAULT_TENURE_EDGES) -> Column:
    """Bucket label of a tenure in months.

    The first bucket also takes negative tenure; the open last bucket also
    takes null tenure.
    """
    edges = _check_edges(edges)
    labels = tenure_bucket_labels(edges)
    expr = F.when(tenure <= F.lit(edges[0]), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(tenure <= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def segment_label(*cols: Column | str) -> Column:
    """Segment values joined for display, e.g. ``Month-to-month · Fiber optic``."""
    return F.concat_ws(SEGMENT_LABEL_SEPARATOR, *cols)


def currency_label(amount: Column) -> Column:
    """Whole-dollar label such as ``$330812``; null when the amount is null."""
    whole = round_half_away(amount, 0).try_cast("bigint").cast("string")
    return F.concat(F.lit("$"), whole)


def _check_edges(edges: Sequence[int]) -> list[int]:
    edges = [int(e) for e in edges]
    if not edges:
        raise ValueError("tenure bucket edges must not be empty")
    if any(b <= a for a, b in zip(edges, edges[1:])):
        raise ValueError(f"tenure bucket edges must increase: {edges}")
    return edges
