"""Column expressions shared by every operator."""

from churnscope.functions.numeric import (
    NUMBER_TEXT_PATTERN,
    money_to_double,
    parse_number_text,
    percent,
    ratio,
    round_half_away,
)
from churnscope.functions.labels import (
    DEFAULT_TENURE_EDGES,
    currency_label,
    segment_label,
    tenure_bucket,
    tenure_bucket_labels,
)

__all__ = [
    "NUMBER_TEXT_PATTERN",
    "money_to_double",
    "parse_number_text",
    "percent",
    "ratio",
    "round_half_away",
    "DEFAULT_TENURE_EDGES",
    "currency_label",
    "segment_label",
    "tenure_bucket",
    "tenure_bucket_labels",
]
