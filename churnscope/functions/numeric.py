"""Numeric column expressions: rounding, safe ratios and number parsing.

Every expression here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point and
# digits (or a point and digits), optional exponent.
NUMBER_TEXT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def round_half_away(col: Column, scale: int = 0) -> Column:
    """Round a double half away from zero to ``scale`` decimals.

    The value is scaled by ``10**scale``, rounded to a whole number and scaled
    back. Rounding the scaled double (rather than the shortest decimal text of
    the value) is what SQL engines do for ``ROUND(double, n)``, so reported
    rates and amounts agree with them at every half-way case.
    """
    factor = float(10**scale)
    return F.round(col * F.lit(factor), 0) / F.lit(factor)


def percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double; null when ``whole`` is 0 or null."""
    return F.try_divide(F.lit(100.0) * part, whole)


def ratio(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double fraction; null when ``whole`` is 0 or null."""
    return F.try_divide(part.cast("double"), whole)


def money_to_double(col: Column) -> Column:
    """An exact decimal money sum as a double, for reporting."""
    return col.cast("double")


def parse_number_text(col: Column) -> Column:
    """Parse free text to a double, or null when it is not a plain number.

    Leading and trailing spaces are removed; empty text, thousands
    separators, words such as ``n/a`` or ``NaN``, and type suffixes such as
    ``12d`` all give null.
    """
    text = F.trim(col)
    return F.when(text.rlike(NUMBER_TEXT_PATTERN), text.try_cast("double"))
