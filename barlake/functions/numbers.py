"""Safe arithmetic, strict parsing of numeric strings, and report rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits with at most one decimal point, and an optional exponent.
# Leading and trailing spaces are allowed.
_NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"
_NUMBER_PARTS_PATTERN = r"^[ +-]*(\d*)\.?(\d*)[eE]?([+-]?\d*)"


def relative_change(new: Column, old: Column) -> Column:
    """Return ``(new - old) / old``, or null when ``old`` is null or 0."""
    return F.try_divide(new - old, old)


def truncate_to_long(value: Column) -> Column:
    """Truncate a double toward zero, returning null for NaN or on 64-bit overflow."""
    return F.when((value >= -(2.0**63)) & (value < 2.0**63), value.try_cast("long"))


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; return null if invalid or on overflow."""
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def parse_whole_number(text: Column) -> Column:
    """Parse like :func:`parse_number`, but truncate toward zero to a long.

    The integer part is extracted from the string, since a numeric cast could lose precision.
    """
    integer_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    n_digits = F.length(integer_part) + F.coalesce(exponent.try_cast("int"), F.lit(0))
    value = parse_number(text)
    digits = F.rpad(F.concat(integer_part, fraction), n_digits, F.lit("0"))
    exact_value = F.concat(F.when(value < 0, "-0").otherwise("0"), digits).try_cast(
        "long"
    )
    # Range-check the double first, since extreme exponents would cause excessive padding.
    return F.when(F.abs(value) < 1, 0).when(F.abs(value) < 1e19, exact_value)


def round_value(value: Column, digits: int, percent: bool = False) -> Column:
    """Round half away from zero for reporting, first multiplying by 100 if ``percent`` is set.

    An average of prices often misses an exact half cent due to floating-point error that depends
    on summation order, so values within a small tolerance of the midpoint are treated as ties.
    """
    scaled = value * 100 if percent else value
    tolerance = 1e-9 if digits <= 2 else 1e-11
    return F.round(scaled + F.signum(scaled) * tolerance, digits)
