"""Lenient number parsing and arithmetic that never raises, with or without ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++(?:\.0*+)? *+\z"
_MAX_MEASURE = 1e9


def is_decimal_text(text: Column) -> Column:
    """Return whether the text is a decimal with magnitude below one billion. Surrounding spaces are allowed."""
    return text.rlike(_DECIMAL_PATTERN) & (
        F.abs(text.try_cast("double")) < _MAX_MEASURE
    )


def parse_measure(text: Column, kind: str = "bigint") -> Column:
    """Parse a decimal with magnitude below one billion, defaulting to 0 for null or any other input.

    Integer types truncate toward zero, so ``'3.7'`` gives 3 while ``'3 OT'`` and ``'NaN'`` give 0.
    """
    return (
        F.when(is_decimal_text(text), text.try_cast("double")).otherwise(0.0).cast(kind)
    )


def json_measure(value: Column, kind: str = "bigint") -> Column:
    """Convert a variant like :func:`parse_measure`, but accept any JSON number that fits ``kind``. Defaults to 0."""
    text = value.try_cast("string")
    is_large_number = (F.abs(text.try_cast("double")) >= _MAX_MEASURE) & (
        F.schema_of_variant(value) != "STRING"
    )
    large_value = (
        finite_or_null(text.try_cast(kind))
        if kind == "double"
        else text.try_cast("decimal(38,18)").try_cast(kind)
    )
    return F.when(is_large_number, F.coalesce(large_value, F.lit(0))).otherwise(
        parse_measure(text, kind)
    )


def json_integer(value: Column) -> Column:
    """Cast a JSON integer variant to bigint. Return null on overflow or for other types, such as ``"7"`` or ``7.0``."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def parse_whole(text: Column, kind: str = "bigint") -> Column:
    """Parse an integer such as ``'402'`` or ``'402.0'`` without losing precision. Return null for other input."""
    decimal_value = text.try_cast("decimal(38,18)")
    scientific_value = F.when(
        text.rlike(_DECIMAL_PATTERN) & (decimal_value % 1 == 0),
        decimal_value.try_cast(kind),
    )
    return F.when(
        text.rlike(_INTEGER_PATTERN), F.substring_index(text, ".", 1).try_cast(kind)
    ).otherwise(scientific_value)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when((value > -math.inf) & (value < math.inf), value)


def finite_or_zero(value: Column | str) -> Column:
    """Replace null, NaN and infinities with 0."""
    return F.coalesce(finite_or_null(value), F.lit(0))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient if the divisor is positive, otherwise 0."""
    return F.when(divisor > 0, dividend / divisor).otherwise(0.0)


def round_tenth(value: Column | str) -> Column:
    """Round to one decimal place, half to even on ``value * 10``: 2.85 gives 2.8. Non-finite values become null."""
    return F.rint(finite_or_null(value) * 10) / 10


def is_probability(value: Column) -> Column:
    """Return whether the value is between 0 and 1 inclusive. False for NaN."""
    return value.between(0.0, 1.0)
