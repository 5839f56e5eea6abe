"""Numeric helpers for dirty data. Malformed values become null instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOATING_TYPES = ("float", "double")

_INTEGER_PATTERN = r"^\s*+[+-]?\d++(\.\d*+)?\s*+\z"
_FLOAT_PATTERN = (
    r"(?i)^\s*+[+-]?((\d++(\.\d*+)?|\.\d++)(e[+-]?\d++)?|nan|inf(inity)?)\s*+\z"
)


def lenient_cast(text: Column, data_type: str) -> Column:
    """Cast a string column to ``data_type``, returning null for malformed or out-of-range values.

    Integer input may have a fractional part, which is truncated ("-12.9" becomes -12), but no
    exponent. Floating-point input may be in decimal or scientific notation, NaN or Infinity. Java
    literals that a plain cast accepts ("3d", "0x1p4") are treated as malformed.
    """
    if data_type in INTEGER_TYPES:
        integer_part = F.substring_index(text, ".", 1)
        return F.when(text.rlike(_INTEGER_PATTERN), integer_part.try_cast(data_type))
    if data_type in FLOATING_TYPES:
        return F.when(text.rlike(_FLOAT_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)


def sentinel_to_null(value: Column, sentinel: object = 0) -> Column:
    """Replace a feed's ``sentinel`` for "unknown" with null, preserving the data type."""
    return F.nullif(value, F.lit(sentinel))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact 64-bit integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def sum_where(condition: Column, amount: str | Column) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))
