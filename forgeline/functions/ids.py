"""Run and arm identifiers as plain decimal digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgeline.functions.text import trim_white_space

_TWO_32 = 4294967296.0


def double_id_digits(col: Column) -> Column:
    """The exact whole value of a double as plain digits.

    A direct double-to-decimal cast rounds to 17 significant digits
    (``8910095844186656768`` would print as ``8910095844186656800``), so the
    value is split into its high and low 32-bit halves, which are both exact
    in double arithmetic, and recombined as a decimal.
    """
    high = F.floor(col / F.lit(_TWO_32)).cast("decimal(20,0)")
    low = F.pmod(col, F.lit(_TWO_32)).cast("bigint")
    return (high * F.lit(4294967296) + low).cast("string")


def id_digits(col: Column, dtype: T.DataType) -> Column:
    """Plain digits for an id of any numeric or text type.

    Integers and decimals are printed exactly; doubles go through
    :func:`double_id_digits`; text is only trimmed, never sent through a
    double.
    """
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_id_digits(col.cast("double"))
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return col.cast("string")
    if isinstance(dtype, T.DecimalType):
        return col.cast("decimal(38,0)").cast("string")
    return trim_white_space(col)


def fits_signed_64(col: Column) -> Column:
    """True when a non-negative whole double is at most 2^63 - 1."""
    return col < F.lit(9223372036854775808.0)
