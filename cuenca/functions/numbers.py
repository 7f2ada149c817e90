"""Lenient numeric parsing for text columns.

Raw extracts carry numbers as text with thousands dots, decimal commas, signs and
junk. Each reader here states exactly which texts it accepts; anything else gives
NULL rather than an ANSI cast error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A decimal number with an optional exponent, as written by spreadsheets and exports.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Integer part followed by an optional fraction, e.g. '13', '13.0', '-13.9'.
INT_WITH_FRACTION = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"
# A fraction without integer part, e.g. '.5' or '-.'; read as zero.
BARE_FRACTION = r"^[+-]?\.[0-9]*\z"


def digits_to_int(c: Column) -> Column:
    """Delete every character other than 0-9, then read an INT; NULL, empty or overflow give 0.

    Signs and decimal points are lost on purpose: ``'1.234'`` is 1234, ``'12.0'``
    is 120 and ``'-5'`` is 5.
    """
    digits = F.regexp_replace(c, r"[^0-9]", "")
    return F.coalesce(digits.try_cast("int"), F.lit(0))


def is_lenient_int_text(t: Column) -> Column:
    """True when trimmed text ``t`` has a form that :func:`lenient_int` reads."""
    return t.rlike(INT_WITH_FRACTION) | t.rlike(BARE_FRACTION)


def lenient_int(c: Column) -> Column:
    """Read text as an INT, truncating any fraction.

    ``'13'``, ``'13.0'`` and ``'13.9'`` give 13; ``'-13.9'`` gives -13; ``'.5'``
    gives 0; ``'1e3'``, ``'1,5'``, junk and values beyond the INT range give NULL.
    """
    t = F.trim(c)
    integer_part = F.regexp_extract(t, INT_WITH_FRACTION, 1)
    return (
        F.when(t.rlike(BARE_FRACTION), F.lit(0))
        .when(t.rlike(INT_WITH_FRACTION), integer_part.try_cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def read_number(c: Column) -> Column:
    """Read trimmed text as a finite DOUBLE; junk, ``NaN`` and ``Infinity`` give NULL."""
    t = F.trim(c)
    value = t.try_cast("double")
    return F.when(t.rlike(NUMBER_TEXT) & (F.abs(value) < float("inf")), value)


def round_half_up_int(c: Column) -> Column:
    """Read a number from text and round it half away from zero to an INT.

    ``'4.5'`` gives 5, ``'3.5'`` 4 and ``'3.49'`` 3. Text that is no finite number
    gives NULL, as does a value beyond the INT range.
    """
    return F.round(read_number(c), 0).try_cast("int")


def decimal_comma_to_float(c: Column) -> Column:
    """Read a decimal-comma number as FLOAT: ``'115,5'`` gives 115.5.

    The text is trimmed and each comma becomes a dot; text that is then not a plain
    decimal number (``'1.234,5'``, empty text) gives NULL.
    """
    t = F.translate(F.trim(c), ",", ".")
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("float"))


def micros_to_decimal(c: Column, precision: int = 19, scale: int = 6) -> Column:
    """Convert an integer amount in millionths to an exact DECIMAL in units."""
    return (c.cast(f"decimal({precision},0)") / F.lit(1_000_000)).cast(f"decimal({precision},{scale})")
