"""Lenient text-to-type casts built only from Spark's built-in expressions.

Staged values are text.  Loading types them by the catalog with these rules:
invalid text becomes NULL and never raises, whatever the session's ANSI
setting.  Each function takes a string Column and returns a typed Column, so
the whole typing of a table stays one codegen-friendly projection.

Rules, by target type:

* integers (smallint, int, bigint): blanks around the number are ignored, a
  fraction is dropped toward zero (``12.7`` gives 12, ``-3.9`` gives -3),
  exponents are rejected, out-of-range numbers give NULL;
* decimals: blanks ignored, exponents accepted, rounded half up to the
  scale, NULL on overflow;
* doubles: plain decimal or scientific numbers, ``NaN`` and infinities;
* booleans: ``t true y yes 1`` and ``f false n no 0`` in any case;
* timestamps and dates: a date with optional time, fraction and UTC offset,
  shifted to UTC; the result carries no zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space removed around numbers, booleans and times: space, tab, line
# feed, carriage return, form feed and vertical tab.
_BLANKS = " \t\n\r\f\u000b"

# A plain decimal number with an optional fraction and no exponent.
_INTEGRAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# A decimal number with optional exponent.
_DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# A double: a decimal number with optional exponent, or NaN and infinities.
_DOUBLE_TEXT = r"(?i)^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)$"
# Date, then optionally a time with fraction and then optionally an offset
# (Z, +hh, +hhmm, +hh:mm).  An offset may only follow a time.
_TIMESTAMP_TEXT = (
    r"^\d{4}-\d{1,2}-\d{1,2}"
    r"(?:[T ]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$"
)
# The offset at the end of a text that has a time, with blanks before it.
_OFFSET_SUFFIX = r"\s*(?:Z|[+-]\d{2}(?::?\d{2})?)$"

# Boolean words, as the staging data spells them.
TRUE_WORDS = ("t", "true", "y", "yes", "1")
FALSE_WORDS = ("f", "false", "n", "no", "0")


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(c, F.lit(_BLANKS))


def to_integral(c: Column, data_type: T.DataType = T.LongType()) -> Column:
    """Text to a whole number, dropping any fraction toward zero."""
    t = strip_blanks(c)
    # The text passed the pattern, so the whole part is what precedes any dot.
    whole = F.substring_index(t, ".", 1)
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(t.rlike(_INTEGRAL_TEXT), whole.try_cast(data_type)).otherwise(
        F.lit(None).cast(data_type)
    )


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Text to decimal(precision, scale), half-up rounding, NULL on overflow."""
    dt = T.DecimalType(precision, scale)
    t = strip_blanks(c)
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast(dt)).otherwise(F.lit(None).cast(dt))


def to_double(c: Column) -> Column:
    """Text to double; accepts numbers, NaN and infinities."""
    t = strip_blanks(c)
    return F.when(t.rlike(_DOUBLE_TEXT), t.try_cast(T.DoubleType())).otherwise(F.lit(None).cast(T.DoubleType()))


def to_boolean(c: Column) -> Column:
    """Text to boolean from the accepted true and false words."""
    t = F.lower(strip_blanks(c))
    return (
        F.when(t.isin(*TRUE_WORDS), F.lit(True))
        .when(t.isin(*FALSE_WORDS), F.lit(False))
        .otherwise(F.lit(None).cast(T.BooleanType()))
    )


def to_utc_timestamp_ntz(c: Column) -> Column:
    """Text to a zone-less UTC timestamp.

    The local part is parsed by Spark's own timestamp cast, which checks the
    calendar (``2026-02-30`` is rejected) and keeps microseconds.  An offset,
    when present, is subtracted so the result is UTC.
    """
    t = strip_blanks(c)
    # Only a text with a time (a colon) can carry an offset; a date alone
    # ends in "-dd", which must not be read as one.
    suffix = F.when(F.instr(t, ":") > 0, F.regexp_extract(t, _OFFSET_SUFFIX, 0)).otherwise(F.lit(""))
    offset = strip_blanks(suffix)
    local = F.substring(t, F.lit(1), F.length(t) - F.length(suffix))
    digits = F.regexp_replace(offset, ":", "")
    hours = F.substring(digits, 2, 2)
    minutes = F.substring(digits, 4, 2)
    offset_seconds = F.when(F.substring(digits, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1)) * (
        hours.try_cast("int") * 3600 + F.coalesce(F.when(minutes != "", minutes.try_cast("int")), F.lit(0)) * 60
    )
    parsed = local.try_cast(T.TimestampNTZType())
    shifted = F.when((offset == "") | (offset == "Z"), parsed).otherwise(
        F.timestamp_add("SECOND", -offset_seconds, parsed)
    )
    return F.when(t.rlike(_TIMESTAMP_TEXT), shifted).otherwise(F.lit(None).cast(T.TimestampNTZType()))


def to_utc_date(c: Column) -> Column:
    """Text to the UTC date of a date or timestamp."""
    return F.to_date(to_utc_timestamp_ntz(c))


def cut(c: Column, max_chars: int | None = 30) -> Column:
    """First ``max_chars`` code points of a string; unchanged if None."""
    if max_chars is None:
        return c
    return F.substring(c, 1, max_chars)


def cast_text(c: Column, data_type: T.DataType) -> Column:
    """Dispatch a lenient cast on the target Spark type."""
    if isinstance(data_type, (T.ShortType, T.IntegerType, T.LongType)):
        return to_integral(c, data_type)
    if isinstance(data_type, T.DecimalType):
        return to_decimal(c, data_type.precision, data_type.scale)
    if isinstance(data_type, T.DoubleType):
        return to_double(c)
    if isinstance(data_type, T.BooleanType):
        return to_boolean(c)
    if isinstance(data_type, T.TimestampNTZType):
        return to_utc_timestamp_ntz(c)
    if isinstance(data_type, T.DateType):
        return to_utc_date(c)
    if isinstance(data_type, T.StringType):
        return c
    raise ValueError(f"no lenient cast to {data_type.simpleString()}")
