"""Finding staged records that cannot be typed without losing information."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.catalog import ColumnSpec, TableSpec
from stagewise.functions.casts import cast_text, strip_blanks
from stagewise.operators.conform import typed_columns
from stagewise.sources.staged import RECORD_META, parse_fields, table_records

#: Listed among the failing columns when a record has values beyond the catalog's columns.
EXTRA_FIELDS = "(extra fields)"


def _rounded(text: Column, typed: Column, data_type: T.DataType) -> Column:
    """Whether a number that could be typed lost digits of its fraction."""
    t = strip_blanks(text)
    precision, scale = (data_type.precision, data_type.scale) if isinstance(data_type, T.DecimalType) else (19, 0)
    fraction = F.when(F.contains(t, F.lit(".")), F.rtrim(F.substring_index(t, ".", -1), F.lit("0")))
    # With an exponent the digits after the point say little; compare values.
    exact = T.DecimalType(38, 38 - (precision - scale))
    return F.when(F.contains(F.lower(t), F.lit("e")), t.try_cast(exact) != typed.try_cast(exact)).otherwise(
        F.length(fraction) > scale
    )


def loses_value(c: ColumnSpec, text: Column) -> Column:
    """True when a non-null text casts to NULL or to another number."""
    typed = cast_text(text, c.data_type)
    lost = text.isNotNull() & typed.isNull()
    if isinstance(c.data_type, (T.DecimalType, T.ShortType, T.IntegerType, T.LongType)):
        lost = lost | F.coalesce(_rounded(text, typed, c.data_type), F.lit(False))
    return lost


def has_extra_values(record: Column, width: int) -> Column:
    """True when a non-null field follows the first ``width`` fields."""
    # Quoted fields become one letter, or nothing if empty, so that the
    # remaining commas separate fields.
    empty = F.regexp_replace(record, r'(^|,)""(?=,|$)', "$1")
    plain = F.regexp_replace(empty, r'(^|,)"[^"]*+(?:""[^"]*+)*+"', "$1q")
    fields = F.split(plain, ",", -1)
    return F.exists(F.slice(fields, width + 1, F.greatest(F.size(fields), F.lit(1))), lambda f: f != "")


def checked_records(staged: DataFrame, spec: TableSpec) -> DataFrame:
    """Non-empty records of a table with full-length typed columns in ``row`` and
    the names of the columns that would lose their value in ``failing``."""
    parsed = table_records(staged, spec).select(
        *RECORD_META, "record", parse_fields(F.col("record"), spec.width).alias("f")
    ).select(*RECORD_META, "record", "f.*")
    checks = [F.when(loses_value(c, F.col(f"_c{c.pos}")), F.lit(c.name)) for c in spec.data_columns]
    checks.append(F.when(has_extra_values(F.col("record"), spec.width), F.lit(EXTRA_FIELDS)))
    return parsed.select(
        *RECORD_META,
        "record",
        F.struct(*typed_columns(spec, max_chars=None)).alias("row"),
        F.array_compact(F.array(*checks)).alias("failing"),
    )
