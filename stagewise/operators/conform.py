"""Conforming parsed records to a table's catalog: marker, names, types, width.

Parsed records arrive as positional text fields ``_c0 .. _cN``.  These
operators drop the change marker, name fields after the catalog columns,
cast them by the engine type rule and cut strings to the load width.  Each is
a single ``select``, so a chain of them collapses into one projection that
Spark fuses with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.catalog import ColumnSpec, TableSpec
from stagewise.functions.casts import cast_text, cut
from stagewise.functions.jsontext import decode_json
from stagewise.sources.staged import RECORD_META, parse_table

LOAD_WIDTH = 30


def drop_marker(parsed: DataFrame, spec: TableSpec, keep: list[str] | None = None) -> DataFrame:
    """Remove the leading marker field and name the rest after the catalog.

    Only the column at position 0 named op (any case) is a marker; a later
    data column called op keeps its values.  No row is removed and no value
    is read.  ``keep`` names extra columns (such as record metadata) to pass
    through in front.
    """
    cols = [F.col(f"_c{c.pos}").alias(c.name) for c in spec.data_columns]
    return parsed.select(*(keep or []), *cols)


def bind_columns(parsed: DataFrame, spec: TableSpec, keep: list[str] | None = None) -> DataFrame:
    """Name positional fields after catalog columns, for unmarked tables.

    Field 0 binds to catalog position 0 and so on; nothing is skipped.  For
    a marked table this equals :func:`drop_marker`.
    """
    return drop_marker(parsed, spec, keep)


def cast_column(c: ColumnSpec, source: Column, max_chars: int | None = LOAD_WIDTH) -> Column:
    """Typed value of one column from its text, strings cut to ``max_chars``."""
    dt = c.data_type
    typed = cast_text(source, dt)
    if isinstance(dt, T.StringType):
        typed = cut(typed, max_chars)
    return typed


def cast_columns(
    named: DataFrame,
    spec: TableSpec,
    max_chars: int | None = LOAD_WIDTH,
    keep: list[str] | None = None,
) -> DataFrame:
    """Type named text columns by the catalog and cut strings.

    Applies the ID-name rule: ID columns of numeric-like types become bigint
    straight from the text, other ID columns text.  Invalid values are NULL.
    """
    cols = [cast_column(c, F.col(f"`{c.name}`"), max_chars).alias(c.name) for c in spec.data_columns]
    return named.select(*(keep or []), *cols)


def truncate_strings(df: DataFrame, max_chars: int = LOAD_WIDTH) -> DataFrame:
    """Cut every string column to its first ``max_chars`` code points."""
    cols = [
        cut(F.col(f"`{f.name}`"), max_chars).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


def typed_columns(spec: TableSpec, max_chars: int | None = LOAD_WIDTH) -> list[Column]:
    """Typed data columns straight from positional fields ``_cN``."""
    return [cast_column(c, F.col(f"_c{c.pos}"), max_chars).alias(c.name) for c in spec.data_columns]


def typed_rows(
    staged: DataFrame,
    spec: TableSpec,
    max_chars: int | None = LOAD_WIDTH,
    with_meta: bool = False,
    with_marker: bool = False,
) -> DataFrame:
    """Typed rows of a table: one per non-empty staged record, repeats kept.

    This is parse, drop marker, cast and cut as one projection over the
    table's folder.  ``with_meta`` keeps the record's location, file, number
    and staging time; ``with_marker`` keeps the marker text as ``_op``.
    """
    parsed = parse_table(staged, spec)
    extra = []
    if with_meta:
        extra += [F.col(c) for c in RECORD_META]
    if with_marker:
        marker = F.col("_c0") if spec.has_marker else F.lit(None).cast("string")
        extra.append(marker.alias("_op"))
    return parsed.select(*extra, *typed_columns(spec, max_chars))


def decode_json_columns(named: DataFrame, spec: TableSpec, keep: list[str] | None = None) -> DataFrame:
    """Type a table's columns, decoding nested JSON columns to their types.

    Array, map and struct columns are decoded from their full text into the
    catalog's declared nested type (malformed or wrongly shaped JSON gives
    NULL).  Other columns follow :func:`cast_columns`.
    """
    cols = []
    for c in spec.data_columns:
        src = F.col(f"`{c.name}`")
        if c.is_nested and not c.is_id:
            cols.append(decode_json(src, c.catalog_type).alias(c.name))
        else:
            cols.append(cast_column(c, src).alias(c.name))
    return named.select(*(keep or []), *cols)
