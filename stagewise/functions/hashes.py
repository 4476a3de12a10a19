"""Hashes that agree exactly when values do."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def value_hashes(fields: list[T.StructField]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of the fields' values together.

    Nulls agree with nulls, NaN with NaN and 0.0 with -0.0, as when grouping.  Spark's
    hash skips nulls, so whether there is one goes in as a value of its own.
    """
    values = []
    for field in fields:
        c = F.col(f"`{field.name}`")
        values += [c.isNull(), c + F.lit(0.0) if isinstance(field.dataType, T.DoubleType) else c]
    return F.xxhash64(*values), F.xxhash64(F.lit(1), *values)
