"""Filtering on computed columns without recomputing them.

Catalyst rewrites a filter on a computed column into the column's
expression and moves it below the projection that computes it, and below a
repartition.  For an expensive expression (a typed value parsed from text)
that evaluates it twice, and can move the work in front of a repartition
meant to spread it.  Adding a term that depends on the partition keeps the
filter where it is written; it is always true.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_computed(df: DataFrame, condition: Column) -> DataFrame:
    """``df.filter(condition)``, evaluated on ``df``'s computed columns."""
    # One CASE, not a conjunction: Catalyst splits conjunctions and would
    # still move the deterministic half.
    return df.filter(F.when(F.spark_partition_id() >= F.lit(0), condition).otherwise(F.lit(False)))
