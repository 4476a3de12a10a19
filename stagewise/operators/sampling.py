"""A repeatable sample from which group totals can be estimated (priority sampling)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 64


def uniform(key: Column, seed: int) -> Column:
    """A number between 0 and 1, exclusive, that depends on the key and the seed alone."""
    return (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def priority_sample(rows: DataFrame, group: str, key: str, amount: str, size: int, seed: int = 0) -> DataFrame:
    """At most ``size`` rows per group, those with large amounts likelier, with ``estimate``.

    A row's priority is its absolute amount over a uniform number fixed by its key, and the
    highest priorities are taken.  A taken row stands for its own absolute amount or, if that
    is less, for the highest priority left out, which makes the estimates of a group sum to
    its total on average; the relative error is about 1 / sqrt(size).  Groups of at most
    ``size`` rows are returned whole with exact estimates.  Amounts must be neither null nor 0.
    A group is first ranked in ``PARTS`` parts, so a huge one does not gather in one task.
    """
    weight = F.abs(amount).cast("double")
    ranked = rows.withColumn("_weight", weight).withColumn("_priority", weight / uniform(F.col(key), seed))
    order = [F.desc("_priority"), F.col(key)]
    # The highest priority left out is needed too.
    for groups in ([F.col(group), F.pmod(F.xxhash64(key), F.lit(PARTS))], [F.col(group)]):
        ranked = ranked.withColumn("_rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))
        ranked = ranked.filter(F.col("_rank") <= size + 1)
    left_out = F.max(F.when(F.col("_rank") > size, F.col("_priority"))).over(Window.partitionBy(group))
    taken = ranked.withColumn("estimate", F.greatest("_weight", left_out)).filter(F.col("_rank") <= size)
    return taken.drop("_weight", "_priority", "_rank")
