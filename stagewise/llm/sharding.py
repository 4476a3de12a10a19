"""Reproducible shuffle of a table into shards of equal row counts.

Rows are numbered 0 to N-1 in the order of their keys, and a Feistel network
permutes the numbers: a keyed bijection on the next even power of two, applied
again while it leads out of the table (cycle walking).  The permuted number
gives shard (remainder) and slot (quotient), so any row's place can be computed
from its number and the seed, shard sizes differ by at most one row, and no
shuffle of the texts is needed.

Numbering range-partitions the narrow sort columns only.  Row counts of the
partitions (one number each) become offsets; no task or driver sees all rows.

Defined cases: null keys sort first; rows that are equal in all sort columns are
interchangeable and get neighbouring numbers; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagewise.llm.tables import written

ROUNDS = 6


class FeistelPermutation:
    """Keyed bijection on 0 to size-1."""

    def __init__(self, size: int, seed: int = 0):
        self.size = size
        self.half_bits = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
        keys = np.random.SeedSequence(seed).generate_state(ROUNDS, np.uint64)
        self.keys = [np.uint64(key) for key in keys]

    def _once(self, numbers: np.ndarray) -> np.ndarray:
        bits, mask = np.uint64(self.half_bits), np.uint64((1 << self.half_bits) - 1)
        left, right = numbers >> bits, numbers & mask
        for key in self.keys:
            mixed = (right ^ key) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
            mixed *= np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (mixed >> np.uint64(32)) & mask
        return left << bits | right

    def apply(self, numbers: np.ndarray) -> np.ndarray:
        """Permuted numbers; values outside the table walk on until inside."""
        out = self._once(np.asarray(numbers, np.uint64))
        while (outside := out >= self.size).any():
            out[outside] = self._once(out[outside])
        return out.astype(np.int64)


def number_rows(rows: DataFrame, order: list[str], number_col: str = "row_number") -> DataFrame:
    """Adds gapless numbers from 0 in the order of the given columns.

    ``rows`` should be narrow: they are range-partitioned and written once to the
    shared checkpoint folder, so that both passes see the same partitions.
    """
    tie = "_tie"
    ranged = (
        rows.withColumn(tie, F.monotonically_increasing_id())
        .repartitionByRange(*order, tie)
        .sortWithinPartitions(*order, tie)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_at", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
        .drop(tie)
    )
    stored = written(ranged, "numbered-rows")
    # One row per partition: few enough for a single running sum.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        stored.groupBy("_part")
        .agg(F.count("*").alias("_n"))
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    return (
        stored.join(offsets, "_part")
        .withColumn(number_col, F.col("_before") + F.col("_at"))
        .drop("_part", "_at", "_before")
    )


def permuted(number: Column, size: int, seed: int = 0) -> Column:
    """The number's place in the shuffled table of ``size`` rows."""
    permutation = FeistelPermutation(size, seed)

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permutation.apply(numbers.to_numpy()))

    return place(number)


def assign_shards(rows: DataFrame, order: list[str], n_shards: int, seed: int = 0) -> DataFrame:
    """Adds ``shard`` (0 to n_shards-1) and ``slot`` (from 0 in each shard)."""
    if n_shards < 1:
        raise ValueError("at least one shard is needed")
    numbered = number_rows(rows, order, "_number")
    place = permuted(F.col("_number"), numbered.count(), seed)
    return (
        numbered.withColumn("_place", place)
        .withColumn("shard", (F.col("_place") % n_shards).cast("int"))
        .withColumn("slot", F.expr(f"_place div {n_shards}"))
        .drop("_number", "_place")
    )
