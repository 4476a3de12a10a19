"""Ranks of rows by a composite key, from a distributed radix sort.

The key's columns are read as one string of bits, least significant last; bits that
are the same in all rows are left out.  Each pass sorts by one digit of it, stably:

* rows lie in blocks by their position, so a block has a bounded number of rows
  whatever the keys look like;
* each block counts its rows per digit;
* running totals over digits, then blocks, give where each block's rows of a digit go;
* each block places its rows there by a counting sort, which makes the next positions.

After the most significant digit, a row's position is its rank.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.llm.tables import written

#: A block holds up to two to the power of this many rows.
BLOCK_BITS = 16
DIGIT_BITS = 12


def _bit_fields(rows: DataFrame, keys: list[str]) -> list[tuple[Column, int]]:
    """The keys as non-negative numbers with as many bits as their ranges need."""
    bounds = rows.agg(*(F.struct(F.min(key), F.max(key)) for key in keys)).first()
    fields = []
    for key, (least, most) in zip(keys, bounds, strict=True):
        value = F.col(key)
        if least is None:
            continue
        if most - least < 1 << 63:
            fields.append((value - F.lit(least), (most - least).bit_length()))
        else:
            fields += [(F.shiftright(value, 32) + (1 << 31), 32), (value.bitwiseAND((1 << 32) - 1), 32)]
    return fields


def _digits(fields: list[tuple[Column, int]]) -> list[Column]:
    """Digits of the composite key, least significant first; at least one."""
    digits, filled = [F.lit(0)], 0
    for value, bits in reversed(fields):
        while bits:
            if filled == DIGIT_BITS:
                digits.append(F.lit(0))
                filled = 0
            taken = min(bits, DIGIT_BITS - filled)
            digits[-1] = digits[-1] + F.shiftleft(value.bitwiseAND((1 << taken) - 1), filled)
            value, bits, filled = F.shiftright(value, taken), bits - taken, filled + taken
    return [digit.cast("int") for digit in digits]


def _starts(rows: DataFrame) -> DataFrame:
    """(block, digit, start): where each block's first row of a digit goes."""
    counts = rows.groupBy("_block", "_digit").agg(F.count("*").alias("n"))
    totals = counts.groupBy("_digit").agg(F.sum("n").alias("n"))
    # One row per digit value, so at most 2 ** DIGIT_BITS rows are added up in order.
    before = totals.select("_digit", (F.sum("n").over(Window.orderBy("_digit")) - F.col("n")).alias("before"))
    within = F.sum("n").over(Window.partitionBy("_digit").orderBy("_block")) - F.col("n")
    starts = counts.withColumn("within", within).join(before, "_digit")
    return starts.select(
        F.col("_block").alias("block"), F.col("_digit").alias("digit"), (F.col("before") + F.col("within")).alias("start")
    )


def _placed(block: pa.Table, starts: pa.Table) -> pa.Table:
    """Rows of a block with their new positions."""
    digits, positions = (block.column(name).to_numpy() for name in ("_digit", "_position"))
    order = np.lexsort((positions, digits))
    firsts = np.zeros(1 << DIGIT_BITS, np.int64)
    firsts[starts.column("digit").to_numpy()] = starts.column("start").to_numpy()
    counts = np.bincount(digits, minlength=len(firsts))
    place = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(firsts, counts)
    return block.take(pa.array(order)).drop_columns(["_block", "_digit", "_position"]).append_column(
        "_position", pa.array(place)
    )


def radix_ranks(rows: DataFrame, keys: list[str], rank_col: str = "rank") -> DataFrame:
    """Adds ``rank_col``: 1 for the row with the smallest ``keys`` (long, not null), and so on.

    Rows with equal keys get different ranks in no stated order.  A column of the
    input with the name ``rank_col`` is replaced.
    """
    rows = rows.drop(rank_col)
    sorted_rows = written(rows.withColumn("_position", F.monotonically_increasing_id()), "radix-0")
    placed = T.StructType([*rows.schema.fields, T.StructField("_position", T.LongType())])
    for i, digit in enumerate(_digits(_bit_fields(sorted_rows, keys)), 1):
        blocks = sorted_rows.withColumn("_digit", digit).withColumn("_block", F.shiftright("_position", BLOCK_BITS))
        moved = blocks.groupBy("_block").cogroup(_starts(blocks).groupBy("block")).applyInArrow(_placed, placed)
        sorted_rows = written(moved, f"radix-{i}")
    return sorted_rows.withColumn(rank_col, F.col("_position") + 1).drop("_position")
