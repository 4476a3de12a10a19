"""Write partitioning by a row budget.

A JDBC write commits once per partition, so partition size bounds the size
of a write transaction.  :func:`partition_by_rows` spreads rows evenly over
``rows div budget + 1`` partitions, which bounds only the average.
:func:`exact_row_partitions` bounds every partition: it numbers rows densely
without a global sort (count rows per input partition, add each partition's
running offset to the row's position in it) and sends row ``i`` to
partition ``i div budget`` by id.  Limits on rows and bytes together are the matter
of :mod:`stagewise.operators.transactions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagewise.session import fresh_dir

BUDGET = 9_900


def row_budget_partitions(rows: int, budget: int = BUDGET) -> int:
    """max(1, rows div budget + 1)."""
    return max(1, rows // budget + 1)


def row_budget_partitions_col(rows, budget: int = BUDGET):
    """The same rule as a Column expression over a row-count column."""
    return F.greatest(F.lit(1), F.floor(rows / F.lit(budget)) + F.lit(1)).cast("int")


def partition_by_rows(df: DataFrame, rows: int | None = None, budget: int = BUDGET) -> DataFrame:
    """Round-robin the rows over the budgeted number of partitions."""
    n = df.count() if rows is None else rows
    return df.repartition(row_budget_partitions(n, budget))


def dense_row_index(df: DataFrame, index_col: str = "_row_index", within: list[str] | None = None) -> DataFrame:
    """Number rows 0..n-1 in their present order, without moving them to one task.

    With ``within`` columns, by which rows must be sorted first, each of their values
    has numbers of its own.  The rows are stored once in the shared folder, so that the
    second pass sees the order of the first.
    """
    path, within = fresh_dir(df.sparkSession, "numbered"), within or []
    df.withColumn("_task", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    # One row per task (and value): rows of a task have consecutive ``_at``.
    tasks = stored.groupBy("_task", *within).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy(*within).orderBy("_task")) - F.col("_n")
    offsets = tasks.select("_task", *within, (before - F.col("_first")).alias("_offset"))
    # Few rows, so the stored ones stay where they are.
    indexed = stored.join(F.broadcast(offsets), ["_task", *within]).withColumn(index_col, F.col("_at") + F.col("_offset"))
    return indexed.select(*(f"`{c}`" for c in df.columns), index_col)


def exact_row_partitions(df: DataFrame, budget: int = BUDGET) -> tuple[DataFrame, int]:
    """Repartition so every partition holds at most ``budget`` rows and all
    but the last exactly ``budget``.  Returns the frame and partition count.
    """
    indexed = dense_row_index(df)
    parts = row_budget_partitions(indexed.count(), budget)
    part = F.floor(F.col("_row_index") / F.lit(budget)).cast("int")
    return indexed.withColumn("_part", part).repartitionById(parts, "_part").drop("_row_index", "_part"), parts


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per physical partition of ``df``."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
