"""Neighbouring rows of each key in a total order, without one task per key.

A window partitioned by key puts all rows of a key in one task; a key that
holds a large share of the rows then becomes one long task.  Here rows are
range-partitioned on (key, order): Spark samples the data and cuts ranges
inside a hot key, so its rows spread over several tasks.  Within each
(partition, key) segment the next row comes from a window over that segment;
the last row of a segment takes the first row of the key's next segment,
found from one row per segment.  The segmented rows are checkpointed to the
shared checkpoint folder between the two passes.  The last known value of a key is carried over
the borders of segments in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagewise.session import shared_dir


def _segmented(df: DataFrame, key: str, order: list[str], partitions: int | None) -> DataFrame:
    """Rows in ranges of (key, order), numbered by ``_seg``."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample of the input, whose order may differ
    # between evaluations; the segmented rows are written once so that later
    # uses see the same segments, also after an executor is lost.
    return df.repartitionByRange(n, key, *order).withColumn("_seg", F.spark_partition_id()).checkpoint()


def with_next(df: DataFrame, key: str, order: list[str], value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same key in ``order``.

    ``order`` should make rows of a key distinct; the last row gets NULL.
    """
    ranged = _segmented(df, key, order, partitions)
    within = Window.partitionBy("_seg", key).orderBy(*order)
    last_in_segment = F.lead(F.lit(1)).over(within).isNull()
    rows = ranged.withColumn("_last", last_in_segment).withColumn(out, F.lead(value).over(within))
    first = F.min(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v")))
    segments = ranged.groupBy("_seg", key).agg(first.alias("_first"))
    following = Window.partitionBy(key).orderBy("_seg")
    bridges = segments.select(
        "_seg", key, F.lead(F.col("_first._v")).over(following).alias("_bridge")
    )
    return (
        rows.join(bridges, ["_seg", key], "left")
        .withColumn(out, F.when(F.col("_last"), F.col("_bridge")).otherwise(F.col(out)))
        .drop("_seg", "_bridge", "_last")
    )


def with_last_known(
    df: DataFrame, key: str, order: list[str], value: str, out: str, first: str, partitions: int | None = None
) -> DataFrame:
    """Add ``out``: the last ``value`` of the same key up to each row, and ``first``: its first one.

    Rows without a value have NULL there.  ``order`` should make rows of a key distinct.
    """
    ranged = _segmented(df, key, order, partitions)
    so_far = Window.partitionBy("_seg", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("_v")))
    segments = ranged.groupBy("_seg", key).agg(F.max(placed).alias("_late"), F.min(placed).alias("_early"))
    earlier = Window.partitionBy(key).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carried = segments.select(
        "_seg",
        key,
        F.last("_late._v", ignorenulls=True).over(earlier).alias("_carried"),
        F.min("_early").over(Window.partitionBy(key))["_v"].alias(first),
    )
    return (
        ranged.withColumn(out, F.last(value, ignorenulls=True).over(so_far))
        .join(carried, ["_seg", key])
        .withColumn(out, F.coalesce(out, "_carried"))
        .drop("_seg", "_carried")
    )
