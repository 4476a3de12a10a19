"""Manager chains of a migrated staff table, by distributed pointer jumping.

Each employee points at its manager; a chain ends at an employee without a
manager, managing itself, or whose manager is not a current employee.  The
top of every chain and its length are found by path doubling: in each round
every unfinished row jumps to its pointer's pointer, adding distances.  After
``ceil(log2(n)) + 1`` rounds every chain without a loop has ended, so rows
still unfinished lead into a loop.  Each round is one join; lineage is cut
with a reliable checkpoint so executor loss never replays earlier rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.session import shared_dir


def manager_chains(staff: DataFrame, emp: str = "emp_id", mgr: str = "manager_id") -> DataFrame:
    """emp_id, depth, top_id, in_cycle for every row of ``staff``.

    ``staff`` holds current rows, unique by ``emp``.
    """
    spark = staff.sparkSession
    shared_dir(spark)
    people = staff.select(F.col(emp).alias("e"), F.col(mgr).alias("m"))
    known = people.select(F.col("e").alias("m"), F.lit(True).alias("_known"))
    edges = people.join(known, "m", "left").select(
        "e",
        F.when(F.col("_known") & (F.col("m") != F.col("e")), F.col("m")).alias("m"),
    )
    state = edges.select(
        "e",
        F.coalesce("m", "e").alias("ptr"),
        F.when(F.col("m").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.col("m").isNull().alias("done"),
    ).checkpoint()
    n = state.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    for _ in range(rounds):
        if state.filter(~F.col("done")).limit(1).count() == 0:
            break
        hop = state.select(
            F.col("e").alias("t_e"), F.col("ptr").alias("t_ptr"),
            F.col("dist").alias("t_dist"), F.col("done").alias("t_done"),
        )
        moving = state.filter(~F.col("done")).join(hop, F.col("ptr") == F.col("t_e")).select(
            "e", F.col("t_ptr").alias("ptr"), (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.col("t_done").alias("done"),
        )
        state = state.filter(F.col("done")).unionByName(moving).checkpoint()
    return state.select(
        F.col("e").alias(emp),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("ptr")).alias("top_id"),
        (~F.col("done")).alias("in_cycle"),
    )
