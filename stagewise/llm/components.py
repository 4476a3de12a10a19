"""Connected components of a graph whose edges stay in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node of ``edges`` (a, b) reaches.

    Rounds of large-star and small-star steps link every node to ever smaller
    ones until all edges end at their component's smallest node.  Stars with many
    leaves are reduced to a minimum before they are shuffled, and each round is
    written to the shared folder, which also cuts the lineage.
    """
    links = written(_tidy(edges), "links")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = written(_tidy(large), "links")
        small = large.join(_least(large), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = written(
            _tidy(small.unionByName(_least(large).select("a", F.col("least").alias("b")))), "links"
        )
        last, state = state, _state(links)
        if state == last:
            break
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )


def _tidy(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node to the smaller."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
