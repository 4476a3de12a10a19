"""Exact top-k search by inner product with a uniform threshold in three phases.

A vector's components are cut into ``n_slices`` slices; each slice gives every
query a list of partial scores, and a vector's score is the sum over the lists.

1. Every block of vectors reports, for each query and list, its k best entries.
   The k-th best full score among all reported vectors is a safe cutoff: the
   answer cannot lie below it.
2. The cutoff goes back to the blocks with the queries.  A vector that reaches
   it must reach cutoff / n_slices in some list, so only such entries are taken.
3. Their remaining partial scores are added up exactly, and each block keeps its
   k best at or above the cutoff; a last ranking merges the blocks.

Vectors and queries are packed into blocks of fixed size, and pairs of blocks are
spread over all tasks.  Equal vectors tie, and ties go to smaller ids, so of
each group of equal vectors only its k + 1 smallest ids take part: a group of
any size costs no more than a small one.

Defined cases: vectors that are null or hold null or non-finite components take
no part, nor do rows without an id; a repeated row counts once; shorter vectors
are filled up with zeros; with fewer than k candidates all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagewise.llm.tables import written

VECTORS_IN_BLOCK = 4096
QUERIES_IN_BLOCK = 256
_BLOCK = "ids array<long>, width int, vectors binary"


def quantized(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * component) as integers; null if a component is missing or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Rows (vec_id, vector) as blocks of up to ``size`` vectors."""

    def pack(batches):
        ids, vectors = [], []

        def block():
            width = max(map(len, vectors))
            table = np.zeros((len(vectors), width), np.int64)
            for row, vector in zip(table, vectors, strict=True):
                row[: len(vector)] = vector
            return pa.RecordBatch.from_pydict(
                {
                    "ids": pa.array([ids], pa.list_(pa.int64())),
                    "width": pa.array([width], pa.int32()),
                    "vectors": pa.array([table.tobytes()], pa.binary()),
                }
            )

        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids.append(vec_id)
                vectors.append(vector)
                if len(ids) == size:
                    yield block()
                    ids, vectors = [], []
        if ids:
            yield block()

    return rows.select("vec_id", "vector").mapInArrow(pack, _BLOCK)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products: by floating point where no sum can be rounded."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    if most * max(1, queries.shape[1]) < 2**53:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


def _table(values: bytes, width: int, full: int) -> np.ndarray:
    table = np.frombuffer(values, np.int64).reshape(-1, width)
    return np.pad(table, ((0, 0), (0, full - width)))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    if len(scores) > 4 * k:
        cut = np.partition(scores, len(scores) - k)[-k]
        near = np.flatnonzero(scores >= cut)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _scored(pairs: DataFrame, k: int, n_slices: int) -> DataFrame:
    """(query_id, vec_id, score) that pairs of blocks report.

    Without cutoffs: the k best of each list.  With cutoffs: the k best among the
    vectors that reach them.
    """
    bounded = "cutoffs" in pairs.columns

    def score(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                full = max(pair["width"], pair["q_width"])
                vectors = _table(pair["vectors"], pair["width"], full)
                queries = _table(pair["q_vectors"], pair["q_width"], full)
                ids = np.array(pair["ids"], np.int64)
                parts = np.array_split(np.arange(full), min(n_slices, max(1, full)))
                lists = np.stack([_products(queries[:, part], vectors[:, part]) for part in parts])
                found = []
                for i, query_id in enumerate(pair["q_ids"]):
                    if bounded:
                        cutoff = pair["cutoffs"][i]
                        taken = np.flatnonzero((lists[:, i].max(axis=0) * len(parts) >= cutoff) & (ids != query_id))
                        totals = lists[:, i, taken].sum(axis=0)
                        taken, totals = taken[totals >= cutoff], totals[totals >= cutoff]
                        best = _best(totals, ids[taken], k)
                        taken, totals = taken[best], totals[best]
                    else:
                        others = np.flatnonzero(ids != query_id)
                        taken = np.unique(
                            np.concatenate([others[_best(scores[others], ids[others], k)] for scores in lists[:, i]])
                        )
                        totals = lists[:, i, taken].sum(axis=0)
                        best = _best(totals, ids[taken], k)
                        taken, totals = taken[best], totals[best]
                    found.append((np.full(len(taken), query_id, np.int64), ids[taken], totals))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)],
                    ["query_id", "vec_id", "score"],
                )

    return pairs.mapInArrow(score, "query_id long, vec_id long, score long")


def _ranked(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, n_slices: int = 4) -> DataFrame:
    """The k best other vectors of each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and vector (integers, see :func:`quantized`);
    ``is_query`` selects the queries by their columns.
    """
    rows = vectors.select("vec_id", "vector", is_query.alias("_query")).dropna(subset=["vec_id", "vector"]).distinct()
    equal = Window.partitionBy("vector").orderBy("vec_id")
    candidates = rows.withColumn("_n", F.row_number().over(equal)).where(F.col("_n") <= k + 1)
    blocks = written(_packed(candidates, VECTORS_IN_BLOCK), "vector-blocks")
    queries = written(
        _packed(rows.where("_query"), QUERIES_IN_BLOCK).select(
            F.monotonically_increasing_id().alias("block"),
            *(F.col(c).alias(f"q_{c}") for c in ("ids", "width", "vectors")),
        ),
        "query-blocks",
    )
    # Every query block meets every vector block, through a key of its own.
    numbers = queries.agg(F.sort_array(F.collect_list("block")).alias("blocks")).first().blocks
    if not numbers:
        return _ranked(vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long"), k)
    spread = blocks.withColumn("block", F.explode(F.lit(numbers)))

    reported = _scored(spread.join(queries, "block"), k, n_slices)
    least = _ranked(reported, k).groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("score"))
    no_cutoff = -(1 << 62)
    cutoffs = least.select("query_id", F.when(F.col("n") == k, F.col("score")).otherwise(no_cutoff).alias("cutoff"))
    with_cutoffs = (
        queries.select("block", F.posexplode("q_ids").alias("_at", "query_id"))
        .join(cutoffs, "query_id", "left")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("_at", F.coalesce("cutoff", F.lit(no_cutoff)).alias("c")))).alias("_c"))
        .select("block", F.col("_c.c").alias("cutoffs"))
    )
    bounded = queries.join(with_cutoffs, "block")
    return _ranked(_scored(spread.join(bounded, "block"), k, n_slices), k).select("query_id", "rank", "vec_id", "score")
