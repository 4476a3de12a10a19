"""Cutting a table's rows into write transactions under limits on rows and bytes.

Rows are taken in order.  Each joins the current transaction unless that would then
exceed a limit; if so, it starts the next one.  A row over the byte limit is alone in its
transaction.  Where one transaction ends therefore depends on all before it, yet the
cuts are found in parallel:

1. Rows are numbered in order and dealt into chunks, which also see the sizes of as many
   following rows as one transaction can hold.  Running totals give, for every row, where
   a transaction that starts there ends.
2. Following these pointers by doubling gives, for every place where a chunk's first
   transaction can start, where the next chunk's first one starts, and how many lie
   between.
3. One short pass over the chunks of a table picks the real starts.
4. Each chunk then lists its transactions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROWS = 9_900
MAX_BYTES = 1_000_000
CHUNK_ROWS = 500_000
#: Rows meet the transactions that touch the same stretch of this many rows.
STRETCH = 1_000


def transaction_ends(sizes: np.ndarray, max_rows: int, max_bytes: int) -> np.ndarray:
    """For each row, the first row after a transaction that starts there."""
    totals = np.concatenate([[0], np.cumsum(sizes)])
    rows = np.arange(len(sizes))
    by_bytes = np.searchsorted(totals, totals[:-1] + max_bytes, side="right") - 1
    return np.minimum(np.maximum(np.minimum(by_bytes, rows + max_rows), rows + 1), len(sizes))


def exits(ends: np.ndarray, n_rows: int, max_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the first transaction beyond ``n_rows`` starts, counted from there, and how many
    start before, for each possible start of the first transaction."""
    place = np.append(ends[:n_rows], n_rows)
    steps = np.ones(n_rows + 1, np.int64)
    steps[n_rows] = 0
    while True:
        inside = np.flatnonzero(place[:n_rows] < n_rows)
        if not len(inside):
            return place[: max_rows + 1] - n_rows, steps[: max_rows + 1]
        steps[inside] += steps[place[inside]]
        place[inside] = place[place[inside]]


def _chunks(sizes: DataFrame, max_rows: int, chunk_rows: int) -> DataFrame:
    """Rows with their chunk; the first rows of a chunk also follow those of the one before."""
    chunk = F.expr(f"index div {chunk_rows}")
    follows = (F.col("index") % chunk_rows < max_rows) & (chunk > 0)
    return sizes.select(
        "table_name", "index", "size", F.explode(F.when(follows, F.array(chunk - 1, chunk)).otherwise(F.array(chunk))).alias("chunk")
    )


def _sizes_in_order(group: pa.Table, chunk_rows: int) -> tuple[int, int, np.ndarray]:
    """First row of a chunk, its own number of rows, and the sizes of these and those that follow."""
    start = group.column("chunk")[0].as_py() * chunk_rows
    places = group.column("index").to_numpy() - start
    sizes = np.zeros(len(places), np.int64)
    sizes[places] = group.column("size").to_numpy()
    return start, min(len(sizes), chunk_rows), sizes


def _starts(passages: DataFrame) -> DataFrame:
    """(table, part, entry, first_no): where each chunk's first transaction starts, and its number."""

    def follow(batches):
        table, entry, number = None, 0, 0
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["table_name"] != table:
                    table, entry, number = row["table_name"], 0, 0
                found.append((table, row["chunk"], entry, number))
                steps = int(np.frombuffer(row["steps"], np.int64)[entry])
                entry, number = int(np.frombuffer(row["places"], np.int64)[entry]), number + steps
            columns = [pa.array(values) for values in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["table", "part", "entry", "first_no"])

    in_order = passages.repartition("table_name").sortWithinPartitions("table_name", "chunk")
    return in_order.mapInArrow(follow, "table string, part long, entry long, first_no long")


def plan_transactions(
    sizes: DataFrame, max_rows: int = MAX_ROWS, max_bytes: int = MAX_BYTES, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """(table_name, transaction_no, first, rows, bytes) for rows (table_name, index, size).

    ``index`` numbers each table's rows from 0 without gaps; ``first`` is that of the
    transaction's first row.  ``chunk_rows`` must be more than ``max_rows``.
    """

    def passage(group: pa.Table) -> pa.Table:
        _, n_rows, in_order = _sizes_in_order(group, chunk_rows)
        places, steps = exits(transaction_ends(in_order, max_rows, max_bytes), n_rows, max_rows)
        return pa.table(
            {
                "table_name": group.column("table_name").slice(0, 1),
                "chunk": group.column("chunk").slice(0, 1),
                "places": [places.astype(np.int64).tobytes()],
                "steps": [steps.tobytes()],
            }
        )

    def listed(group: pa.Table, start: pa.Table) -> pa.Table:
        first, n_rows, in_order = _sizes_in_order(group, chunk_rows)
        ends = transaction_ends(in_order, max_rows, max_bytes)
        cuts = [start.column("entry")[0].as_py()]
        while cuts[-1] < n_rows:
            cuts.append(int(ends[cuts[-1]]))
        cuts = np.array(cuts)
        totals = np.concatenate([[0], np.cumsum(in_order)])
        return pa.table(
            {
                "table_name": pa.repeat(group.column("table_name")[0], len(cuts) - 1),
                "transaction_no": start.column("first_no")[0].as_py() + np.arange(len(cuts) - 1),
                "first": first + cuts[:-1],
                "rows": np.diff(cuts),
                "bytes": np.diff(totals[cuts]),
            }
        )

    by_chunk = _chunks(sizes, max_rows, chunk_rows).groupBy("table_name", "chunk")
    passages = by_chunk.applyInArrow(passage, "table_name string, chunk long, places binary, steps binary")
    return by_chunk.cogroup(_starts(passages).groupBy("table", "part")).applyInArrow(
        listed, "table_name string, transaction_no long, first long, rows long, bytes long"
    )


def assign_transactions(rows: DataFrame, transactions: DataFrame) -> DataFrame:
    """Adds ``transaction_no`` to rows that have ``table_name`` and ``index``."""
    last = F.col("first") + F.col("rows") - 1
    spans = transactions.select(
        F.col("table_name").alias("_table"),
        "transaction_no",
        F.col("first").alias("_first"),
        last.alias("_last"),
        F.explode(F.sequence(F.expr(f"first div {STRETCH}"), F.expr(f"(first + rows - 1) div {STRETCH}"))).alias("_stretch"),
    )
    own = (F.col("table_name") == F.col("_table")) & (F.expr(f"index div {STRETCH}") == F.col("_stretch"))
    met = rows.join(spans, own & F.col("index").between(F.col("_first"), F.col("_last")))
    return met.drop("_table", "_first", "_last", "_stretch")
