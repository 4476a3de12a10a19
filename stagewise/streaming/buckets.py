"""A keyed target that a stream updates: a base with deltas, in buckets of keys.

Keys are hashed into buckets.  A micro-batch writes only its own rows, as one delta per
bucket that it touches.  Once a bucket has ``COMPACT_AFTER`` deltas, they and its base are
merged into a new base, while other buckets stay as they are.  So a batch costs about what
it changes, not what the target holds.

Folders under the target's root, each with one sub-folder per batch (``version=<id>``):

* ``deltas`` and ``base``: rows, divided by ``bucket``;
* ``state``: for each bucket, the version of its base and of its deltas since.

The state is written last, and a batch builds on the newest state before it.  A replayed
batch therefore gives the same target, and readers never see half a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.sources import fs

BUCKETS = 64
COMPACT_AFTER = 8
_STATE = "bucket int, base bigint, deltas array<bigint>"


class BucketedTarget:
    """Rows by key under ``root``; ``schema`` has ``op``, the marker of each key's latest change."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, buckets: int = BUCKETS):
        self.spark, self.root, self.schema, self.key, self.buckets = spark, root, schema, key, buckets

    def _versions(self) -> list[int]:
        """Complete batches, oldest first."""
        names = fs.list_dirs(self.spark, f"{self.root}/state")
        return sorted(int(n.split("=")[1]) for n in names if fs.exists(self.spark, f"{self.root}/state/{n}/_SUCCESS"))

    def _state(self, before: int | None = None) -> dict[int, tuple[int | None, list[int]]]:
        """Base and deltas of each bucket; one small row per bucket."""
        versions = [v for v in self._versions() if before is None or v < before]
        if not versions:
            return {}
        rows = self.spark.read.schema(_STATE).parquet(f"{self.root}/state/version={versions[-1]}").collect()
        return {r.bucket: (r.base, r.deltas) for r in rows}

    def _write(self, rows: DataFrame, kind: str, version: int) -> None:
        # Gathers each bucket's rows into few files; one too big for a task is split.
        rows.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(
            f"{self.root}/{kind}/version={version}"
        )

    def _merged(self, state: dict[int, tuple[int | None, list[int]]]) -> DataFrame:
        """The live rows of the buckets in ``state``, with their bucket."""
        schema = T.StructType(list(self.schema.fields)).add("version", T.LongType()).add("bucket", T.IntegerType())
        rows = self.spark.createDataFrame([], schema)
        wanted: dict[tuple[str, int], list[int]] = {}
        for b, (base, deltas) in state.items():
            for kind, version in [("base", base)] * (base is not None) + [("deltas", delta) for delta in deltas]:
                wanted.setdefault((kind, version), []).append(b)
        for (kind, version), buckets in wanted.items():
            # Spark opens the folders of these buckets only.
            stored = self.spark.read.schema(schema).option("basePath", f"{self.root}/{kind}")
            stored = stored.parquet(f"{self.root}/{kind}/version={version}")
            rows = rows.unionByName(stored.filter(F.col("bucket").isin(buckets)))
        columns = [f"`{f.name}`" for f in self.schema.fields]
        newest = rows.groupBy("bucket", f"`{self.key}`").agg(F.max_by(F.struct(*columns), "version").alias("row"))
        return newest.select("row.*", "bucket").filter(F.col("op").isin("I", "U"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Replace the batch's keys, of which each occurs once, and drop those it deletes."""
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        self._write(batch.withColumn("bucket", bucket), "deltas", batch_id)
        state = self._state(batch_id)
        touched = fs.list_dirs(self.spark, f"{self.root}/deltas/version={batch_id}")
        for b in (int(name.split("=")[1]) for name in touched):
            base, deltas = state.get(b, (None, []))
            state[b] = base, [*deltas, batch_id]
        full = {b: s for b, s in state.items() if len(s[1]) >= COMPACT_AFTER}
        if full:
            self._write(self._merged(full), "base", batch_id)
            # A bucket whose keys are all deleted has no folder.
            kept = {int(n.split("=")[1]) for n in fs.list_dirs(self.spark, f"{self.root}/base/version={batch_id}")}
            state |= {b: (batch_id if b in kept else None, []) for b in full}
        rows = [(b, base, deltas) for b, (base, deltas) in sorted(state.items())]
        self.spark.createDataFrame(rows, _STATE).coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/state/version={batch_id}"
        )

    def read(self) -> DataFrame:
        """The target's present rows."""
        return self._merged(self._state()).drop("bucket", "op")
